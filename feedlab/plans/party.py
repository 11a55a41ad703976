"""Mixed customer and state file: one headerless file holding two record layouts.

Customers are ``custid,fname,lname,age,prof`` and states ``statecode,state``. Two ways to tell
them apart are provided: by null pattern after a five-column CSV reading (a row with some but
not all of columns 3-5 missing is in neither layout) and by field count on the line path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlab.functions.text import split_fields
from feedlab.operators.columns import evaluate_once
from feedlab.sources.lines import parse_csv_lines, read_lines

PARTY_TABLE = "party_lines"
POSITIONAL_SCHEMA = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(1, 6)])
CUSTOMER_FIELDS = ["custid", "fname", "lname", "age", "prof"]
STATE_FIELDS = ["statecode", "state"]


def party_headerless(lines: DataFrame) -> DataFrame:
    """Every non-blank line as five positional text columns c1..c5, whatever its width."""
    return parse_csv_lines(lines, POSITIONAL_SCHEMA, header=False, drop_malformed=False)


def customers_by_nulls(positional: DataFrame) -> DataFrame:
    """Rows with c3, c4 and c5 all present, typed as customers."""
    rows = positional.filter(F.col("c3").isNotNull() & F.col("c4").isNotNull() & F.col("c5").isNotNull())
    return rows.select(
        "line_id",
        F.col("c1").try_cast("int").alias("custid"),
        F.col("c2").alias("fname"),
        F.col("c3").alias("lname"),
        F.col("c4").try_cast("int").alias("age"),
        F.col("c5").alias("prof"),
    )


def states_by_nulls(positional: DataFrame) -> DataFrame:
    """Rows with c3, c4 and c5 all missing, as states."""
    rows = positional.filter(F.col("c3").isNull() & F.col("c4").isNull() & F.col("c5").isNull())
    return rows.select("line_id", F.col("c1").alias("statecode"), F.col("c2").alias("state"))


def records_by_width(lines: DataFrame, names: list[str]) -> DataFrame:
    """Lines that split into exactly ``len(names)`` fields, as text columns."""
    split = evaluate_once(lines.select("line_id", "value"), {"__f": split_fields(F.col("value"))})
    rows = split.filter(F.size("__f") == len(names))
    return rows.select("line_id", *[F.get(F.col("__f"), i).alias(n) for i, n in enumerate(names)])


def party_headerless_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed file as five positional text columns, one row per non-blank line."""
    return party_headerless(read_lines(spark, tables_dir, PARTY_TABLE))


def party_customers_by_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows of the mixed file by null pattern, with integer id and age."""
    return customers_by_nulls(party_headerless_read(spark, tables_dir))


def party_states_by_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State rows of the mixed file by null pattern."""
    return states_by_nulls(party_headerless_read(spark, tables_dir))


def party_customers_by_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows of the mixed file by field count (exactly five), as text."""
    return records_by_width(read_lines(spark, tables_dir, PARTY_TABLE), CUSTOMER_FIELDS)


def party_states_by_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State rows of the mixed file by field count (exactly two), as text."""
    return records_by_width(read_lines(spark, tables_dir, PARTY_TABLE), STATE_FIELDS)
