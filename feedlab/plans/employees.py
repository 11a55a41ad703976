"""Employee files ``name,city,amt``: CSV to JSON, city filtering and line profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlab.functions.text import decimal_number, split_fields
from feedlab.operators.columns import evaluate_once, line_profile
from feedlab.operators.filters import filter_ignore_case
from feedlab.session import checkpoint_dir, job_dir
from feedlab.sinks import files as file_sinks
from feedlab.sources.lines import parse_csv_lines, read_lines

EMP_TABLE = "emp_lines"
EMP_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ["name", "city", "amt"]])


def employee_rows(lines: DataFrame) -> DataFrame:
    """Headed employee CSV files: line_id, name, city and amt (a number, else null)."""
    rows = parse_csv_lines(lines, EMP_SCHEMA, header=True, drop_malformed=False)
    return rows.withColumn("amt", decimal_number("amt"))


def employee_json_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employee rows written as JSON Lines (replacing earlier output) and returned."""
    checkpoint_dir(spark)
    rows = employee_rows(read_lines(spark, tables_dir, EMP_TABLE)).checkpoint()
    file_sinks.write_json(rows, out_dir or job_dir(spark, "employee_json", tables_dir))
    return rows


def employee_city_lines(spark: SparkSession, tables_dir: str, city: str = "CHENNAI") -> DataFrame:
    """Lines of at least two fields whose city matches ``city`` ignoring case (no trimming)."""
    lines = read_lines(spark, tables_dir, EMP_TABLE).select("line_id", "value")
    split = evaluate_once(lines, {"__f": split_fields(F.col("value"))})
    rows = split.filter(F.size("__f") >= 2).select(
        "line_id", F.get(F.col("__f"), 0).alias("name"), F.get(F.col("__f"), 1).alias("city"),
        F.get(F.col("__f"), 2).try_cast("int").alias("amt"))
    return filter_ignore_case(rows, "city", city)


def employee_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length in code points and field count of every employee line."""
    split = read_lines(spark, tables_dir, EMP_TABLE).withColumn("fields", split_fields(F.col("value")))
    return line_profile(split).select("line_id", "length", "numcols")
