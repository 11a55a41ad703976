"""User functions: Arrow-batched Python UDFs on columns or from SQL, SQL macros, explode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def udf_dataframe(df: DataFrame, col: str, fn: Callable[[str | None], str | None], out: str) -> DataFrame:
    """Apply a user's string -> string function to a column, in Arrow batches.

    Python runs outside whole-stage code generation; prefer a built-in expression (such as
    :func:`feedlab.functions.scrub_letters`) wherever one exists.
    """
    f = F.udf(fn, "string", useArrow=True)
    return df.withColumn(out, f(F.col(col)))


def udf_sql(spark: SparkSession, name: str, fn: Callable[[str | None], str | None]) -> None:
    """Register a Python string function under ``name`` for SQL."""
    spark.udf.register(name, fn, "string")


def sql_macro(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a SQL function defined by an expression; it runs in the JVM with no Python."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def explode_tokens(df: DataFrame, array_col: str, out: str, pos: str | None = None) -> DataFrame:
    """One row per array element; with ``pos`` also its 0-based position."""
    others = [c for c in df.columns if c != array_col]
    if pos:
        return df.select(*others, F.posexplode(F.col(array_col)).alias(pos, out))
    return df.select(*others, F.explode(F.col(array_col)).alias(out))
