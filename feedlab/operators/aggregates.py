"""Aggregations: counts, summary statistics, conditional sums, grouped totals, duplicates.

Every aggregate here is a single ``agg`` so Spark combines partial results map-side before
the shuffle; a hot key then costs one partial row per task, not one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the row count and whether the input is empty."""
    return df.agg(F.count(F.lit(1)).alias("n")).withColumn("is_empty", F.col("n") == 0)


def summary_stats(df: DataFrame, col: str | Column, thresholds: Sequence[float] = ()) -> DataFrame:
    """Sum, count, min, max and mean of a numeric column over its non-null values, plus one
    sum of values strictly above each threshold. With no values the count is 0 and the rest
    null."""
    c = F.col(col) if isinstance(col, str) else col
    aggs = [
        F.sum(c).alias("total"),
        F.count(c).alias("cnt"),
        F.min(c).alias("min_amount"),
        F.max(c).alias("max_amount"),
    ]
    aggs += [F.sum(F.when(c > F.lit(t), c)).alias(f"sum_above_{_label(t)}") for t in thresholds]
    out = df.agg(*aggs)
    return out.withColumn("mean_amount", F.try_divide(F.col("total"), F.col("cnt")))


def _label(t: float) -> str:
    return str(int(t)) if float(t).is_integer() else str(t).replace(".", "_")


def count_by_key(df: DataFrame, key: str | Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key value (nulls form their own group)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, key: str | Sequence[str], col: str, out: str = "total") -> DataFrame:
    """Sum of a column per key (null when the group has no values)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(col).alias(out))


def max_by_key(df: DataFrame, key: str | Sequence[str], col: str, out: str = "max_value") -> DataFrame:
    """Largest value per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.max(col).alias(out))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None, copies: str | None = "copies") -> DataFrame:
    """Each distinct row once (nulls equal nulls), optionally with its number of copies."""
    cols = list(cols or df.columns)
    if copies is None:
        return df.select(*cols).distinct()
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: total rows, distinct rows and surplus copies (total - distinct)."""
    groups = distinct_rows(df, cols, copies="copies")
    out = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).alias("unique_rows"),
    )
    return out.withColumn("duplicates", F.col("total") - F.col("unique_rows"))


def keyword_frequency(words: DataFrame, col: str = "chat", out: str = "chatcount") -> DataFrame:
    """Occurrences of each non-null word."""
    return words.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))
