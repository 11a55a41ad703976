"""Set operations on bags of rows: union, reconciliation and subtraction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def reconcile_counts(inputs: DataFrame, merged: DataFrame, source_col: str, count_col: str) -> DataFrame:
    """One row checking that per-source counts add up to the merged row count.

    ``inputs`` holds one row per source with its count. Both sides are reduced to one row and
    combined by a union and a final aggregate, so no join is needed.
    """
    a = inputs.agg(F.count(F.col(source_col)).alias("files"),
                   F.coalesce(F.sum(count_col), F.lit(0)).cast("long").alias("input_rows"))
    b = merged.agg(F.count(F.lit(1)).alias("merged_rows"))
    both = a.unionByName(b, allowMissingColumns=True)
    out = both.agg(F.max("files").alias("files"), F.max("input_rows").alias("input_rows"),
                   F.max("merged_rows").alias("merged_rows"))
    return out.withColumn("balanced", F.col("input_rows") == F.col("merged_rows"))


def subtract_rows(a: DataFrame, b: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``a`` equal (null-safe, on ``cols``) to no row of ``b``; every copy of a matched
    row goes and unmatched duplicates stay. ``b`` is reduced to distinct keys first."""
    cols = list(cols or a.columns)
    right = b.select(*[F.col(c).alias(f"__r_{c}") for c in cols]).distinct()
    cond = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in cols])
    return a.join(right, cond, "left_anti")


def distinct_minus(a: DataFrame, flag: str, cols: Sequence[str]) -> DataFrame:
    """Distinct ``cols`` tuples of ``a`` that never occur on a row where ``flag`` is true.

    When the rows to remove are themselves rows of ``a`` this equals
    ``a.select(cols).subtract(a.filter(flag).select(cols))``, computed as one grouped
    aggregate instead of a join.
    """
    grouped = a.groupBy(*cols).agg(F.bool_or(F.col(flag)).alias("__hit"))
    return grouped.filter(~F.col("__hit")).drop("__hit")


def tag_sources(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union several frames with a column naming where each row came from."""
    return union_all(*[df.withColumn(tag, F.lit(name)) for name, df in frames.items()])
