"""Ordering operators: sorts, top-k, numbering and n-th highest within groups, exact sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Global sort (range-partitioned, so it scales without a single sorting task)."""
    return df.orderBy(*order)


def first_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in a total order (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def top_k_ranked(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k. Each task keeps only its own top k
    before the final merge, so no task ever sees more than k rows per input partition."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sequence_in_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                      out: str = "Seqno") -> DataFrame:
    """Number rows 1..n within each group in the given total order."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def nth_highest_in_group(df: DataFrame, partition: Sequence[str], metric: str, n: int = 2) -> DataFrame:
    """Rows whose non-null ``metric`` has dense rank ``n`` (descending) within their group.
    Ties all come back; a group with fewer than ``n`` distinct values gives nothing."""
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc())
    ranked = df.filter(F.col(metric).isNotNull()).withColumn("__rank", F.dense_rank().over(w))
    return ranked.filter(F.col("__rank") == n).drop("__rank")


# Draw counts up to this use one aggregate with one minimum per draw; larger ones explode rows.
WIDE_SAMPLE_LIMIT = 256


def sample_with_replacement(df: DataFrame, k: int, seed: int, key: str,
                            cols: Sequence[str]) -> DataFrame:
    """Exactly ``k`` draws (1..k), each picking one row uniformly and independently.

    Draw d picks the row with the smallest 64-bit hash of (seed, d, key), ties broken by key.
    That choice depends only on the data and the seed, never on partitioning, and each task
    sends just its own k minima to the final merge. Up to ``WIDE_SAMPLE_LIMIT`` draws are
    computed as k minima of one ungrouped aggregate, so rows are never multiplied by k. Without
    rows there are no draws.
    """
    row = F.struct(*cols)
    if k <= WIDE_SAMPLE_LIMIT:
        def score(d: int):
            return F.struct(F.xxhash64(F.lit(seed), F.lit(d), F.col(key)).alias("h"), F.col(key).alias("k"))
        picked = df.agg(F.array(*[F.struct(F.lit(d).alias("draw"), F.min_by(row, score(d)).alias("row"))
                                  for d in range(1, k + 1)]).alias("draws"))
        drawn = picked.select(F.inline("draws")).filter(F.col("row").isNotNull())
        return drawn.select(F.col("draw").cast("int").alias("draw"), "row.*")
    draws = F.sequence(F.lit(1), F.lit(k))
    exploded = df.select(*dict.fromkeys([key, *cols]), F.explode(draws).alias("draw"))
    score = F.struct(F.xxhash64(F.lit(seed), F.col("draw"), F.col(key)).alias("h"), F.col(key).alias("k"))
    picked = exploded.groupBy("draw").agg(F.min_by(F.struct(*cols), score).alias("row"))
    return picked.select(F.col("draw").cast("int").alias("draw"), "row.*")
