"""Approximate aggregates with bounded error, mergeable across tasks.

HyperLogLog sketches for distinct counts, a frequent-items sketch for heavy hitters and a
Greenwald-Khanna summary for quantiles: each keeps a bounded state per group, so memory
does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.session import checkpoint_dir


def approx_distinct(df: DataFrame, col: str, group: Sequence[str] = (), lg_k: int = 16,
                    out: str = "approx_distinct") -> DataFrame:
    """Estimated distinct non-null values, per group, from a mergeable HLL sketch with
    2^``lg_k`` buckets (relative standard error about 1.04 / sqrt(2^lg_k): 0.4% at 16,
    0.8% at 14). Small groups are counted exactly by the sketch's list mode."""
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    # the sketch leaves out the empty string, which is a value like any other
    empty = F.coalesce(F.max((F.col(col).cast("string") == "").cast("int")), F.lit(0))
    est = (F.hll_sketch_estimate(sketch) + empty).cast("double").alias(out)
    return df.groupBy(*group).agg(est) if group else df.agg(est)


def approx_top_k(df: DataFrame, col: str, k: int, max_items_tracked: int = 10_000,
                 item: str = "item", count: str = "approx_count") -> DataFrame:
    """The ``k`` most frequent non-null values with estimated counts.

    The frequent-items sketch tracks ``max_items_tracked`` items; counts are within about
    3.5 / (0.75 * max_items_tracked) of the row count of the true value, and exact while
    fewer distinct values than that are seen. Where values are so evenly spread that the sketch
    is sure of fewer than ``k``, others fill up the result with an estimate of 1: their counts lie
    within the same error.
    """
    sketch = df.filter(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(max_items_tracked)})").alias("top"))
    checkpoint_dir(df.sparkSession)
    top = sketch.select(F.inline("top")).select(
        F.col("item").alias(item), F.col("count").cast("double").alias(count)).checkpoint()
    missing = k - top.count()
    if not missing:
        return top
    others = df.select(F.col(col).alias(item)).filter(F.col(item).isNotNull()).distinct().join(F.broadcast(top), item, "left_anti")
    return top.unionByName(others.limit(missing).withColumn(count, F.lit(1.0)))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str],
                     group: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; the rank error is at most 1/``accuracy`` of the group
    size. Groups with no non-null value are left out."""
    qs = F.percentile_approx(F.col(col), list(probs), accuracy).alias("__q")
    grouped = df.filter(F.col(col).isNotNull()).groupBy(*group).agg(qs)
    return grouped.select(*group, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
