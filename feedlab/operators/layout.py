"""Physical layout: fixed and volume-driven partition counts, partition reports, caching."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.session import checkpoint_dir

# Partition counts chosen by row count: up to 10,000 rows -> 2; below 50,000 -> 3; else 6.
VOLUME_TIERS = [(10_000, 2), (49_999, 3)]
VOLUME_DEFAULT = 6


def repartition_fixed(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round robin)."""
    return df.repartition(n)


def partition_layout(df: DataFrame) -> DataFrame:
    """Rows per partition id, to check how a table is laid out."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def partitions_for_volume(rows: int, tiers: Sequence[tuple[int, int]] = VOLUME_TIERS,
                          default: int = VOLUME_DEFAULT) -> int:
    """Partition count for a row count: the first tier whose limit is not exceeded."""
    for limit, n in tiers:
        if rows <= limit:
            return n
    return default


def repartition_by_volume(df: DataFrame, tiers: Sequence[tuple[int, int]] = VOLUME_TIERS,
                          default: int = VOLUME_DEFAULT) -> DataFrame:
    """Lay the rows out in the partition count their volume calls for. They are computed once, into
    a checkpoint that is counted and then dealt out."""
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    n = partitions_for_volume(df.count(), tiers, default)
    return df.repartition(n)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep a table persisted while several reports read it, and release it afterwards."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
