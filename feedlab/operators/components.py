"""Connected components of a graph of any size, by alternating star operations.

Every round points each node's neighbours at the smallest node it knows of, first those above the
node, then those below it. The edges shrink to one star per component in a number of rounds that
grows with the logarithm of the longest path (Kiveris et al., "Connected Components in MapReduce
and Beyond"). A node of any degree is a key of a skew-splittable join, never one task's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.session import job_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once to shared storage and read back, which ends its lineage."""
    path = job_dir(df.sparkSession, "components", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _least_neighbour(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) for every node of an edge; component is the smallest node
    reachable. Loops and repeated edges change nothing; edges with a null end are ignored. Node
    ids are integers."""
    pairs = (
        edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .distinct()
    )
    nodes = _stored(pairs)
    now, before = nodes.where("u <> v"), None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        above = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        below = _least_neighbour(above)
        now = _stored(
            below.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(below.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = nodes.select(F.explode(F.array("u", "v")).alias("node")).select("node", F.col("node").alias("component"))
    return stars.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
