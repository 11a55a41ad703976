"""Joins: repeating keys, literal-map lookups and size-checked broadcasts.

A side is broadcast only after its size has been measured: ``broadcast_if_small`` computes it
once into a reliable checkpoint and broadcasts that only under a byte limit. Bigger sides fall
back to a shuffle join, where adaptive execution splits skewed keys. Nothing stays cached, so a
later run in the same session reads its inputs anew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlab.session import checkpoint_dir

DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


def _threshold(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if raw is None:
        return DEFAULT_BROADCAST_BYTES
    raw = str(raw).strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw)


def estimated_bytes(df: DataFrame) -> Column:
    """Aggregate expression estimating the in-memory size of ``df``'s rows."""
    parts = [F.lit(16)]
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(8))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(F.col(field.name))), F.lit(0)) + F.lit(16))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.sum(total.cast("long"))


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None, keep: bool = True) -> DataFrame:
    """Measure ``df`` and mark it for broadcast only when it fits under ``max_bytes``.

    The default limit is the session's ``spark.sql.autoBroadcastJoinThreshold``; a negative
    limit disables broadcasting. With ``keep`` the rows are computed once, into a checkpoint that
    the measurement and the join both read; without it the join reads ``df`` itself again.
    """
    limit = _threshold(df) if max_bytes is None else max_bytes
    if limit < 0:
        return df
    if keep:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    size = df.agg(estimated_bytes(df).alias("bytes")).first()["bytes"] or 0
    return F.broadcast(df) if size <= limit else df


def join_with_multiplicity(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           how: str = "inner") -> DataFrame:
    """Join where a right key may repeat and every repeat must multiply the left row.

    The right side is first reduced to one row per key with its copy count, so the joined
    hash table holds each key once however often it repeats; rows are expanded afterwards.
    With ``how='left'`` an unmatched left row is kept once.
    """
    counts = right.groupBy(F.col(right_key).alias("__key")).agg(F.count(F.lit(1)).alias("__copies"))
    joined = left.join(broadcast_if_small(counts), F.col(left_key) == F.col("__key"), how)
    copies = F.coalesce(F.col("__copies"), F.lit(1)) if how == "left" else F.col("__copies")
    expanded = joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
    return expanded.drop("__key", "__copies", "__copy")


def lookup_literal_map(df: DataFrame, key: str | Column, mapping: Mapping, out: str,
                       strict: bool = False) -> DataFrame:
    """Add ``out`` = ``mapping[key]`` from a literal map; a missing key gives null, or fails
    the query when ``strict``."""
    k = F.col(key) if isinstance(key, str) else key
    pairs = []
    for mk, mv in mapping.items():
        pairs += [F.lit(mk), F.lit(mv)]
    looked_up = F.try_element_at(F.create_map(*pairs), k)
    if strict:
        looked_up = F.when(looked_up.isNull(), F.raise_error(F.concat(F.lit("no mapping for key "), k.cast("string")))).otherwise(looked_up)
    return df.withColumn(out, looked_up)


def join_broadcast_lookup(df: DataFrame, dim: DataFrame, key: str, value: str,
                          dim_key: str | None = None, out: str | None = None) -> DataFrame:
    """Add one value per row from a dimension, keeping every row (left join).

    The dimension is first cut to one row per key (the greatest value), so the lookup can
    never multiply rows; it is broadcast when its measured size allows, else shuffled.
    """
    dim_key = dim_key or key
    out = out or value
    one_per_key = dim.groupBy(F.col(dim_key).alias("__lookup_key")).agg(F.max(value).alias(out))
    small = broadcast_if_small(one_per_key)
    return df.join(small, F.col(key) == F.col("__lookup_key"), "left").drop("__lookup_key")
