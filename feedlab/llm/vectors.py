"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learnt that brings the vectors' coordinates close to balanced signs; the signs are a
vector's code (Gong and Lazebnik, "Iterative Quantization"). Several tables are each keyed by some
of the bits. Vectors that share a key in any table and whose codes differ in few bits are candidates,
and only those are compared in full precision. The number of tables and of bits follow from how codes
at the threshold differ, measured on the model's own sample, so that less than one pair in two
thousand is missed. Where the most tables allowed don't suffice, keys get shorter until they do.

Tables hold ids and packed codes; a vector itself is sent only for tables that show it a candidate
which no table before did. Equal vectors are one class with a count. Large buckets are split into
blocks that are compared in pairs, and a link counts only in the first table that shows it, so
nothing is listed pair by pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm import tables
from feedlab.operators.components import connected_components

SIMILARITY = 0.93
SAMPLE = 20_000
SAMPLE_BYTES = 128 << 20
BUCKET = 64
BLOCK = 1024
MISSED = 0.0005
MAX_TABLES = 512


@dataclass
class Codes:
    """Centre and rotation of the vectors, for each table the bits of its key, and in how many bits the
    codes of linked vectors may differ."""

    centre: np.ndarray
    rotation: np.ndarray
    tables: np.ndarray
    radius: int = 0

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """The codes of unit vectors, one column for each bit."""
        return (vectors - self.centre) @ self.rotation >= 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """One row of table keys for each code."""
        places = np.zeros((bits.shape[1], len(self.tables)))  # keys have at most 48 bits, exact in a double
        places[self.tables, np.arange(len(self.tables))[:, None]] = 2.0 ** np.arange(self.tables.shape[1])
        return (bits.astype(np.float64) @ places).astype(np.int64)


def learn_rotation(vectors: np.ndarray, steps: int = 50, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The centre of the vectors and the rotation for which signs lose least."""
    centre = vectors.mean(axis=0)
    moved = vectors - centre
    _, axes = np.linalg.eigh(moved.T @ moved)
    projected = moved @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(centre), len(centre))))[0]
    for _ in range(steps):
        signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(signs.T @ projected)
        rotation = (left @ right).T
    return centre, axes @ rotation


def learn_codes(vectors: np.ndarray, largest: int, similarity: float = SIMILARITY, seed: int = 0) -> Codes:
    """Codes for groups of up to `largest` vectors, from a sample of unit vectors."""
    size = vectors.shape[1]
    centre, rotation = learn_rotation(vectors, seed=seed)
    width = min(size, 48, max(4, math.ceil(math.log2(max(2, largest) / BUCKET))))
    draw = np.random.default_rng(seed)
    orders = np.stack([draw.permutation(size) for _ in range(MAX_TABLES)])
    noise = draw.standard_normal(vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    partners = similarity * vectors + math.sqrt(1 - similarity**2) * noise
    agree = ((vectors - centre) @ rotation >= 0) == ((partners - centre) @ rotation >= 0)
    radius = int((~agree).sum(axis=1).max())
    for bits in range(width, 0, -1):
        missed = np.ones(len(vectors), bool)
        for first in range(0, MAX_TABLES, 8):
            for table in orders[first : first + 8, :bits]:
                missed[missed] = ~agree[np.ix_(missed, table)].all(axis=1)
            if missed.mean() <= MISSED / 2:
                return Codes(centre, rotation, orders[: first + 8, :bits], radius)
    return Codes(centre, rotation, orders[:1, :0], radius)


def _unit(vectors: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable ones of vectors of one length, at unit length, and their places."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), length)
    scale = np.abs(x).max(axis=1, initial=0)
    places = np.flatnonzero(np.isfinite(scale) & (scale > 0))
    x = x[places] / scale[places, None]
    return x / np.linalg.norm(x, axis=1, keepdims=True) + 0.0, places


def _bits(codes: pa.Array, size: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    return np.unpackbits(packed, axis=1)[:, :size]


def _new_pairs(group: pa.Table, codes: Codes, bits: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of the pairs marked in `near` that lie in different blocks, where two are compared, and
    that share no key in an earlier table."""
    block = group.column("block").to_numpy()
    table, first, second = (group.column(c)[0].as_py() for c in ("table", "first", "second"))
    np.fill_diagonal(near, False)
    if first != second:
        near &= block[:, None] != block
    a, b = np.nonzero(near)
    if not table or not len(a):
        return a, b
    keys = codes.keys(bits)[:, :table]
    new = np.ones(len(a), bool)
    step = (1 << 22) // table
    for i in range(0, len(a), step):
        part = slice(i, i + step)
        new[part] = (keys[a[part]] != keys[b[part]]).all(axis=1)
    return a[new], b[new]


def _candidates(group: pa.Table, codes: Codes) -> pa.Table:
    """The members of a pair of blocks whose codes are close to another's for the first time."""
    size = codes.rotation.shape[1]
    bits = _bits(group.column("code"), size)
    signs = np.where(bits, np.float32(1), np.float32(-1))
    some, _ = _new_pairs(group, codes, bits, signs @ signs.T >= size - 2 * codes.radius)
    return group.take(pa.array(np.unique(some)))


def _links(group: pa.Table, codes: Codes, similarity: float) -> pa.Table:
    """For each class of a pair of blocks: its links that no earlier table shows, as a count of
    vectors, and the smallest class that links within the blocks lead to."""
    ids, count = (group.column(c).to_numpy() for c in ("class_id", "n"))
    vectors = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(ids), -1)
    a, b = _new_pairs(group, codes, _bits(group.column("code"), codes.rotation.shape[1]), vectors @ vectors.T >= similarity)
    n = np.bincount(a, count[b], len(ids)).astype(np.int64)
    root = ids.copy()
    while len(a):
        low = root.copy()
        np.minimum.at(low, a, root[b])
        if (low == root).all():
            break
        root = low
    some = n > 0
    return pa.table({"class_id": ids[some], "n_links": n[some], "root": root[some]})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of `vectors`: the id, n_links (other vectors of the same label with a cosine
    of at least `similarity`), component_id (smallest id that links lead to, itself included) and
    kept (whether that is its own id).

    Vectors that are null, empty, zero or hold null or non-finite numbers are linked with nothing,
    as are those without a label or without an id. Only vectors of the same length are compared.
    Repeated rows are linked with each other. Other columns are ignored.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = source.where("id is not null and label is not null and size(vector) > 0")
    groups = usable.groupBy(F.size("vector").alias("length"), "label").count().groupBy("length").agg(F.sum("count").alias("n"), F.max("count").alias("largest"))
    codes = {}
    for length, n, largest in groups.where("largest > 1").collect():
        if largest <= BUCKET:  # one bucket holds a whole group
            codes[length] = Codes(np.zeros(length), np.zeros((length, 0)), np.zeros((1, 0), np.int64))
            continue
        most = min(SAMPLE, SAMPLE_BYTES // (8 * length))
        share = min(1.0, most / n)
        rows = usable.where(F.size("vector") == length).where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * share).select("vector").limit(2 * most).toArrow()
        sample, _ = _unit(rows.column("vector").combine_chunks(), length)
        codes[length] = learn_codes(sample if len(sample) else np.eye(length), largest, similarity)
    shared = vectors.sparkSession.sparkContext.broadcast(codes)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
            out: dict[str, list] = {c: [None] * batch.num_rows for c in ("set_key", "unit", "code")}
            for length in shared.value.keys() & set(lengths.tolist()):
                rows = np.flatnonzero(lengths == length)
                unit, places = _unit(vectors.take(pa.array(rows)), length)
                packed = np.packbits(shared.value[length].bits(unit), axis=1)
                for i, x, bits in zip(rows[places], unit, packed, strict=True):
                    out["unit"][i], out["code"][i] = x.tobytes(), bits.tobytes()
                    out["set_key"][i] = hashlib.blake2b(out["unit"][i], digest_size=16).digest()
            made = [pa.array(column, pa.binary()) for column in out.values()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *made], names=["id", "label", *out])

    def table_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            keys: list = [None] * batch.num_rows
            for length in set(lengths.tolist()):
                own, rows = shared.value[length], np.flatnonzero(lengths == length)
                for i, found in zip(rows, own.keys(_bits(batch.column("code").take(pa.array(rows)), own.rotation.shape[1])), strict=True):
                    keys[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])

    coded = tables.stored(source.mapInArrow(code, "id long, label string, set_key binary, unit binary, code binary"), "vector-codes")
    classes = tables.stored(
        coded.where("id is not null and label is not null and set_key is not null").groupBy("label", "set_key")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"), F.first("unit").alias("unit"), F.first("code").alias("code"))
        .withColumn("class_id", F.xxhash64("label", "set_key")).withColumn("length", (F.octet_length("unit") / 8).cast("int")),
        "vector-classes",
    )
    bucket = ["label", "length", "table", "key"]
    keyed = classes.select("label", "length", "class_id", "code").mapInArrow(table_keys, "label string, length int, class_id long, code binary, keys array<long>")
    buckets = keyed.select("label", "length", "class_id", "code", F.posexplode("keys").alias("table", "key"))
    sizes = buckets.groupBy(bucket).agg(F.count("*").alias("size")).where("size > 1").select(*bucket, F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    placed = buckets.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *bucket, F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "class_id", "block", "code")
    near = pairs.groupBy(*bucket, "first", "second").applyInArrow(lambda g: _candidates(g, shared.value[g.column("length")[0].as_py()]), pairs.schema)
    found = near.join(classes.select("label", "class_id", "n", "unit"), ["label", "class_id"])
    links = tables.stored(
        found.groupBy(*bucket, "first", "second").applyInArrow(
            lambda g: _links(g, shared.value[g.column("length")[0].as_py()], similarity), "class_id long, n_links long, root long"), "vector-links")
    counts = links.groupBy("class_id").agg(F.sum("n_links").alias("n_links"))
    parts = connected_components(links.where("class_id <> root"), "class_id", "root").toDF("class_id", "component")
    # classes have numbers of their own, since an id may stand for several vectors
    placed = classes.select("label", "set_key", "class_id", "first_id", "n").join(parts, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("lowest"))
    known = placed.join(counts, "class_id", "left").join(lowest, "component").select(
        "label", "set_key", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.col("lowest").alias("component"))
    return (
        coded.select("id", "label", "set_key").join(known, ["label", "set_key"], "left")
        .select(F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of `embeddings` of one label with a cosine of at least 0.93."""
    return near_vectors(tables.read(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))
