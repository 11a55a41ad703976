"""Near-duplicate texts by circulant MinHash, banding and exact Jaccard verification.

Only two permutations are needed for a signature of any length: the first spreads a text's
shingles over the universe, the second ranks them, shifted circularly by another step for every
coordinate (Li and Li, "C-MinHash"). Texts that agree in all rows of a band become candidates;
links are confirmed on the full shingle sets.

Groups of copies never meet in one task or as all pairs. Texts with equal sets are one class from
the start. Every class is then compared with a few pivots per bucket. Only pairs whose components
still differ after that are compared with each other, in blocks, which return just the links that
join components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm import tables
from feedlab.llm.words import shingle_sets, slices
from feedlab.operators.components import connected_components

BANDS, ROWS = 24, 4
SIMILARITY = 80
PIVOTS = 3
SHIFT = 0x61C88647
#: Members of a bucket, and shingles of all of them, that are compared in one task.
BLOCK, BLOCK_SHINGLES = 1024, 2_000_000


def signatures(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """One row of `size` MinHash coordinates for each set. An empty set gets the largest values."""
    spread = ((hashes * np.uint64(0xD1342543DE82EF95)) >> np.uint64(32)).astype(np.uint32)
    shifts = (np.arange(size, dtype=np.uint64) * np.uint64(SHIFT)).astype(np.uint32)[:, None]
    out = np.full((len(at) - 1, size), 0xFFFFFFFF, np.uint32)
    for i in range(len(at) - 1):
        for first in range(at[i], at[i + 1], 2048):
            ranks = spread[None, first : min(first + 2048, at[i + 1])] + shifts
            ranks ^= ranks >> np.uint32(16)
            ranks *= np.uint32(0x7FEB352D)
            ranks ^= ranks >> np.uint32(15)
            ranks *= np.uint32(0x846CA68B)
            np.minimum(out[i], ranks.min(axis=1), out=out[i])
    return out


def _sketch(text: str, words: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                hashes, at = shingle_sets(batch.column(text), words)
                signature = signatures(hashes, at, size)
                digests = [hashlib.blake2b(hashes[at[i] : at[i + 1]], digest_size=16).digest() if at[i] < at[i + 1] else None for i in range(batch.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("text_hash"), pa.array(np.diff(at)), pa.array(digests, pa.binary()), pa.array([s.tobytes() for s in signature], pa.binary())],
                    names=["id", "text_hash", "n_shingles", "set_key", "signature"],
                )

    return run


def _shared(words: int, similarity: int):
    """For pairs of texts: whether their sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "left_text"):
                one, a = shingle_sets(batch.column("left_text"), words)
                two, b = shingle_sets(batch.column("right_text"), words)
                linked = np.zeros(batch.num_rows, bool)
                for i in range(batch.num_rows):
                    x, y = one[a[i] : a[i + 1]], two[b[i] : b[i + 1]]
                    both = np.concatenate([x, y])
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    linked[i] = 100 * common >= similarity * (len(both) - common)
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked))

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs (a, b) of class ids whose full shingle sets are similar enough."""
    return (
        pairs.join(texts.toDF("a", "left_text"), "a")
        .join(texts.toDF("b", "right_text"), "b")
        .select("a", "b", "left_text", "right_text")
        .mapInArrow(_shared(words, similarity), "a long, b long")
    )


def _pivot_pairs(shared: DataFrame, similarity: int) -> DataFrame:
    """Each bucket's members paired with its pivots, unless their sets differ too much in size. A
    pivot comes first in one of a few fixed random orders, so that buckets of the same texts mostly
    agree on it."""
    pivots = F.array(*[F.min_by(F.struct("class_id", "n_shingles"), F.xxhash64("class_id", F.lit(k))) for k in range(PIVOTS)])
    return (
        shared.join(shared.groupBy("band", "bucket").agg(pivots.alias("pivots")), ["band", "bucket"])
        .withColumn("pivot", F.explode("pivots"))
        .where("class_id <> pivot.class_id")
        .where(100 * F.least("n_shingles", "pivot.n_shingles") >= similarity * F.greatest("n_shingles", "pivot.n_shingles"))
        .select(F.least("class_id", "pivot.class_id").alias("a"), F.greatest("class_id", "pivot.class_id").alias("b"))
        .distinct()
    )


def _still_open(placed: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component."""
    several = placed.groupBy("band", "bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return placed.join(several.select("band", "bucket"), ["band", "bucket"], "left_semi")


UNIT = ["band", "bucket", "first", "second"]
MEMBER = "band int, bucket long, first int, second int, block int, class_id long, component long"


def least_agreement(similarity: int, size: int) -> float:
    """The share of equal coordinates that a linked pair falls below once in millions of pairs: five
    standard deviations under its expected value."""
    share = similarity / 100
    return share - 5 * math.sqrt(share * (1 - share) / size)


def _undecided(rows: int, similarity: int):
    """The members of a pair of blocks that may be linked across components: those in a pair that
    agrees in enough coordinates and shares this bucket first of all its buckets."""

    def run(group: pa.Table) -> pa.Table:
        ids, part, side, sizes = (group.column(c).to_numpy() for c in ("class_id", "component", "block", "n_shingles"))
        band, first, second = (group.column(c)[0].as_py() for c in ("band", "first", "second"))
        codes = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint32).reshape(len(ids), -1)
        right, least = np.flatnonzero(side == second), least_agreement(similarity, codes.shape[1])
        open_ = np.zeros(len(ids), bool)
        for i in np.flatnonzero(side == first):
            other = right[(part[right] != part[i]) & ((ids[right] > ids[i]) | (first != second))]
            same = codes[other] == codes[i]
            earlier = same[:, : band * rows].reshape(len(other), band, rows).all(axis=2).any(axis=1)
            near = (same.mean(axis=1) >= least) & ~earlier & (100 * np.minimum(sizes[other], sizes[i]) >= similarity * np.maximum(sizes[other], sizes[i]))
            open_[other[near]] = True
            open_[i] |= near.any()
        return group.select([field.split()[0] for field in MEMBER.split(", ")]).filter(pa.array(open_))

    return run


def _joining_links(words: int, similarity: int):
    """Links between the components of a pair of blocks, by full shingle sets: one for each two parts
    that they join, not all."""

    def run(group: pa.Table) -> pa.Table:
        ids, side = (group.column(c).to_numpy() for c in ("class_id", "block"))
        first, second = group.column("first")[0].as_py(), group.column("second")[0].as_py()
        part = np.unique(group.column("component").to_numpy(), return_inverse=True)[1]
        sets = [shingle_sets(part.column("text"), words) for whole in group.select(["text"]).to_batches() for part in slices(whole, "text")]
        hashes, at = np.concatenate([h for h, _ in sets]), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(a) for _, a in sets]))])
        universe, places = np.unique(hashes, return_inverse=True)
        sizes, own, links = np.diff(at), np.zeros(len(universe), np.int64), []
        for i in np.flatnonzero(side == first):
            own[places[at[i] : at[i + 1]]] = 1
            common = np.add.reduceat(own[places], at[:-1])
            own[places[at[i] : at[i + 1]]] = 0
            linked = (100 * common >= similarity * (sizes + sizes[i] - common)) & (side == second)
            for j in np.flatnonzero(linked):
                if part[i] != part[j]:
                    links.append((ids[i], ids[j]))
                    part[part == part[j]] = part[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: int = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of `docs`: the id, text_hash (xxhash64), n_shingles (size of the text's set of
    distinct word shingles), component_id (smallest id that links lead to, itself included) and kept
    (whether that is its own id).

    Two texts are linked if 100 * |A and B| >= similarity * |A or B|. At a similarity of 0.8 the
    default bands miss a direct link with a probability of 3 in a million. Null and empty texts
    have no shingles and are linked with nothing. Rows with a null id stand alone and are kept.
    Repeated rows are copies of each other; rows that share an id but not the text each follow
    their own text. Other columns of `docs` are ignored.
    """
    text = F.col(text_col).cast("string")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    sketched = tables.stored(
        source.mapInArrow(_sketch("text", words, bands * rows), "id long, text_hash long, n_shingles long, set_key binary, signature binary"),
        "text-signatures",
    )
    usable = sketched.where("id is not null and set_key is not null")
    # a class is numbered by itself, since rows may share an id but not the text
    members = usable.groupBy("set_key").agg(F.min(F.struct("id", "text_hash")).alias("speaker"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    classes = tables.stored(members.select(F.monotonically_increasing_id().alias("class_id"), "*"), "text-classes")
    width = 4 * rows
    buckets = classes.select(
        "class_id", "n_shingles",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda k: F.xxhash64(F.substring(F.col("signature"), k * width + 1, F.lit(width))))).alias("band", "bucket"),
    )
    counts = buckets.groupBy("band", "bucket").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("mass")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("mass") / BLOCK_SHINGLES)).cast("int")
    shared = tables.stored(buckets.join(counts.select("band", "bucket", parts.alias("parts")), ["band", "bucket"]), "shared-buckets")
    wanted = classes.join(shared.select("class_id").distinct(), "class_id").select("class_id", F.col("speaker.id").alias("id"), F.col("speaker.text_hash").alias("text_hash"))
    texts = tables.stored(source.join(wanted, ["id", "text_hash"]).select("class_id", "text").dropDuplicates(["class_id"]), "candidate-texts")
    links = tables.stored(_confirmed(_pivot_pairs(shared, similarity), texts, words, similarity), "text-links")
    joined = connected_components(links, "a", "b").toDF("class_id", "component")
    placed = _still_open(shared.join(joined, "class_id", "left").withColumn("component", F.coalesce("component", "class_id")))
    blocks = placed.join(classes.select("class_id", "signature"), "class_id").withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int"))
    units = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "band", "bucket", "class_id", "component", "n_shingles", "signature", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    undecided = tables.stored(units.groupBy(*UNIT).applyInArrow(_undecided(rows, similarity), MEMBER), "undecided-texts")
    second = undecided.join(texts, "class_id").groupBy(*UNIT).applyInArrow(_joining_links(words, similarity), "a long, b long")
    whole = connected_components(links.unionByName(second), "a", "b")
    placed = classes.join(whole.toDF("class_id", "component"), "class_id", "left").select("set_key", "speaker.id", F.coalesce("component", "class_id").alias("component"))
    labels = placed.join(placed.groupBy("component").agg(F.min("id").alias("least")), "component").select("set_key", F.col("least").alias("component"))
    return (
        sketched.drop("signature").join(labels, "set_key", "left")
        .select(F.col("id").alias(id_col), "text_hash", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of `docs` but for all of each group of near-duplicates except one, that with the
    smallest id. Repeated rows stay once, rows with a null id all stay. Options are those of
    near_duplicates."""
    gone = near_duplicates(docs, id_col, text_col, **options).where("not kept").select(id_col, F.col("text_hash").alias("__text_hash")).distinct()
    keys = [id_col, "__text_hash"]
    known = docs.where(F.col(id_col).isNotNull()).withColumn("__text_hash", F.xxhash64(F.col(text_col).cast("string")))
    return known.join(gone, keys, "left_anti").dropDuplicates(keys).select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of `documents` that share at least 80 % of their two-word shingles."""
    return near_duplicates(tables.read(spark, tables_dir, "documents", "doc_id", "text"), words=2)
