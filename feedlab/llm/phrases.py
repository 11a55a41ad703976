"""Collocations: phrases of several words that occur more often than their parts explain.

A phrase must be frequent, and few of all phrases are, so counting goes twice over the text. The
first pass deals hashed phrases to hash partitions and keeps a Misra-Gries summary of each: a number
of counters above the partition's mass divided by the least count, whose errors together stay below
that count. So no frequent phrase is lost. The second pass counts exactly what the summaries kept, by
64-bit hashes; a task sends a phrase's text along once, not every time.

What leaves the first pass is a bitmap of fixed size. With more frequent phrases than it can tell
apart, more infrequent ones are counted and dropped again; the result is the same.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlab.llm import tables
from feedlab.llm.words import Words, mix64, slices

LONGEST = 4
LEAST = 30
TOP = 2000
SCALE = 2_000_000
#: Text for each hash partition, and the logarithm of the most partitions.
PARTITION_BYTES = 16 << 20
MOST_PARTITIONS = 20
#: Counters of a summary, as a multiple of the fewest that keep every frequent phrase.
SPARE = 4
#: Logarithm of the bits that tell the second pass which phrases to count.
KEPT_BITS = 28
#: Hashes gathered before they are summed up, and text read at once.
BUFFER = 1 << 21
READ_BYTES = 2 << 20
#: Logarithm of the number of phrases that a task remembers to have sent with their texts.
SENT_BITS = 22
TEXTS_AT_ONCE = 1 << 17

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_WORD = ~_BREAKS
_WORD[[9, 32]] = False


class Phrases:
    """Every run of 1 to `longest` words within a piece of text, as hashes that also tell languages
    apart. `runs` yields the number of words, where each run begins, and the hashes."""

    def __init__(self, langs: pa.Array, texts: pa.Array, longest: int):
        self.words, self.longest = Words(texts, _WORD), longest
        codes = langs.dictionary_encode()
        self.names = codes.dictionary.to_pylist()
        self.lang = np.repeat(codes.indices.to_numpy(zero_copy_only=False), np.diff(self.words.at)).astype(np.int64)
        digests = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.names]
        self.seeds = np.array(digests, np.uint64)
        row = np.repeat(np.arange(len(texts)), np.diff(self.words.at))
        self.piece = np.cumsum(_BREAKS[self.words.raw], dtype=np.int64)[self.words.starts] + row if len(row) else row

    def runs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        words = self.words.hashes()
        first = np.arange(len(words))
        hashes = mix64(words ^ self.seeds[self.lang]) if len(words) else words
        yield 1, first, hashes
        for n in range(2, self.longest + 1):
            inside = first < len(words) - n + 1
            first, hashes = first[inside], hashes[inside]
            inside = self.piece[first] == self.piece[first + n - 1]
            first, hashes = first[inside], hashes[inside]
            hashes = mix64(hashes * np.uint64(3) + words[first + n - 1])
            yield n, first, hashes

    def texts(self, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs' words in lower case, with one space between them and a line feed after each run,
        and the runs' sizes in bytes."""
        starts, stops = self.words.starts, self.words.stops
        at = np.concatenate([[0], np.cumsum(stops - starts + 1)])
        plain = np.full(at[-1], 32, np.uint8)
        inner = np.ones(at[-1], dtype=bool)
        inner[at[1:] - 1] = False
        raw = self.words.raw[_WORD[self.words.raw]]
        plain[inner] = raw + np.uint8(32) * ((raw >= 65) & (raw <= 90))
        begin, size = at[first], at[first + n] - at[first]
        data = [np.zeros(0, np.uint8)]
        for i in range(0, len(first), TEXTS_AT_ONCE):
            some = size[i : i + TEXTS_AT_ONCE]
            ends = np.cumsum(some)
            data.append(plain[np.arange(ends[-1]) - np.repeat(ends - some - begin[i : i + TEXTS_AT_ONCE], some)])
            data[-1][ends - 1] = 10
        return np.concatenate(data), size


def _sum_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


class Summary:
    """A Misra-Gries summary with `capacity` counters. A key's count exceeds its counter by `error`
    at most, so a key without a counter occurred at most `error` times. The error is at most the
    mass divided by capacity + 1, also after summaries are merged."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > max(self.capacity, BUFFER // 4):
            self.settle()

    def settle(self) -> None:
        """Count what waits, then take the same from every counter until few enough are left."""
        keys, counts = zip((self.keys, self.counts), *self.waiting, strict=True)
        self.keys, self.counts = _sum_up(np.concatenate(keys), np.concatenate(counts))
        self.waiting = []
        if len(self.keys) > self.capacity:
            less = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            left = self.counts > less
            self.keys, self.counts, self.error = self.keys[left], self.counts[left] - less, self.error + int(less)

    def merge(self, other: Summary) -> None:
        other.settle()
        self.error += other.error
        self.add(other.keys, other.counts)
        self.settle()

    def frequent(self, least: int) -> np.ndarray:
        """All keys that may have occurred `least` times."""
        self.settle()
        return self.keys[self.counts + self.error >= least]


def _dealt(source: DataFrame, bits: int, longest: int) -> DataFrame:
    """(part, mass, keys, counts): hashed phrases by their first `bits` bits. A row has a part's mass
    in one task, or the next 32 bits of its hashes with a byte each for how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass, waiting, size = np.zeros(1 << bits, np.int64), [], 0

        def rows() -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(waiting) >> np.uint64(32 - bits))
            new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            keys, counts = hashes[new], np.diff(np.append(new, len(hashes)))
            part = (keys >> np.uint64(32)).astype(np.int64)
            mass[:] += np.bincount(part, counts, 1 << bits).astype(np.int64)
            times = (counts + 254) // 255
            last = np.cumsum(times) - 1
            keys, part, some = np.repeat(keys, times), np.repeat(part, times), np.full(times.sum(), 255, np.uint8)
            some[last] = counts - 255 * (times - 1)
            edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])).astype(np.int32)
            n = len(edges) - 1
            binary = lambda width, data: pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(edges * np.int32(width)), pa.py_buffer(data)])
            return pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]], pa.int32()), pa.nulls(n, pa.int64()), binary(4, keys.astype(np.uint32)), binary(1, some)], names=names)

        names = ["part", "mass", "keys", "counts"]
        for whole in batches:
            for batch in slices(whole, "text", READ_BYTES):
                for _, _, hashes in Phrases(batch.column("lang"), batch.column("text"), longest).runs():
                    waiting.append(hashes)
                    size += len(hashes)
                if size >= BUFFER:
                    yield rows()
                    waiting, size = [], 0
        if size:
            yield rows()
        parts = np.flatnonzero(mass)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(mass[parts]), pa.nulls(len(parts), pa.binary()), pa.nulls(len(parts), pa.binary())], names=names)

    return source.select("lang", "text").mapInArrow(run, "part int, mass long, keys binary, counts binary")


def _kept(dealt: DataFrame, bits: int, least: int) -> np.ndarray:
    """A bitmap over the first KEPT_BITS bits of a hash: set for all phrases that may be frequent."""
    own = KEPT_BITS - bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            flags = np.zeros(1 << own, np.uint8)
            flags[(summary.frequent(least) >> np.uint64(32 - own)).astype(np.int64)] = 1
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(flags, bitorder="little").tobytes()])], names=["part", "flags"])

        part, mass, summary = None, 0, None
        for batch in batches:
            for now, size, keys, counts in zip(*batch.columns, strict=True):
                if now.as_py() != part:
                    if summary:
                        yield row()
                    part, mass, summary = now.as_py(), 0, None
                if size.is_valid:
                    mass += size.as_py()
                    continue
                summary = summary or Summary(SPARE * (mass // least + 1))
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32).astype(np.uint64), np.frombuffer(counts.as_buffer(), np.uint8).astype(np.int64))
        if summary:
            yield row()

    by_part = dealt.repartition("part").sortWithinPartitions("part", F.col("mass").isNull())
    bitmap = np.zeros(1 << (KEPT_BITS - 3), np.uint8)
    size = 1 << (own - 3)
    for part, flags in by_part.mapInArrow(run, "part int, flags binary").collect():
        bitmap[part * size : (part + 1) * size] = np.frombuffer(flags, np.uint8)
    return bitmap


def _packed(source: DataFrame, bitmap: np.ndarray, bits: int, longest: int) -> DataFrame:
    """(lang, part, total, keys, counts, texts): the phrases of the bitmap by language and by the first
    `bits` bits of their hashes. A row has hashes with how often they occur, and their texts unless this
    task sent them lately; under a null part, a language's number of words."""
    shared = source.sparkSession.sparkContext.broadcast(bitmap)
    names = ["lang", "part", "total", "keys", "counts", "texts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, totals = shared.value, Counter()
        #: the last hash sent with its text, by the first bits; no slot begins with a hash of its own
        sent = np.zeros(1 << SENT_BITS, np.uint64)
        sent[0] = ~np.uint64(0)
        for whole in batches:
            for batch in slices(whole, "text", READ_BYTES):
                found = Phrases(batch.column("lang"), batch.column("text"), longest)
                totals.update(dict(zip(found.names, np.bincount(found.lang, minlength=len(found.names)).tolist(), strict=True)))
                firsts, sizes, hashes = [], [], []
                for n, first, h in found.runs():
                    at = (h >> np.uint64(64 - KEPT_BITS)).astype(np.int64)
                    some = (kept[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                    firsts.append(first[some])
                    hashes.append(h[some])
                    sizes.append(np.full(len(firsts[-1]), n))
                keys, one, counts = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
                if not len(keys):
                    continue
                first, n = np.concatenate(firsts)[one], np.concatenate(sizes)[one]
                slot = (keys >> np.uint64(64 - SENT_BITS)).astype(np.int64)
                new = sent[slot] != keys
                sent[slot[new]] = keys[new]
                group = (found.lang[first] * 2 + new << bits) + (keys >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                group, new = group[order], new[order]
                edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
                data, size = found.texts(first[order][new], n[order][new])
                at = np.zeros(len(keys) + 1, np.int64)
                at[1:][new] = size
                binary = lambda offsets, data: pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
                group = group[edges[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.names, pa.string()).take(pa.array(group >> bits + 1)), pa.array(group & (1 << bits) - 1, pa.int32()), pa.nulls(len(group), pa.int64()),
                    binary(edges * 8, keys[order]), binary(edges * 4, counts[order].astype(np.uint32)), binary(np.cumsum(at)[edges], data),
                ], names=names)
        n = len(totals)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.string()), pa.nulls(n, pa.int32()), pa.array(totals.values(), pa.int64()), *[pa.nulls(n, pa.binary())] * 3], names=names)

    return source.select("lang", "text").mapInArrow(run, "lang string, part int, total long, keys binary, counts binary, texts binary")


def _counted(packed: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n): the phrases that occur `least` times, and under a null phrase the number of all
    words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            keys, counts = _sum_up(*map(np.concatenate, zip(*waiting, strict=True))) if waiting else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            often = counts >= least
            phrases, n = [texts[k] for k in keys[often].tolist()], counts[often].tolist()
            if group[1] is None:
                phrases, n = [None], [total]
            return pa.RecordBatch.from_arrays([pa.array([group[0]] * len(n), pa.string()), pa.array(phrases, pa.binary()).view(pa.string()), pa.array(n, pa.int64())], names=["lang", "phrase", "n"])

        group, total, size, waiting, texts = None, 0, 0, [], {}
        for batch in batches:
            for lang, part, words, keys, counts, lines in zip(*batch.columns, strict=True):
                now = lang.as_py(), part.as_py()
                if now != group:
                    if group:
                        yield rows()
                    group, total, size, waiting, texts = now, 0, 0, [], {}
                if now[1] is None:
                    total += words.as_py()
                    continue
                waiting.append((np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)))
                if len(lines.as_buffer()):
                    texts.update(zip(waiting[-1][0].tolist(), lines.as_py().split(b"\n"), strict=False))
                size += len(waiting[-1][0])
                if size > BUFFER:
                    waiting = [_sum_up(*map(np.concatenate, zip(*waiting, strict=True)))]
                    size = 0
        if group:
            yield rows()

    return packed.repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(run, "lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, phrase, n) for every phrase of 1 to `longest` words that occurs at least `least` times
    in its language, and the number of all words under a null phrase.

    A-Z count as a-z. Phrases don't reach over `.,;:!?` or line ends. A null text is empty, a null
    language `und`. Repeated rows count each time.
    """
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = min(MOST_PARTITIONS, (size // PARTITION_BYTES).bit_length())
    bitmap = _kept(_dealt(source, bits, longest), bits, least)
    return tables.stored(_counted(_packed(source, bitmap, bits, longest), least), "phrase-counts")


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The `top` collocations of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase of at least two words that occurs a times is cut where a / (l + r) is least, l and r
    being the counts of the two parts; that share, in millionths of its greatest value, is the score.
    Ties go to the earliest cut. Phrases that stand within one longer phrase in at least 80 % of cases
    are left out. n is the number of all words of the language. An empty table gives no rows.
    """
    found = phrase_counts(docs, lang_col, text_col, longest, least)
    counts = found.where(F.col("phrase").isNotNull())
    words = F.size(F.split("phrase", " "))
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where("words > 1")
    spans = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")
    within = phrases.where("words > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    whole = phrases.join(within, ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * a")
    cuts = (
        whole.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    )
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr(f"(cast(a as decimal(20, 0)) * {SCALE}) div (cast(l as decimal(20, 0)) + r)"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("cut"))
        .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = found.where(F.col("phrase").isNull()).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of each language in `documents`."""
    return mine_phrases(tables.read(spark, tables_dir, "documents", "lang", "text"))
