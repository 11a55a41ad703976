"""A hidden Markov language model of the corpus, and every text's exact likelihood under it.

The states emit symbols: the end of a text, each of the most frequent words, or a class of words
with the same last letters; a class emits its words by their corpus counts. So any word has a
probability, and the tables that executors hold keep their size however large the vocabulary grows.
Counts of frequent words are held by every executor; the rest are joined by Spark.

Baum-Welch runs over all training texts. Partitions add up their expected counts, Spark sums them,
and the driver only ever sees one row per symbol. Texts are scored by the scaled forward recursion
over their whole length, many texts side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm import tables
from feedlab.llm.words import Words, slices

STATES = 8
ROUNDS = 4
OWN_WORDS = 8192
SPELLINGS = 1024
HELD_WORDS = 500_000
PIECE = 64
FIRST_TEXTS = 400
ADDED = 0.1
PRIOR = 500.0


def spellings(words: Words) -> np.ndarray:
    """The class of each word by its last two bytes, without regard to case."""
    last = words.raw[words.stops - 1].astype(np.int64) & 0xDF
    before = words.raw[np.maximum(words.stops - 2, words.starts)].astype(np.int64) & 0xDF
    return (last * 251 + before * 7) % SPELLINGS


@dataclass
class Vocabulary:
    """Held words (sorted hashes) with their counts and symbols, and the size of each class. Symbol
    0 is the end of a text; classes follow, then the words with a symbol of their own."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    ends: int
    tokens: int
    types: int

    @property
    def n_symbols(self) -> int:
        return 1 + SPELLINGS + int((self.symbols > SPELLINGS).sum())

    def frequencies(self) -> np.ndarray:
        """Smoothed share of every symbol among the training tokens."""
        counts = np.zeros(self.n_symbols)
        counts[0] = self.ends
        counts[1 : SPELLINGS + 1] = self.class_tokens
        own = self.symbols > SPELLINGS
        counts[self.symbols[own]] = self.counts[own]
        return (counts + ADDED) / (counts + ADDED).sum()


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text", 8 << 20):
            rows = []
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                rows.append((words.hashes(), spellings(words)))
            hashes, classes = (np.concatenate(x) for x in zip(*rows, strict=True))
            keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(classes[first].astype(np.int32)), pa.array(n)], names=["word", "spelling", "n"])


def count_vocabulary(texts: DataFrame, held: int = HELD_WORDS, own: int = OWN_WORDS) -> tuple[Vocabulary, DataFrame]:
    """Word counts of the column text, and the table (word, n) of the words not held."""
    counted = tables.stored(
        texts.select("text").mapInArrow(_count_words, "word long, spelling int, n long").groupBy("word").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n")), "word-counts")
    level = F.floor(F.log2("n")).cast("int")
    sizes = {r[0]: r[1] for r in counted.groupBy(level).count().collect()}
    least = max(sizes, default=0) + 1
    while least > 0 and sum(n for k, n in sizes.items() if k >= least - 1) <= held:
        least -= 1
    frequent = counted.where(level >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, counts, spelling = (frequent[c].to_numpy(np.int64) for c in ("word", "n", "spelling"))
    symbols = np.where(np.arange(len(words)) < own, SPELLINGS + 1 + np.arange(len(words)), spelling + 1)
    classes = {r["spelling"]: r for r in counted.groupBy("spelling").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()}
    class_tokens, class_words = (np.array([classes[k][c] if k in classes else 0 for k in range(SPELLINGS)], np.int64) for c in ("n", "types"))
    tokens, types, ends = int(class_tokens.sum()), int(class_words.sum()), texts.count()
    class_tokens -= np.bincount(spelling[:own], counts[:own], SPELLINGS).astype(np.int64)
    class_words -= np.bincount(spelling[:own], minlength=SPELLINGS)
    order = np.argsort(words.view(np.uint64))
    vocabulary = Vocabulary(words.view(np.uint64)[order], counts[order], symbols[order], class_tokens, class_words, ends, tokens + ends, types + (ends > 0))
    return vocabulary, counted.where(level < least).select("word", "n")


CODED = "row long, learn boolean, n_tokens long, n_known long, log_counts double, log_classes double, symbols binary, rare array<long>"


def _encode(vocabulary):
    """Symbols of each text, and of its tokens: log_counts, the sum of log10(count + 0.1) over held
    words and the end; log_classes, what turns symbol into word probabilities but for rare words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        sizes = np.log10(v.class_tokens + ADDED * (v.class_words + 1))
        end = np.log10(v.ends + ADDED)
        for whole in batches:
            for batch in slices(whole, "text"):
                words = Words(batch.column("text"))
                hashes, symbols = words.hashes(), spellings(words) + 1
                place = np.minimum(np.searchsorted(v.words, hashes), max(0, len(v.words) - 1))
                held = v.words[place] == hashes if len(v.words) else np.zeros(len(hashes), bool)
                symbols[held] = v.symbols[place[held]]
                logs = np.zeros(len(hashes))
                logs[held] = np.log10(v.counts[place[held]] + ADDED)
                within = np.zeros(len(hashes))
                grouped = symbols <= SPELLINGS
                within[grouped] = logs[grouped] - sizes[symbols[grouped] - 1]
                sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[words.at]) for x in (held, logs, within)]
                ended = np.insert(symbols.astype(np.uint16), words.at[1:], 0)
                at = words.at + np.arange(len(words.at))
                rare = np.concatenate([[0], np.cumsum(~held)])[words.at]
                yield pa.RecordBatch.from_arrays([
                    batch.column("kept"), batch.column("row"), batch.column("learn"), pa.array(np.diff(at)), pa.array(sums[0].astype(np.int64) + (v.ends > 0)), pa.array(sums[1] + end), pa.array(sums[2]),
                    pa.array([ended[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[~held].view(np.int64))),
                ], names=["kept", "row", "learn", "n_tokens", "n_known", "log_counts", "log_classes", "symbols", "rare"])

    return run


def first_centres(texts: list[np.ndarray], size: int, states: int) -> np.ndarray:
    """A column for each state: the mean shares of all symbols, as square roots, in a group of similar
    texts."""
    counts = np.stack([np.bincount(t, minlength=size) for t in texts]) if texts else np.zeros((1, size))
    shape = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
    centres = shape[[int(counts.sum(axis=1).argmax())]]
    while len(centres) < states:
        centres = np.vstack([centres, shape[(shape @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (shape @ centres.T).argmax(axis=1)
        centres = np.stack([shape[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(states)])
    return centres.T


def grouped_counts(centres: np.ndarray, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often each symbol stands in the texts nearest to each centre."""
    total = np.zeros(centres.shape)
    for a, b in zip(at, at[1:], strict=False):
        found, n = np.unique(symbols[a:b], return_counts=True)
        total[found, (np.sqrt(n) @ centres[found]).argmax()] += n
    return total


def first_model(grouped: np.ndarray, frequencies: np.ndarray, seed: int = 0) -> Model:
    """States that begin as groups of similar texts, given the symbol counts of each group."""
    states = grouped.shape[1]
    emits = grouped.T + PRIOR * frequencies * np.random.default_rng(seed).uniform(0.9, 1.1, (states, len(frequencies)))
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), moves, (emits / emits.sum(axis=1, keepdims=True)).T)


def expected_counts(model: Model, symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions in all texts, cut into pieces of PIECE tokens that each
    begin anew. `at` says where each text begins in `symbols`."""
    pieces = np.concatenate([np.arange(a, b, PIECE) for a, b in zip(at, at[1:], strict=False)] or [np.zeros(0, np.int64)])
    ends = np.minimum(pieces + PIECE, at[np.searchsorted(at, pieces, "right")]) if len(pieces) else pieces
    states = len(model.start)
    starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros(model.emits.shape)
    for first in range(0, len(pieces), 4096):
        place = pieces[first : first + 4096] + np.arange(PIECE)[:, None]
        real = place < ends[first : first + 4096]
        found = symbols[np.minimum(place, len(symbols) - 1)]
        likely = np.where(real[..., None], model.emits[found], 1.0)
        ahead, scale = np.empty(likely.shape), np.empty(real.shape)
        state = np.broadcast_to(model.start, likely.shape[1:])
        for t in range(PIECE):
            state = (state @ model.moves if t else state) * likely[t]
            scale[t] = state.sum(axis=1)
            state = ahead[t] = state / scale[t][:, None]
        back = np.ones(likely.shape[1:])
        for t in range(PIECE - 1, -1, -1):
            share = ahead[t] * back
            ahead_t = ahead[t - 1] if t else None
            weighted = likely[t] * back / scale[t][:, None]
            if t:
                moves += model.moves * ((ahead_t * real[t][:, None]).T @ weighted)
                back = weighted @ model.moves.T
            else:
                starts += share.sum(axis=0)
            ahead[t] = share
        flat, weight = found[real], ahead[real]
        for k in range(states):
            emits[:, k] += np.bincount(flat, weight[:, k], len(emits))
    return starts, moves, emits


def log_likelihoods(model: Model, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    """log10 of the exact probability of each text, by the scaled forward recursion. Texts run side
    by side, longest first, and leave as they end."""
    sizes = np.diff(at)
    order = np.argsort(-sizes, kind="stable")
    begin, left = at[:-1][order], sizes[order]
    out = np.zeros(len(sizes))
    state = np.broadcast_to(model.start, (len(sizes), len(model.start)))
    running = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), "left")
    for t, n in enumerate(running):
        state = (state[:n] @ model.moves if t else state[:n]) * model.emits[symbols[begin[:n] + t]]
        scale = state.sum(axis=1)
        out[:n] += np.log10(scale)
        state /= scale[:, None]
    result = np.empty(len(sizes))
    result[order] = out
    return result


def _sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    parts = batch.column("symbols").to_pylist()
    return np.frombuffer(b"".join(parts), np.uint16), np.concatenate([[0], np.cumsum([len(p) // 2 for p in parts])]).astype(np.int64)


def _drawn(learn: DataFrame, n: int) -> list[np.ndarray]:
    """The beginnings of `n` different texts, drawn from the whole table by a hash of the text."""
    hashed = learn.select(F.xxhash64("symbols").alias("drawn"), F.substring("symbols", 1, 20_000).alias("symbols"))
    chosen = [r["drawn"] for r in hashed.select("drawn").distinct().orderBy("drawn").limit(n).collect()]
    rows = hashed.where(F.col("drawn").isin(chosen)).groupBy("drawn").agg(F.min("symbols").alias("symbols")).collect()
    return [np.frombuffer(r["symbols"], np.uint16) for r in sorted(rows, key=lambda r: r["drawn"])]


def _summed(learn: DataFrame, count: Callable[[np.ndarray, np.ndarray], np.ndarray], lines: int, states: int) -> np.ndarray:
    """The sum of `count`, a table of `lines` by `states`, over all texts."""
    names = [f"s{k}" for k in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((lines, states))
        for batch in batches:
            total += count(*_sequences(batch))
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, k]) for k in range(states))], names=["line", *names])

    sums = learn.mapInArrow(run, "line long, " + ", ".join(f"{n} double" for n in names)).groupBy("line").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    total = np.zeros((lines, states))
    total[sums["line"].to_numpy(np.int64)] = sums[names].to_numpy(float)
    return total


def train(coded: DataFrame, vocabulary: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all texts of `coded` that are for learning. The states begin as groups of all
    these texts, by the nearest of a few centres, so the order of the table doesn't matter."""
    learn = coded.where("learn").select("symbols")
    frequencies = vocabulary.frequencies()
    size, context = len(frequencies), coded.sparkSession.sparkContext
    centres = context.broadcast(first_centres(_drawn(learn, FIRST_TEXTS), size, states))
    model = first_model(_summed(learn, lambda symbols, at: grouped_counts(centres.value, symbols, at), size, states), frequencies)
    for _ in range(rounds):
        shared = context.broadcast(model)

        def count(symbols: np.ndarray, at: np.ndarray, shared=shared) -> np.ndarray:
            starts, moves, emits = expected_counts(shared.value, symbols, at)
            return np.vstack([emits, moves, starts])

        total = _summed(learn, count, size + states + 1, states)
        emits = total[:size] + PRIOR * frequencies[:, None]
        moves, start = total[size:-1] + 1.0, total[-1] + 1.0
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """`docs` without its text but with n_tokens (words and one end), n_known (tokens that the
    training texts hold), train_tokens, base_score and score: log10 of the text's probability by word
    counts alone and by the model, which learns from the rows where `learn` is true.

    Null and empty texts are an end alone. Repeated rows stay and score alike. Without any row to
    learn from, all words are equally likely. Columns of `docs` with these names are replaced.
    """
    made = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    keep = [c for c in docs.columns if c != text_col and c not in made]
    source = docs.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).cast("string").alias("text"))
    vocabulary, rare_words = count_vocabulary(source.where("learn").select("text"))
    kept = source.select("kept").schema["kept"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    coded = tables.stored(source.mapInArrow(_encode(shared), f"kept {kept}, {CODED}"), "text-symbols")
    model = docs.sparkSession.sparkContext.broadcast(train(coded, vocabulary, states, rounds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likelihoods = log_likelihoods(model.value, *_sequences(batch))
            yield batch.set_column(batch.num_columns - 1, "symbols", pa.array(likelihoods))

    numbers = "kept", "row", "n_tokens", "n_known", "log_counts", "log_classes"
    scored = coded.select(*numbers, "symbols").mapInArrow(run, f"kept {kept}, row long, n_tokens long, n_known long, log_counts double, log_classes double, symbols double")
    rest = (
        coded.select("row", F.explode("rare").alias("word")).join(rare_words, "word", "left").groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("log_rare"), F.count("n").alias("n_rare"))
    )
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    total = float(np.log10(vocabulary.tokens + ADDED * (vocabulary.types + 1)))
    return scored.join(rest, "row", "left").select(
        "kept.*", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens") * total).alias("base_score"), (F.col("symbols") + F.col("log_classes") + log_rare).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likelihood of every whole text of `documents` under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = tables.read(spark, tables_dir, "documents", "doc_id", "text").withColumn("held_out", held_out)
    return score_texts(docs, ~held_out)
