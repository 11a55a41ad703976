"""Text quality from a conditional random field over lines.

Every line of a text is good or bad. What speaks for either are measures of the line and of the lines
around it (letters, capitals, symbols, repeated words and so on, each in a few levels), and the label
of the line before. The field is a chain, so the probability of each line's label is exact, by one
forward and one backward pass. The share of a text in good lines, weighted by their length, tells how
likely the whole text is good.

A pass multiplies 2 x 2 matrices. All lines of a batch go through it together in a number of steps
that grows with the logarithm of the longest text; the first line of a text starts the chain anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm import tables
from feedlab.llm.toxicity import fit_curve
from feedlab.llm.words import LETTERS, Words, slices, text_bytes

MAX_TEXTS = 10_000
MAX_LINES = 2_000
STEPS = 150
RATE = 0.1
RIDGE = 1e-4
#: Where a measure's levels begin; one more level stands for a missing neighbour.
EDGES = np.array([0.003, 0.02, 0.05, 0.1, 0.2, 0.35, 0.6, 0.85])
LEVELS = len(EDGES) + 2
AROUND = (-1, 0, 1)

_KINDS = [np.isin(np.arange(256), [ord(c) for c in marks]) for marks in ("0123456789", ".,;:?", "!", "'\"()-", "|\t")]
_KINDS += [(np.arange(256) >= 65) & (np.arange(256) <= 90), LETTERS, ~LETTERS & ~np.any(_KINDS, axis=0) & (np.arange(256) > 32)]
_LINE = np.arange(256) != 10
MEASURES = len(_KINDS) + 8


class Lines:
    """The lines with words of all texts: `at` says where each text's lines begin, `size` is their
    length in bytes, `number` their place in the text from 1, `levels` has a row of measures each."""

    def __init__(self, texts: pa.Array):
        words, lines = Words(texts), Words(texts, _LINE)
        raw, starts, stops = words.raw, lines.starts, lines.stops
        owner = np.searchsorted(starts, words.starts, "right") - 1
        n_words = np.bincount(owner, minlength=len(starts))
        real = n_words > 0
        text = np.repeat(np.arange(len(texts)), np.diff(lines.at))
        breaks = np.concatenate([[0], np.cumsum(~_LINE[raw])])
        begin = text_bytes(texts)[1]
        self.number = (breaks[starts] - breaks[begin[text]] + 1)[real]
        self.size = (stops - starts)[real]
        self.at = np.concatenate([[0], np.cumsum(real)])[lines.at]
        if not len(self.size):
            self.levels = np.zeros((0, MEASURES), np.uint8)
            return
        size, count = np.maximum(1, stops - starts), np.maximum(1, n_words)
        measures = []
        for kind in _KINDS:
            total = np.concatenate([[0], np.cumsum(kind[raw], dtype=np.int64)])
            measures.append((total[stops] - total[starts]) / size)
        hashes = words.hashes()
        again = np.zeros(len(hashes), dtype=bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        order = np.lexsort((hashes, owner))
        known = np.zeros(len(hashes), dtype=bool)
        known[1:] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        line_hashes = lines.hashes()
        order_lines = np.lexsort((line_hashes, text))
        copied = np.zeros(len(starts), dtype=bool)
        copied[order_lines[1:]] = (line_hashes[order_lines][1:] == line_hashes[order_lines][:-1]) & (text[order_lines][1:] == text[order_lines][:-1])
        last = raw[words.stops[np.searchsorted(owner, np.arange(len(starts)), "right") - 1] - 1]
        measures += [
            np.bincount(owner, again, len(starts)) / count, np.bincount(owner[order], known, len(starts)) / count,
            copied, np.log2(size) / 16, np.log2(count) / 12, count / size, np.isin(last, [33, 46, 63]), (raw[starts] >= 65) & (raw[starts] <= 90),
        ]
        self.levels = np.digitize(np.stack(measures, axis=1)[real], EDGES).astype(np.uint8)


def _around(levels: np.ndarray, first: np.ndarray, shift: int) -> np.ndarray:
    """Each line's neighbour's levels; the last level where the text has none."""
    if not shift:
        return levels
    out = np.full_like(levels, LEVELS - 1)
    if shift < 0:
        out[1:] = levels[:-1]
        out[first] = LEVELS - 1
    else:
        out[:-1] = levels[1:]
        out[np.flatnonzero(first)[1:] - 1] = LEVELS - 1
    return out


def _products(steps: np.ndarray, longest: int) -> np.ndarray:
    """Products of each matrix with those before it, back to the start of its text at least. Lines
    are the last dimension."""
    out, reach = steps, 1
    while reach < longest:
        joined = out.copy()
        joined[:, :, reach:] = out[:, :1, :-reach] * out[:1, :, reach:] + out[:, 1:, :-reach] * out[1:, :, reach:]
        out = joined / np.maximum(joined[0], joined[1]).max(axis=0)
        reach *= 2
    return out


@dataclass
class QualityModel:
    """Weights for a good line by neighbour, measure and level, scores of the labels that follow each
    other (the third row starts a text), and the curve from good share to probability."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros((len(AROUND), MEASURES, LEVELS)))
    follow: np.ndarray = field(default_factory=lambda: np.zeros((3, 2)))
    intercept: float = 0.0
    slope: float = 1.0

    def marginals(self, levels: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each line is good, and those of (label before, label), by line."""
        first = np.zeros(len(levels), dtype=bool)
        first[at[:-1][np.diff(at) > 0]] = True
        good = np.zeros(len(levels))
        for k, shift in enumerate(AROUND):
            near = _around(levels, first, shift)
            for m in range(MEASURES):
                good += self.weights[k, m][near[:, m]]
        scores = np.where(first, self.follow[2][None, :, None], self.follow[:2, :, None])
        scores[:, 1] += np.clip(good, -50, 50)
        steps = np.exp(scores - scores.max(axis=(0, 1)))
        longest = int(np.diff(at).max(initial=1)) + 1
        before, after = np.ones((2, len(levels))), np.ones((2, len(levels)))
        before[:, 1:] = _products(steps, longest)[0, :, :-1]
        before[:, first] = 1
        after[:, :-1] = _products(steps[:, :, :0:-1].transpose(1, 0, 2), longest).sum(axis=0)[:, ::-1]
        pairs = before[:, None] * steps * after
        pairs /= pairs.sum(axis=(0, 1))
        return pairs[:, 1].sum(axis=0), pairs

    def shares(self, good: np.ndarray, size: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The share of each text in good lines; 0 for texts without words."""
        total = np.concatenate([[0], np.cumsum(size)])[at]
        kept = np.concatenate([[0], np.cumsum(size * good)])[at]
        return np.clip(np.diff(kept) / np.maximum(1, np.diff(total)), 0, 1)

    def probability(self, shares: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * _log_odds(shares), -500, 500)))


def _log_odds(shares: np.ndarray) -> np.ndarray:
    inner = np.clip(shares, 1e-3, 1 - 1e-3)
    return np.log(inner / (1 - inner))


def _learn(model: QualityModel, levels: np.ndarray, at: np.ndarray, good: np.ndarray) -> None:
    """Raise the likelihood of the texts' labels on all their lines by gradient steps of adaptive
    length (Adam). Every text weighs the same."""
    lengths = np.diff(at)
    first = np.zeros(len(levels), dtype=bool)
    first[at[:-1]] = True
    label = np.repeat(good, lengths)
    weight = np.repeat(1 / (lengths * len(lengths)), lengths)
    near = [_around(levels, first, shift) for shift in AROUND]
    true = np.bincount(np.where(first, 4, 2 * label) + label, weight, 6).reshape(3, 2)
    state = [(x, np.zeros_like(x), np.zeros_like(x)) for x in (model.weights, model.follow)]
    for step in range(1, STEPS + 1):
        p, pairs = model.marginals(levels, at)
        off = weight * (label - p)
        slope = np.array([[np.bincount(n[:, m], off, LEVELS) for m in range(MEASURES)] for n in near])
        pairs = pairs * weight
        follow = true - np.concatenate([pairs[:, :, ~first].sum(axis=2), pairs[:, :, first].sum(axis=(0, 2))[None]])
        for (x, mean, square), g in zip(state, (slope, follow), strict=True):
            g = g - RIDGE * x
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Levels and lengths of every text's lines, as bytes."""
    for whole in batches:
        for batch in slices(whole, "text"):
            found = Lines(batch.column("text"))
            cut = list(zip(found.at[:-1], found.at[1:], strict=True))
            columns = [pa.array([x[a:b].tobytes() for a, b in cut], pa.binary()) for x in (found.levels, found.size.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), *columns], names=["id", "good", "levels", "size"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_texts: int = MAX_TEXTS, max_lines: int = MAX_LINES) -> QualityModel:
    """Learn from the rows of `docs` that `labels` (id, quality 0 or 1) covers.

    Of more than `max_texts` labels an even share by a hash of the id is used, and no text of more than
    `max_lines` lines, which bounds what reaches the driver. A quarter of the texts sets the
    probability curve only. Without labels every text with words scores 0.5.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col("quality").cast("int").alias("good")).where("id is not null and good in (0, 1)").groupBy("id").agg(F.min("good").alias("good"))
    share = min(1.0, max_texts / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.lit(1_000_003 * share))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "id")
    found = source.select("id", "good", "text").mapInArrow(_measured, "id long, good int, levels binary, size binary")
    found = found.where(F.octet_length("levels").between(1, max_lines * MEASURES)).orderBy("id", "levels").toPandas()
    model = QualityModel()
    if not len(found):
        return model
    hold = (found["id"] * 2_654_435_761 % 2**32 % 4 == 0).to_numpy()
    gathered = []
    for some in (found[~hold], found[hold]):
        levels = np.frombuffer(b"".join(some["levels"]), np.uint8).reshape(-1, MEASURES)
        at = np.concatenate([[0], np.cumsum([len(x) // MEASURES for x in some["levels"]])]).astype(np.int64)
        gathered.append((levels, at, np.frombuffer(b"".join(some["size"]), np.int64), some["good"].to_numpy(np.int64)))
    levels, at, _, good = gathered[0]
    if len(good):
        _learn(model, levels, at, good)
    levels, at, size, good = gathered[1]
    if len(good):
        shares = model.shares(model.marginals(levels, at)[0], size, at)
        model.intercept, model.slope = fit_curve(_log_odds(shares), good, np.ones(len(good)))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """`docs` without its text but with bad_lines (the numbers of the lines more likely bad than good,
    from 1) and quality (the probability that the text is good).

    Whole texts are read. Blank lines have no label. Texts that are null, empty or without words score
    as texts without any good line. Repeated rows stay and score alike. Columns of `docs` with these
    names are replaced.
    """
    keep = [c for c in docs.columns if c not in (text_col, "bad_lines", "quality")]
    source = docs.select(*keep, F.col(text_col).cast("string").alias("__text"))
    schema = source.select(*keep, F.lit(None).cast("array<int>").alias("bad_lines"), F.lit(0.0).alias("quality")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch in slices(whole, "__text"):
                lines = Lines(batch.column("__text"))
                good = model.marginals(lines.levels, lines.at)[0] if len(lines.size) else np.zeros(0)
                bad = good < 0.5
                offsets = np.concatenate([[0], np.cumsum(bad)])[lines.at]
                numbers = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(lines.number[bad], pa.int32()))
                quality = model.probability(model.shares(good, lines.size, lines.at))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], numbers, pa.array(quality)], names=schema.names)

    return source.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the fixed third that the model never learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every whole text of `documents`, learnt from the labels outside the held-out
    third."""
    docs = tables.read(spark, tables_dir, "documents", "doc_id", "text")
    model = train(docs, tables.read(spark, tables_dir, "labels", "doc_id", "quality").where(~held_out()))
    found = score_quality(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"), F.size("bad_lines").alias("n_bad_lines"))
