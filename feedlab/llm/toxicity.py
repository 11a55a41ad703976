"""Toxic passages as maximum-scoring segments of token log-odds.

A token's log-odds between toxic and other texts come from counts under Dirichlet priors, for whole
words and for their first letters, so that new endings of a toxic stem count too. Every other token
costs a little, and one linear scan per text finds all its maximal scoring segments (Ruzzo and
Tompa). The best segments of a harmless text grow with its length as extreme values do (Karlin and
Altschul); taking that growth away makes texts of all lengths comparable.

In toxic texts a feature counts once for each family of texts, that is, texts with the same
smallest hash of a word pair: copies of one text are one piece of evidence, not many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm import tables
from feedlab.llm.words import LETTERS, Words, mix64, slices

PREFIXES = (None, 6, 5, 4)
COST = 0.1
LEAST_FAMILIES = 4
LEAST_LOG_ODDS = 3.0
MAX_LABELS = 500_000
PRIOR = 0.5
CERTAIN = 10.0


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their log-odds, the decay of chance scores (`decay`), and the
    logistic curve from evidence to probability."""

    features: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def token_scores(self, words: Words) -> np.ndarray:
        """Log-odds of each word by its longest known feature; 0 where none is known and for a word
        that only repeats the one before it in its text."""
        out = np.zeros(len(words.starts))
        if len(self.features):
            for prefix in reversed(PREFIXES):
                hashes = feature_hashes(words, prefix)
                at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
                known = self.features[at] == hashes
                out[known] = self.scores[at[known]]
            whole = words.hashes()
            same = whole[1:] == whole[:-1]
            same[words.at[(words.at > 0) & (words.at < len(whole))] - 1] = False
            out[1:][same] = 0
        return out

    def evidence(self, segments: list[tuple[int, int, float]], n: int) -> float:
        """How far the best segments lie above what chance gives in n tokens, as a natural
        logarithm, from 0 to CERTAIN."""
        best = total = 0.0
        for r, score in enumerate(sorted((s for _, _, s in segments), reverse=True), start=1):
            total += self.decay * score - math.log(n) + math.log(r)
            best = max(best, total)
        return min(best, CERTAIN)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.intercept + self.slope * evidence))))


def feature_hashes(words: Words, prefix: int | None) -> np.ndarray:
    return mix64(words.hashes(prefix) + np.uint64(prefix or 0))


def maximal_segments(scores: np.ndarray, cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of one text, where every token without a
    score costs `cost`. Each is a run of tokens whose every beginning and end has a positive sum."""
    #: first and last token, the sums before and after them, and the last segment with a lower sum before
    found: list[tuple[int, int, float, float, int]] = []
    total, previous = 0.0, -1
    for i in np.flatnonzero(scores):
        total -= cost * (i - previous - 1)
        previous = int(i)
        first, before, total = int(i), total, total + float(scores[i])
        if scores[i] < 0:
            continue
        j = len(found) - 1
        while j >= 0:
            if found[j][2] >= before:
                j = found[j][4]
            elif found[j][3] < total:
                first, _, before, _, lower = found[j]
                del found[j:]
                j = lower
            else:
                break
        found.append((first, int(i), before, total, j))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, family, n): family is null in texts that aren't toxic."""

    def rows(features: np.ndarray, families: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
        family = pa.nulls(len(features), pa.int64()) if families is None else pa.array(families.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), family, pa.array(n)], names=["feature", "family", "n"])

    clean = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for whole in batches:
        for batch in slices(whole, "text"):
            words = Words(batch.column("text"), LETTERS)
            toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False) == 1, np.diff(words.at))
            full = words.hashes()
            some = np.diff(words.at) > 0
            following = np.roll(full, -1)
            following[words.at[1:][some] - 1] = 0
            pair_hashes = mix64(full * np.uint64(3) + following)
            family = np.repeat(np.minimum.reduceat(pair_hashes, words.at[:-1][some]), np.diff(words.at)[some]) if len(full) else full
            features = [feature_hashes(words, p) for p in PREFIXES]
            pairs = np.unique(np.stack([np.concatenate([f[toxic] for f in features]), np.tile(family[toxic], len(features))]), axis=1)
            yield rows(pairs[0], pairs[1], np.zeros(pairs.shape[1], np.int64))
            keys, n = np.unique(np.concatenate([f[~toxic] for f in features]), return_counts=True)
            keys, back = np.unique(np.concatenate([clean[0], keys]), return_inverse=True)
            clean = keys, np.bincount(back, np.concatenate([clean[1], n]), len(keys)).astype(np.int64)
            if len(keys) > 1_000_000:
                yield rows(keys, None, clean[1])
                clean = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(clean[0]):
        yield rows(clean[0], None, clean[1])


def _decay(scores: np.ndarray, rates: np.ndarray, cost: float) -> float:
    """The positive root of E[exp(root * score)] = 1 over the tokens of harmless texts."""
    rest = 1 - rates.sum()
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        if (rates * np.exp(np.minimum(middle * scores, 600))).sum() + rest * math.exp(-middle * cost) < 1:
            low = middle
        else:
            high = middle
    return low


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a slightly regularised logistic curve, by Newton's method. A step is
    halved until it lowers the loss, so the fit also settles where evidence parts the labels."""
    x = np.stack([np.ones_like(evidence), evidence], axis=1)
    beta, ridge = np.zeros(2), np.array([1e-3, 1e-1])

    def loss(beta: np.ndarray) -> float:
        z = x @ beta
        return float((weight * (np.logaddexp(0, z) - toxic * z)).sum() + (ridge * beta**2).sum() / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        slope = x.T @ (weight * (toxic - p)) - ridge * beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        while np.abs(step).max() > 1e-9 and loss(beta + step) > loss(beta):
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), max(0.0, float(beta[1]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          max_labels: int = MAX_LABELS) -> ToxicityModel:
    """Learn from the rows of `docs` that `labels` (id, toxic 0 or 1) covers.

    A quarter of the labelled texts is kept back from the counts and sets the probability curve.
    Of more than `max_labels` labels an even share by a hash of the id is used, which bounds what is
    broadcast and how many features there can be. Without toxic labels every text scores about 0.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_labels / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.lit(1_000_003 * share))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "id")
    kept_back = F.pmod(F.xxhash64("id", F.lit("curve")), F.lit(4)) == 0
    counts = (
        source.where(~kept_back).select("text", "toxic").mapInArrow(_counts, "feature long, family long, n long")
        .groupBy("feature", "family").agg(F.sum("n").alias("n"))
        .groupBy("feature").agg(F.count("family").alias("t"), F.sum("n").alias("n"))
    )
    counts = tables.stored(counts, "toxicity-counts")
    size, toxic, other = counts.agg(F.count("*"), F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    log_odds = F.log((F.col("t") + PRIOR) / (toxic + PRIOR * size + 1)) - F.log((F.col("n") + PRIOR) / (other + PRIOR * size + 1))
    strong = (
        counts.where(F.col("t") >= LEAST_FAMILIES).withColumn("score", log_odds).where(F.col("score") >= LEAST_LOG_ODDS)
        .orderBy(F.desc("score"), "feature").toPandas()
    )
    features = strong["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    scores = strong["score"].to_numpy(float)
    model = ToxicityModel(features[order], scores[order])
    model.decay = _decay(scores, (strong["n"].to_numpy(float) + 1 / max(1, len(strong))) / (other + 1), COST)
    seen = (
        find_passages(source.where(kept_back), model, "text").groupBy(F.round("evidence", 1).alias("evidence"), "toxic").count().toPandas()
    )
    model.intercept, model.slope = fit_curve(*(seen[c].to_numpy(float) for c in ("evidence", "toxic", "count"))) if len(seen) else (-5.0, 1.0)
    return model


def find_passages(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """`docs` without its text (unless `keep_text`) but with passages (the toxic passages in order, each
    with its text and score), evidence (0 to 10) and toxicity (a probability).

    Whole texts are scanned. Null and empty texts have no passages and no evidence. Repeated rows
    stay and score alike. Columns of `docs` with these names are replaced.
    """
    added = ("passages", "evidence", "toxicity")
    keep = [c for c in docs.columns if c != text_col and c not in added]
    source = docs.select(*keep, F.col(text_col).cast("string").alias("__text"))
    n_kept = len(keep) + keep_text
    schema = source.withColumnRenamed("__text", text_col).select(*[*keep, text_col][:n_kept], F.lit(None).cast("array<struct<text:string,score:double>>").alias("passages"), F.lit(0.0).alias("evidence"), F.lit(0.0).alias("toxicity")).schema
    kind = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch in slices(whole, "__text"):
                words = Words(batch.column("__text"), LETTERS)
                scores = model.token_scores(words)
                hits = np.concatenate([[0], np.cumsum(scores != 0)])[words.at]
                passages: list[list] = [[] for _ in range(batch.num_rows)]
                evidence = np.zeros(batch.num_rows)
                for i in np.flatnonzero(np.diff(hits)):
                    first, last = words.at[i], words.at[i + 1]
                    segments = maximal_segments(scores[first:last])
                    evidence[i] = model.evidence(segments, last - first)
                    passages[i] = [
                        {"text": words.raw[words.starts[first + a] : words.stops[first + b]].tobytes().decode("utf-8", "replace"), "score": s}
                        for a, b, s in segments if model.decay * s > math.log(last - first)
                    ]
                toxicity = [model.probability(e) for e in evidence]
                yield pa.RecordBatch.from_arrays([*batch.columns[:n_kept], pa.array(passages, kind), pa.array(evidence), pa.array(toxicity, pa.float64())], names=schema.names)

    return source.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row belongs to the fixed share that models never learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def train_on_tables(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    labels = tables.read(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out())
    return train(docs, labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every whole text of `documents`, learnt from the labels outside the held-out
    fifth."""
    docs = tables.read(spark, tables_dir, "documents", "doc_id", "text")
    found = find_passages(docs, train_on_tables(spark, tables_dir, docs))
    return found.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
