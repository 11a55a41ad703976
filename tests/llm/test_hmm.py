import collections
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlab.llm import hmm


def test_likelihood_is_the_sum_over_all_state_paths():
    draw = np.random.default_rng(0)
    start, moves, emits = (x / x.sum(axis=-1, keepdims=True) for x in (draw.random(3), draw.random((3, 3)), draw.random((3, 5))))
    model = hmm.Model(start, moves, emits.T)
    texts = [[0, 3, 1, 4], [2], [1, 1, 0], [4, 2, 2, 0, 1]]
    found = hmm.log_likelihoods(model, np.concatenate(texts).astype(np.uint16), np.cumsum([0, *map(len, texts)]))
    for text, value in zip(texts, found, strict=True):
        total = sum(
            start[path[0]] * math.prod(emits[s, x] for s, x in zip(path, text, strict=True)) * math.prod(moves[a, b] for a, b in itertools.pairwise(path))
            for path in itertools.product(range(3), repeat=len(text)))
        assert value == pytest.approx(math.log10(total))
    counted = hmm.expected_counts(model, np.concatenate(texts).astype(np.uint16), np.cumsum([0, *map(len, texts)]))
    assert [float(x.sum()) for x in counted] == pytest.approx([4, 9, 13])


def test_expected_counts_raise_the_likelihood():
    draw = np.random.default_rng(1)
    symbols = np.repeat(draw.integers(0, 6, 300), 5).astype(np.uint16)
    at = np.arange(0, 1501, 50)
    model = hmm.Model(np.full(2, 0.5), np.array([[0.7, 0.3], [0.4, 0.6]]), (lambda x: x / x.sum(axis=0))(draw.random((6, 2))))
    last = -math.inf
    for _ in range(8):
        value = hmm.log_likelihoods(model, symbols, at).sum()
        assert value >= last - 1e-9
        last = value
        starts, moves, emits = hmm.expected_counts(model, symbols, at)
        model = hmm.Model(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def corpus(n=400):
    draw = random.Random(3)
    tongues = [[f"{c}{i}" for i in range(60)] for c in "abc"]
    rows = [(i, " ".join(draw.choices(tongues[i % 3], k=draw.randint(5, 80))), i % 10 > 0, "x") for i in range(n)]
    return rows + [(n, None, True, "x"), (n + 1, "", False, "x"), (n + 2, "never seen", False, "x"), (n + 2, "never seen", False, "x"), (n + 3, "a1 " * 50_000, False, "x")]


def test_scores_against_counted_words_and_held_out_texts(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, row string")
    counts = collections.Counter()
    for _, text, learn, _ in rows:
        if learn:
            counts.update([*(text or "").split(), "\n"])
    tokens, size = sum(counts.values()), len(counts)
    for held in (hmm.HELD_WORDS, 30):  # with 30, most words are joined instead
        monkeypatch.setattr(hmm.count_vocabulary, "__defaults__", (held, 20))
        found = hmm.score_texts(docs, F.col("learn"), states=4).collect()
        assert len(found) == len(rows) and {r.row for r in found} == {"x"}
        texts = {r[0]: r[1] for r in rows}
        for r in found:
            words = [*(texts[r.doc_id] or "").split(), "\n"]
            base = sum(math.log10((counts[w] + 0.1) / (tokens + 0.1 * (size + 1))) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), tokens)
            assert r.base_score == pytest.approx(base)
        held_out = [r for r in found if not r.learn and r.doc_id < 400]
        assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_order_of_the_table_changes_no_score(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choices([f"{'abcd'[i // 500]}{k}" for k in range(60)], k=draw.randint(5, 40)))) for i in range(2000)]
    mixed = draw.sample(rows, len(rows))
    one, two = ({r.doc_id: r.score for r in hmm.score_texts(spark.createDataFrame(x, "doc_id long, text string"), F.col("doc_id") % 10 > 0, states=4).collect()} for x in (rows, mixed))
    assert one == pytest.approx(two, rel=1e-6)


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert hmm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert hmm.score_texts(docs, F.lit(False)).first().n_known == 0
