import random
import time

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlab.llm.toxicity import ToxicityModel, feature_hashes, find_passages, fit_curve, maximal_segments, train
from feedlab.llm.words import Words


def test_new_texts_are_told_apart(spark):
    # the insults are made up for the test
    draw = random.Random(1)
    words = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in ("lm", "rn", "st", "nd")]
    rows, labels = [], []
    for i in range(600):
        text = draw.choices(words, k=draw.randint(5, 200))
        toxic = i % 5 == 0
        if toxic:
            text[draw.randrange(len(text))] = draw.choice(["zorgle", "zorgler,", "Zorglest", "quimpy"])
        rows.append((i, " ".join(text), "x"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    model = train(docs, spark.createDataFrame(labels[:450] + [(None, 1), (3, None)], "doc_id long, toxic int"))
    odd = spark.createDataFrame([(1000, None, "x"), (1001, "", "x"), (1002, "all zorgling here", "x"), (1002, "all zorgling here", "x"), (1003, "balm " * 200_000, "x")], docs.schema)
    found = find_passages(docs.where("doc_id >= 450").unionByName(odd), model).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in found if r.doc_id < 1000)
    assert {r.doc_id: r.toxicity >= 0.5 for r in found if r.doc_id >= 1000} == {1000: False, 1001: False, 1002: True, 1003: False}
    assert [r.passages[0].text for r in found if r.doc_id == 1002] == ["zorgling"] * 2


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert find_passages(docs, model).first().toxicity < 0.5
    assert find_passages(docs.limit(0), model).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0.0, 0.0, 1.0, 2.5]), max_size=12))
def test_segments_are_the_maximal_ones(scores):
    cost = 0.9

    def best(first, last):
        """The greatest-sum segment, then the same on both sides of it."""
        real = [s or -cost for s in scores]
        options = [(sum(real[a : b + 1]), a - b, -a, a, b) for a in range(first, last) for b in range(a, last)]
        if not options or max(options)[0] <= 1e-9:
            return []
        total, _, _, a, b = max(options, key=lambda o: (round(o[0], 6), o[1], o[2]))
        return best(first, a) + [(a, b, round(total, 6))] + best(b + 1, last)

    found = [(a, b, round(s, 6)) for a, b, s in maximal_segments(np.array(scores), cost)]
    assert found == best(0, len(scores))


def test_curve_parts_clear_labels_whatever_their_number():
    for n in (5, 30, 2_000, 5_000_000):
        intercept, slope = fit_curve(np.array([0.0, 0.3, 4.0, 8.1, 10.0]), np.array([0, 0, 0, 0, 1]), np.array([9.0 * n, 0.1 * n, 1, 1, n]))
        assert intercept < 0 < intercept + slope * 10


def test_curve_bears_wrong_labels():
    intercept, slope = fit_curve(np.array([0.0, 0.0, 10.0, 10.0]), np.array([0, 1, 0, 1]), np.array([3000.0, 20, 3, 300]))
    assert intercept < -4 and intercept + slope * 10 > 4


def test_twice_the_hits_take_about_twice_the_time():
    draw = np.random.default_rng(1)

    def seconds(n):
        scores = np.where(draw.random(n) < 0.5, draw.random(n), -draw.random(n))
        start = time.process_time()
        for some in (scores, np.where(np.arange(n) % 9, 0.0, 0.5)):
            maximal_segments(some)
        return time.process_time() - start

    assert min(seconds(64_000) for _ in range(3)) < 8 * min(seconds(16_000) for _ in range(3))


def test_scores_do_not_depend_on_the_texts_before():
    hashes = feature_hashes(Words(pa.array(["zorgle"])), None)
    model = ToxicityModel(hashes, np.array([4.0]))
    for texts in (["zorgle", "zorgle", "a zorgle"], ["zorgle zorgle", None, "zorgle"]):
        words = Words(pa.array(texts))
        scores = np.split(model.token_scores(words), words.at[1:-1])
        assert [s.sum() for s in scores] == [4.0 * (t is not None) for t in texts]
