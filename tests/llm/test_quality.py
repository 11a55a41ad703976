import itertools
import os
import random

import numpy as np
import pyarrow as pa

from feedlab.llm.quality import LEVELS, MEASURES, Lines, QualityModel, document_quality, score_quality, train


def test_marginals_equal_the_sum_over_all_labels():
    draw = np.random.default_rng(1)
    model = QualityModel(draw.normal(size=(3, MEASURES, LEVELS)) / 3, draw.normal(size=(3, 2)))
    sizes = [1, 4, 0, 7, 1, 2]
    at = np.concatenate([[0], np.cumsum(sizes)])
    levels = draw.integers(0, LEVELS - 1, (at[-1], MEASURES)).astype(np.uint8)
    found, pairs = model.marginals(levels, at)
    for a, b in zip(at, at[1:]):
        total, good = 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            score = 0.0
            for i, label in enumerate(labels):
                score += model.follow[labels[i - 1] if i else 2, label]
                for k, near in enumerate((i - 1, i, i + 1)):
                    own = levels[a + near] if 0 <= near < b - a else [LEVELS - 1] * MEASURES
                    score += label * sum(model.weights[k, m, level] for m, level in enumerate(own))
            total += np.exp(score)
            good += np.exp(score) * np.array(labels)
        assert np.allclose(found[a:b], good / total)
    assert np.allclose(pairs.sum(axis=(0, 1)), 1)


def test_lines_know_their_place():
    lines = Lines(pa.array(["\n\none two\n \nONE one\n", None, "", "x\ny\nx", " \n"]))
    assert lines.at.tolist() == [0, 2, 2, 2, 5, 5]
    assert lines.number.tolist() == [3, 5, 1, 2, 3] and lines.size.tolist() == [7, 7, 1, 1, 1]


def test_bad_lines_and_texts_are_told_apart(spark):
    draw = random.Random(6)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("lm", "rn", "st", "nd")]
    plain = lambda: " ".join(draw.choices(words, k=draw.randint(5, 30))).capitalize() + "."
    junk = lambda: draw.choice([lambda: " | ".join(draw.choices(words, k=12)), lambda: " ".join([draw.choice(words)] * 20), lambda: "$$$ ".join(draw.choices(words, k=9))])()
    rows, labels = [], []
    for i in range(900):
        text, good = [plain() for _ in range(draw.randint(1, 12))], i % 5 > 0
        if not good:
            text[draw.randint(0, 1):] = [junk() for _ in range(draw.randint(1, 12))]
        rows.append((i, "\n".join(text), "x"))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    model = train(docs, spark.createDataFrame(labels[:600] + [(None, 1), (4, None), (5, 0)], "doc_id long, quality int"))
    odd = spark.createDataFrame([(1000, None, "x"), (1001, "", "x"), (1002, " \n", "x"), (1003, (plain() + "\n") * 3, "x"), (1003, plain(), "x"), (1004, "bad " * 300_000, "x"), (1005, "\n".join(plain() for _ in range(20_000)), "x")], docs.schema)
    found = score_quality(docs.where("doc_id >= 600").unionByName(odd), model).collect()
    new = [r for r in found if r.doc_id < 1000]
    assert sum((r.quality >= 0.5) == (r.doc_id % 5 > 0) for r in new) >= 0.95 * len(new)
    junk_lines = [r for r in new if r.doc_id % 5 == 0]
    assert sum(len(r.bad_lines) for r in junk_lines) > 2 * len(junk_lines)
    assert [(r.doc_id, r.quality >= 0.5, len(r.bad_lines)) for r in found if r.doc_id in (1000, 1001, 1002, 1004, 1005)] == [(1000, False, 0), (1001, False, 0), (1002, False, 0), (1004, False, 1), (1005, True, 0)]
    assert len({r.quality for r in found if r.doc_id <= 1002 and r.doc_id >= 1000}) == 1


def test_without_labels_nothing_is_decided(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(docs, model).first().quality == 0.5
    assert score_quality(docs.limit(0), model).count() == 0


def test_held_out_texts_of_the_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(judged) > 80 and np.mean([r.predicted == r.quality for r in judged]) >= 0.95
