import random

from feedlab.llm import minhash
from feedlab.llm.minhash import near_duplicates, without_near_duplicates
from feedlab.operators.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, signature int"


def brute_force(rows, n, similarity=80):
    """Smallest id reachable over all pairs, compared one by one."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= similarity * len(sets[a] | sets[b]) and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low, {i: len(s) for i, s in sets.items()}


def test_components_match_all_pairs(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(12):
        text = draw.choices(words, k=draw.randint(3, 80))
        for _ in range(draw.randint(1, 12)):
            copy = [draw.choice(words) if draw.random() < 0.05 else w for w in text]
            rows.append((len(rows), " ".join(copy), "x", 1))
    rows += [(len(rows), None, None, None), (len(rows) + 1, "", "x", 1), (len(rows) + 2, " \n", "x", 1), (len(rows) + 3, "One", "x", 1), (len(rows) + 4, "one", "x", 1)]
    rows.append((len(rows), "long " * 100_000 + "end", "x", 1))
    expected, sizes = brute_force(rows, 2)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text, "a", 1), (3, text + " more", "b", 2), (3, text + " more", "b", 2), (9, "another text", "c", 3), (None, text, "d", 4), (7, None, None, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id", "signature"]
    assert sorted((r.doc_id is None, r.doc_id or 0, r.signature) for r in kept.collect()) == [(False, 3, 2), (False, 7, None), (False, 9, 3), (True, 0, 4)]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 50), (61, 60), (60, 61), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(31), 0), 50: 50, 60: 60, 61: 60}


def test_rows_that_share_an_id_keep_their_links(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[0] + " more"), (3, texts[1] + " more"), (4, texts[2] + " more"), (5, texts[1] + " most")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found.collect()) == [(1, 1, True)] * 3 + [(i, 1, False) for i in (2, 3, 4, 5)]


def test_less_similar_texts_in_large_buckets(spark, monkeypatch):
    """Every text shares half its shingles with the one before and after, far from any pivot."""
    monkeypatch.setattr(minhash, "BLOCK", 8)
    words = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(words[i * 50 : i * 50 + 200])) for i in range(40)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1, similarity=50, bands=96, rows=1)
    assert {r.component_id for r in found.collect()} == {0}


def test_documents_without_an_id_all_stay(spark):
    text = "one text that stands in the table more than once"
    docs = spark.createDataFrame([(None, text), (None, text), (None, None), (1, text), (1, text), (2, text), (3, None)], "doc_id long, text string")
    kept = [tuple(r) for r in without_near_duplicates(docs).collect()]
    assert sorted(kept, key=repr) == sorted([(None, text), (None, text), (None, None), (1, text), (3, None)], key=repr)
