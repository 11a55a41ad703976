import random

from feedlab.llm import decontaminate
from feedlab.llm.decontaminate import find_leaks

ITEM = "the quick brown fox jumps over the lazy dog while seven wizards quietly box with jugs of liquor and sing"
ITEMS = [(1, ITEM), (2, None), (3, "short"), (None, ITEM), (4, "an entirely different question about rivers, bridges and the price of bread in spring")]


def edited(text, edits, seed):
    draw, out = random.Random(seed), list(text)
    for _ in range(edits):
        place = draw.randrange(len(out))
        out[place] = draw.choice(["", "x", out[place] + "y"])
    return "".join(out)


def leaks(spark, rows, schema="doc_id long, text string, leaks int"):
    return find_leaks(spark.createDataFrame(rows, schema), spark.createDataFrame(ITEMS, "item_id long, text string"))


def test_passages_are_found_with_edits_case_and_white_space(spark):
    filler = "some other words that mean nothing here " * 50
    rows = [(0, filler, 0), (1, filler + ITEM, 0), (2, ITEM.upper().replace(" ", " \n "), 0), (3, None, 0), (4, "", 0), (5, ITEM[:60], 0), (6, ITEM + filler + ITEM, 0)]
    rows += [(10 + k, filler + edited(ITEM, 5, k) + filler, 0) for k in range(20)]
    found = {r.doc_id: r.leaks for r in leaks(spark, rows).collect()}
    assert {i for i, x in found.items() if x} == {1, 2, 6, *range(10, 30)}
    assert all([p.item_id for p in x] == [1] for x in found.values() if x)
    assert found[2][0].edits == 0 and found[2][0].passage == ITEM and max(found[10 + k][0].edits for k in range(20)) <= 6


def test_a_quoted_part_of_a_long_item_is_found(spark):
    draw = random.Random(2)
    long = " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(120))
    filler = "some other words that mean nothing here " * 20
    quotes = [long[:420], long[420:], long[301:430], edited(long[200:500], 6, 1), long[100:160], long]
    docs = spark.createDataFrame([(i, filler + q + filler) for i, q in enumerate(quotes)], "doc_id long, text string")
    found = {r.doc_id: r.leaks for r in find_leaks(docs, spark.createDataFrame([(7, long)], "item_id long, text string")).collect()}
    assert {i: [p.item_id for p in x] for i, x in found.items()} == {0: [7], 1: [7], 2: [7], 3: [7], 4: [], 5: [7]}
    assert found[5][0].passage == long and found[0][0].edits == 0 and found[0][0].passage in long


def test_no_rows_and_no_items(spark):
    assert leaks(spark, []).count() == 0
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    assert find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).first().leaks == []


def test_short_items_and_blocks_against_plain_search(spark, monkeypatch):
    """Items without edits are what plain search finds, whatever the number of blocks."""
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 400)
    draw = random.Random(7)
    items = [(i, "".join(draw.choices("abcde ", k=draw.randint(10, 60))).strip() or "x") for i in range(40)]
    texts = ["".join(draw.choice(["zz ", draw.choice(items)[1] + " ", "".join(draw.choices("abcde", k=9))]) for _ in range(12)) for _ in range(60)]
    texts += [texts[0], texts[0], "word " * 200_000 + items[3][1]]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), edits=0.0)
    plain = lambda t: " ".join(t.split(" ")) if "  " not in t else plain(t.replace("  ", " "))
    expected = {i: {k for k, item in items if len(plain(item)) >= 10 and plain(item) in plain(t)} for i, t in enumerate(texts)}
    assert {r.doc_id: {p.item_id for p in r.leaks} for r in found.collect()} == expected
    one = find_leaks(spark.createDataFrame([(1, "xx abcdefgh-jklmnopqr yy"), (2, "xx abcdefghijklmnopqr yy")], "doc_id long, text string"), spark.createDataFrame([(1, "abcdefghijklmnopqr")], "item_id long, text string"))
    assert {r.doc_id: len(r.leaks) for r in one.collect()} == {1: 0, 2: 1}
