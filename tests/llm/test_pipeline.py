import random

import corpus_pipeline


def test_each_stage_takes_out_its_own_and_keeps_the_rest(spark, scratch):
    # documents, labels and insults are made up for the test
    draw = random.Random(8)
    words = [a + b + c + d for a in "bcdfg" for b in "aeiou" for c in "lmnr" for d in ("ast", "end", "ing", "or", "ut")]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(300)]
    item = " ".join(draw.choices(words, k=30))
    for i in range(0, 300, 6):
        texts[i] += " you zorgle"
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(1000, texts[1] + " end", "en", "s", 1), (1001, texts[2] + "\n" + item, "en", "s", 1), (1002, None, None, None, None), (1003, "", "en", "s", 0)]
    rows.append((1004, f"{item} " + " ".join(draw.choices(words, k=90)), "en", "s", 1))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {i for i in range(300) if i % 6} | {1002, 1003}
    assert found[1002].ids == [] and len(found[1].ids) > 60


def test_odd_documents_and_columns_pass(spark, scratch):
    rows = [(i, t, 5, 0.9, "x") for i, t in enumerate([None, "", "long " * 200_000, "one text of its own", "one text of its own"])]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, leaks int, toxicity double, evidence string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for some, ids in ((docs, [0, 1, 2, 3]), (docs.limit(0), [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            some = stage(spark, some, scratch)
            assert some.columns == docs.columns
        assert sorted((r.doc_id, r.leaks, r.toxicity, r.evidence) for r in some.collect()) == [(i, 5, 0.9, "x") for i in ids]
        assert corpus_pipeline.STAGES[-1][1](spark, some, scratch).count() == len(ids)


def test_workers_get_each_text_once(spark, scratch):
    # made up for the test
    docs = spark.createDataFrame([(1, "one text", "en")], "doc_id long, text string, lang string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_benchmark_leaks):
        node = stage(spark, docs, scratch)._jdf.queryExecution().analyzed()
        while node.nodeName() != "MapInArrow":
            node = node.children().head()
        assert node.children().head().schema().treeString().count("text: string") == 1
