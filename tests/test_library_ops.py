"""Smaller library operators: SQL over views, UDFs, explode, caching, layout, combined jobs."""

import os

from pyspark.sql import functions as F

from feedlab.operators import aggregates, cleanse, layout, ranking, sets, udfs
from feedlab.operators.sql import sql_over_views
from feedlab.plans import sales
from feedlab.sources import files as file_sources


def test_sql_over_views_chains_steps(spark):
    t = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int")
    out = sql_over_views(spark, {"t": t}, ["SELECT k, sum(v) AS s FROM t GROUP BY k", "SELECT * FROM step1 WHERE s > 3"])
    assert sorted(tuple(r) for r in out.collect()) == [("b", 5)]


def test_udfs_from_dataframe_and_sql(spark):
    df = spark.createDataFrame([("Ab-1",), (None,)], "v string")
    scrub = lambda s: None if s is None else "".join(ch for ch in s if ch.isalpha())
    assert [r.c for r in udfs.udf_dataframe(df, "v", scrub, "c").collect()] == ["Ab", None]
    udfs.udf_sql(spark, "scrub_py", scrub)
    udfs.sql_macro(spark, "scrub_sql", "s STRING", "STRING", "regexp_replace(s, '[^A-Za-z]', '')")
    df.createOrReplaceTempView("names")
    rows = spark.sql("SELECT scrub_py(v) AS a, scrub_sql(v) AS b FROM names").collect()
    assert [(r.a, r.b) for r in rows] == [("Ab", "Ab"), (None, None)]


def test_explode_tokens(spark):
    df = spark.createDataFrame([("1", ["tv", "", "Is"])], "id string, words array<string>")
    rows = udfs.explode_tokens(df, "words", "chat", pos="word_no").collect()
    assert [(r.word_no, r.chat) for r in rows] == [(0, "tv"), (1, ""), (2, "Is")]


def test_cached_reuse_and_layout(spark):
    df = spark.range(100)
    with layout.cached(df) as kept:
        assert kept.is_cached
        assert aggregates.count_rows(kept).first().n == 100
    assert not kept.is_cached
    parts = layout.partition_layout(layout.repartition_fixed(df, 4)).collect()
    assert len(parts) == 4 and sum(r.rows for r in parts) == 100


def test_first_n_and_sort(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    assert [r.x for r in ranking.first_n(df, 2, ["x"]).collect()] == [1, 2]
    assert [r.x for r in ranking.sort_rows(df, [F.col("x").desc()]).collect()] == [3, 2, 1]


def test_require_keys_and_null_rows(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, " "), (4, None)], "k int, s string")
    assert [r.k for r in cleanse.require_keys(df, ["k", "s"]).collect()] == [1]
    assert cleanse.drop_null_rows(df).count() == 2
    assert cleanse.drop_null_rows(df, ["k"]).count() == 3


def test_union_and_tags(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,), (2,)], "x int")
    assert sets.union_all(a, b).count() == 3
    tagged = sets.tag_sources({"a": a, "b": b})
    assert sorted(r.source for r in tagged.collect()) == ["a", "b", "b"]


def test_inferred_csv(spark, scratch):
    # employee rows made up for the test
    with open(f"{scratch}/emp.csv", "w") as fh:
        fh.write("name,city,amt\nAna,Chennai,10\nBo,Pune,20\n")
    df = file_sources.read_csv_inferred(spark, f"{scratch}/emp.csv")
    assert dict(df.dtypes)["amt"] == "int"
    lines = file_sources.read_text_lines(spark, f"{scratch}/emp.csv", min_partitions=3)
    assert lines.rdd.getNumPartitions() >= 3 and lines.count() == 3


def test_sales_reports_job(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    report = sales.run_sales_reports(spark, tables, scratch).collect()
    figures = lambda name, *columns: {(r.item, *[r[c] for c in columns]) for r in report if r.report == name}
    assert figures("city", "total_amount") == {tuple(r) for r in sales.city_sales_totals(spark, tables).collect()}
    assert figures("spentby", "txns") == {tuple(r) for r in sales.payment_type_counts(spark, tables).collect()}
    assert {(p, t) for p, t in figures("profession", "txns")} == {(r.prof, r.txns) for r in sales.profession_spend_totals(spark, tables).collect()}
    cash = sales.california_cash_stats(spark, tables).first()
    assert figures("california_cash", "min_amount", "max_amount") == {(None, cash.min_amount, cash.max_amount)}
    assert spark.read.text(f"{scratch}/net_of_fee").count() == sales.txns(spark, tables).count()
    assert spark.read.text(f"{scratch}/customer_amounts").count() == sales.customer_txn_amounts(spark, tables, f"{scratch}/x").count()


def test_command_line_runs_a_job(spark, data_root, scratch):
    from feedlab.__main__ import available_jobs, main
    assert {"insurance_network_report", "feed_cleansing_job", "top_keywords"} <= set(available_jobs())
    main(["run", "top_keywords", "--tables", os.path.join(data_root, "sf0.001"), "--out", f"{scratch}/top"])
    assert spark.read.parquet(f"{scratch}/top").count() == 20
