"""Operators whose results a hash cannot check: joins, layout, sampling, sets, aggregates."""

import contextlib
import io

from pyspark.sql import functions as F

from feedlab.operators import aggregates, joins, layout, ranking, sets
from feedlab.operators.columns import columns_of_type, evaluate_once, select_by_type
from pyspark.sql import types as T


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_when_measured_small(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "k long, v string")
    hinted = big.join(joins.broadcast_if_small(small), "k")
    assert "BroadcastHashJoin" in plan_text(hinted)
    not_hinted = big.join(joins.broadcast_if_small(small, max_bytes=0), "k")
    assert hinted.count() == not_hinted.count() == 10


def test_lookup_literal_map(spark):
    df = spark.createDataFrame([(10, "credit"), (10, "cash"), (10, "voucher")], "amount int, spentby string")
    out = joins.lookup_literal_map(df, "spentby", {"credit": 2, "cash": 0}, "fee")
    got = [r.net for r in out.select((F.col("amount") - F.col("fee")).alias("net")).collect()]
    assert got == [8, 10, None]


def test_join_with_multiplicity(spark):
    # chat words made up for the test
    words = spark.createDataFrame([("my",), ("tv",), ("is",)], "chat string")
    stops = spark.createDataFrame([("my",), ("is",), ("is",)], "stopword string")
    left = joins.join_with_multiplicity(words, stops, "chat", "stopword", "left")
    assert sorted(r.chat for r in left.collect()) == ["is", "is", "my", "tv"]
    inner = joins.join_with_multiplicity(words, stops, "chat", "stopword", "inner")
    assert sorted(r.chat for r in inner.collect()) == ["is", "is", "my"]


def test_join_broadcast_lookup_never_multiplies(spark):
    txns = spark.createDataFrame([(1, "7"), (2, "7"), (3, "9")], "id int, custid string")
    dim = spark.createDataFrame([("7", "Pilot"), ("7", "Teacher")], "custid string, prof string")
    out = joins.join_broadcast_lookup(txns, dim, "custid", "prof")
    assert sorted((r.id, r.prof) for r in out.collect()) == [(1, "Teacher"), (2, "Teacher"), (3, None)]


def test_subtract_keeps_unmatched_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (None,)], "x int")
    assert sorted(r.x for r in sets.subtract_rows(a, b).collect()) == [1, 1]


def test_distinct_minus_equals_except(spark):
    a = spark.createDataFrame([(1, True), (1, False), (2, False), (2, False), (3, None)], "x int, f boolean")
    got = sorted(r.x for r in sets.distinct_minus(a.withColumn("f", F.coalesce("f", F.lit(False))), "f", ["x"]).collect())
    assert got == [2, 3]


def test_summary_stats_and_conditional_sums(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (25.0,), (35.0,)], "a double")
    row = aggregates.summary_stats(df, "a", [20, 30]).first()
    assert (row.total, row.cnt, row.min_amount, row.max_amount, row.sum_above_20, row.sum_above_30) == (90.0, 4, 10.0, 35.0, 60.0, 35.0)
    empty = aggregates.summary_stats(df.filter("false"), "a", [20]).first()
    assert empty.cnt == 0 and empty.total is None and empty.mean_amount is None and empty.sum_above_20 is None


def test_duplicate_count(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    row = aggregates.duplicate_count(df).first()
    assert (row.total, row.unique_rows, row.duplicates) == (3, 2, 1)


def test_partitions_for_volume():
    assert [layout.partitions_for_volume(n) for n in (0, 1, 10_000, 10_001, 49_999, 50_000)] == [2, 2, 2, 3, 3, 6]


def test_repartition_by_volume(spark):
    assert layout.repartition_by_volume(spark.range(100)).rdd.getNumPartitions() == 2
    assert layout.repartition_by_volume(spark.range(20_000)).rdd.getNumPartitions() == 3


def test_sample_with_replacement_matches_brute_force(spark):
    df = spark.range(50).withColumnRenamed("id", "key").withColumn("v", F.col("key") * 2)
    got = ranking.sample_with_replacement(df, 5, 110, "key", ["key", "v"])
    rows = sorted((r.draw, r.key, r.v) for r in got.collect())
    assert [d for d, _, _ in rows] == [1, 2, 3, 4, 5]
    # brute force: every (draw, row) hash, smallest per draw
    pairs = df.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(5)))).select(
        "draw", "key", F.xxhash64(F.lit(110), F.col("draw").cast("int"), F.col("key")).alias("h")).collect()
    best = {}
    for p in pairs:
        if p.draw not in best or (p.h, p.key) < best[p.draw]:
            best[p.draw] = (p.h, p.key)
    assert [k for _, k, _ in rows] == [best[d][1] for d in range(1, 6)]
    again = ranking.sample_with_replacement(df.repartition(7), 5, 110, "key", ["key", "v"])
    assert sorted((r.draw, r.key) for r in again.collect()) == [(d, k) for d, k, _ in rows]


def test_nth_highest_in_group(spark):
    df = spark.createDataFrame([("a", "x", 50.0), ("a", "y", 40.0), ("a", "z", 40.0), ("b", "x", 30.0), ("c", "x", None)],
                               "g string, p string, v double")
    got = sorted((r.g, r.p) for r in ranking.nth_highest_in_group(df, ["g"], "v", 2).collect())
    assert got == [("a", "y"), ("a", "z")]


def test_top_k_ranked(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "w string, n int")
    got = [(r.rank, r.w) for r in ranking.top_k_ranked(df, 3, [F.col("n").desc(), F.col("w")]).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_select_by_type(spark):
    df = spark.createDataFrame([(1, "a", 2)], "a int, b string, c int")
    assert columns_of_type(df, T.IntegerType()) == ["a", "c"]
    assert select_by_type(df, T.IntegerType()).columns == ["a", "c"]


def test_evaluate_once_keeps_values(spark):
    df = spark.createDataFrame([("a,b",), ("c",)], "v string")
    out = evaluate_once(df, {"f": F.split("v", ","), "n": F.length("v")})
    assert sorted((r.v, tuple(r.f), r.n) for r in out.filter(F.size("f") > 0).collect()) == [("a,b", ("a", "b"), 3), ("c", ("c",), 1)]


def test_large_draw_counts_pick_the_same_rows(spark):
    df = spark.range(40).withColumnRenamed("id", "key")
    wide = ranking.sample_with_replacement(df, 5, 7, "key", ["key"])
    many = ranking.sample_with_replacement(df, ranking.WIDE_SAMPLE_LIMIT + 10, 7, "key", ["key"])
    assert many.count() == ranking.WIDE_SAMPLE_LIMIT + 10
    assert sorted(tuple(r) for r in many.filter("draw <= 5").collect()) == sorted(tuple(r) for r in wide.collect())


def test_strict_lookup_fails_on_missing_key(spark):
    import pytest
    df = spark.createDataFrame([(10, "credit"), (10, "voucher")], "amount int, spentby string")
    with pytest.raises(Exception, match="no mapping for key voucher"):
        joins.lookup_literal_map(df, "spentby", {"credit": 2, "cash": 0}, "fee", strict=True).collect()


def test_draws_are_uniform(spark):
    df = spark.range(10).withColumnRenamed("id", "key")
    draws = ranking.sample_with_replacement(df, 2000, 110, "key", ["key"])
    counts = {r.key: r["count"] for r in draws.groupBy("key").count().collect()}
    assert len(counts) == 10
    # each row is expected 200 times; 6 standard deviations (about 13 each) of slack
    assert all(abs(c - 200) <= 80 for c in counts.values())
