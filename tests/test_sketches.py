"""Approximate answers stay within their stated error bounds of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from feedlab.plans import feed, keywords, sales
from feedlab.plans.keywords import keyword_counts, word_log


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_words_within_two_percent(spark, tables):
    est = keywords.approx_distinct_words(spark, tables).first().approx_words
    exact = word_log(spark, tables).filter(F.col("chat").isNotNull()).select("chat").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_issuers_within_five_percent(spark, tables):
    est = {r.StateCode: r.approx_issuers for r in feed.approx_distinct_issuers_by_state(spark, tables).collect()}
    exact = {r.StateCode: r.n for r in feed.accepted_feed(spark, tables).groupBy("StateCode")
             .agg(F.count_distinct("IssuerId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_top_keywords_within_bounds(spark, tables):
    approx = {r.chat: r.approx_count for r in keywords.approx_top_keywords(spark, tables).collect()}
    exact = {r.chat: r.chatcount for r in keyword_counts(word_log(spark, tables)).collect()}
    n = sum(exact.values())
    assert len(approx) == min(20, len(exact))
    for w, c in approx.items():
        assert abs(c - exact[w]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for w, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert w in approx


def test_quantiles_within_rank_error(spark, tables):
    got = {r.state: r for r in sales.approx_amount_quantiles_by_state(spark, tables).collect()}
    amounts = {}
    for r in sales.txns(spark, tables).filter(F.col("amount").isNotNull()).select("state", "amount").collect():
        amounts.setdefault(r.state, []).append(r.amount)
    assert got.keys() == amounts.keys()
    for state, values in amounts.items():
        values.sort()
        n = len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = got[state][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
