"""Every job that has reference SQL returns the same bag of rows as DuckDB running that SQL
over the same tables."""

import os

import duckdb
import pytest

from feedlab.plans import chat, customers, employees, exams, feed, feed_files, insurance, keywords, networks, party, sales
from feedlab.plans.sql import reference_sql
from feedlab.streaming import jobs as stream_jobs
from tests.compare import as_bag

MODULES = [feed, insurance, party, sales, chat, keywords, employees, exams, stream_jobs,
           customers, feed_files, networks]
SQL = reference_sql()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


def test_every_reference_query_names_a_job():
    for name in SQL:
        assert callable(job(name))


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    got = as_bag(job(name)(spark, folder).collect())
    expected = as_bag(con.execute(SQL[name]).fetchall())
    assert len(got) == len(expected)
    assert got == expected


JOIN_HEAVY = ["insurance_network_report", "insurance_second_oldest_prof", "state_customer_age_profile",
              "customers_without_feed_rows", "txn_customer_profession", "customer_txn_amounts",
              "profession_spend_totals", "chat_stopword_left_join", "conversation_keyword_counts",
              "feed_drop_header", "feed_cleansing_audit", "issuer_daily_share"]
