"""Jobs see changed inputs within one session, and keep every value they export."""

import datetime as dt
import os
from collections import Counter

from feedlab.plans import chat, feed, insurance, sales
from feedlab.sinks import files, keyed
from feedlab.streaming import jobs
from tests.conftest import line_table

HEADER = "IssuerId,IssuerId2,BusinessDate,StateCode,SourceName,NetworkName,NetworkURL,custnum,MarketCoverage,DentalOnlyPlan"


def feed_file(name, ids):
    return {name: [HEADER, *[f"{i},-3,2019-10-01,NY,HIOS, Net {i} ,http://x,{i},SHOP,Yes" for i in ids], "footer count is 1"]}


def test_added_files_and_replaced_customers_count(spark, scratch):
    for k, files_of_run in enumerate([feed_file("a", [1, 2]), feed_file("b", [3])]):
        line_table(spark, files_of_run).write.mode("append").parquet(f"{scratch}/feed_lines.parquet")
        line_table(spark, {"p": ["NY,New York", f"1,A,B,{30 + k},Pilot", f"3,C,D,{40 + k},Baker"]}).write.mode("overwrite").parquet(f"{scratch}/party_lines.parquet")
        assert feed.feed_drop_header(spark, scratch).count() == (3, 5)[k]
        detail = insurance.insurance_joined_detail(spark, scratch).collect()
        assert sorted((r.custnum, r.age) for r in detail) == ([(1, 30)], [(1, 31), (3, 41)])[k]
        assert feed.feed_reconcile_counts(spark, scratch).first().asDict()["balanced"]


def test_exports_keep_edge_spaces_and_odd_ids(spark, scratch):
    line_table(spark, feed_file("a", [1, 2])).write.parquet(f"{scratch}/feed_lines.parquet")
    stored = insurance.insurance_export_table_append(spark, scratch).collect()
    assert Counter((r.IssuerId, r.NetworkName, r.issueridcomposite) for r in stored) == {(1, " Net ", None): 2, (2, " Net ", None): 2}
    files.write_csv(spark.createDataFrame([(" a ", 1)], "t string, n int"), f"{scratch}/text")
    assert spark.read.csv(f"{scratch}/text", sep="~", header=True).first().t == " a "


def test_both_appends_share_one_parse_of_the_feed(spark, scratch, monkeypatch):
    append, plans = insurance.append_export_table, []
    monkeypatch.setattr(insurance, "append_export_table", lambda export, *rest: plans.append(export._jdf.queryExecution().toString()) or append(export, *rest))
    rows = feed_file("a", [1, 1, 2, ""])
    rows["a"] += [f'3,4,2019-10-01,NY,HIOS,{name},http://x,3,SHOP,' for name in ("7", "", '"a\r b"')] + ["", "1,2"]
    line_table(spark, rows).write.parquet(f"{scratch}/feed_lines.parquet")
    stored = insurance.insurance_export_table_append(spark, scratch).collect()
    assert Counter((r.IssuerId, r.NetworkName, r.issueridcomposite) for r in stored) == {(1, " Net ", None): 4, (2, " Net ", None): 2, (3, "", 34): 2, (3, "a b", 34): 2}
    assert len(plans) == 2 and not any("from_csv" in p for p in plans)


def test_amounts_are_decimal_numbers(spark, scratch):
    amounts = ["1e30", "12d", "NaN", "", " 7.5 ", "0.123456789", "040.33"]
    line_table(spark, {"t": [f"{i},01-02-2019,c,{a},x,y,city,s,credit" for i, a in enumerate(amounts)]}).write.parquet(f"{scratch}/txn_lines.parquet")
    found = {r.txnid: r.net_amount for r in sales.txn_net_of_fee(spark, scratch).collect()}
    assert found == {"0": 1e30, "1": None, "2": None, "3": None, "4": 5.5, "5": 0.123456789 - 2, "6": 38.33}
    assert sales.city_sales_totals(spark, scratch).first().total_amount == 1e30


def test_text_after_a_message_makes_the_payload_invalid(spark):
    good = '{"id": 1, "chattext": "a", "agentcustind": "c"}'
    rows = enumerate([good, good + " xyz", good + good, f" [{good}, {good}]", f"[{good}] 1", "", None, "5"])
    assert Counter(r.rec_id for r in chat.parse_messages(spark.createDataFrame(rows, "rec_id long, value string")).collect()) == {0: 1, 3: 2}


def test_streams_without_customer_words_give_no_rows(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/chat_msgs.parquet").limit(5).withColumn("value", chat.F.lit("{}")).write.parquet(f"{scratch}/chat_msgs.parquet")
    for name in ("stop_lines", "word_log"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.keyword_counts_stream(spark, scratch).count() == jobs.chat_batch_word_counts(spark, scratch).count() == 0


def test_batch_counts_add_up_to_all_words(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    counted = Counter()
    for r in jobs.chat_batch_word_counts(spark, source).collect():
        counted[r.chat] += r.n
    assert counted == Counter(r.chat for r in chat.logged_words(spark, source).collect())


def test_whole_chat_chain_adds_new_words_to_logged_ones(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    expected = Counter(r.chat for r in spark.read.parquet(f"{source}/word_log.parquet").collect() if r.chat is not None)
    expected.update(r.chat for r in chat.logged_words(spark, source).collect())
    assert {r.chat: r.chatcount for r in jobs.chat_keyword_refresh(spark, source).collect()} == expected


def test_index_versions_rise_whatever_the_clock_says(spark, scratch):
    for n in (5, 7):
        keyed.upsert_files(spark.createDataFrame([("a", n)], "chat string, chatcount long"), f"{scratch}/index", "chat")
    assert keyed.newest_version(spark, f"{scratch}/index") == 1 and keyed.read_files_index(spark, f"{scratch}/index", "chat").first().chatcount == 7


def test_state_drift(spark):
    days = [dt.date(2019, 10, d) for d in (1, 2, 4, 5)]
    rows = [(1, days[0], "NY")] * 3 + [(1, days[0], "CA")] + [(1, days[1], " ny")] * 6 + [(1, days[1], "ca ")] * 2 + [(1, days[2], "NY"), (1, days[2], "TX"), (1, days[3], ""), (2, None, "NY")]
    found = feed.state_drift(spark.createDataFrame(rows, "IssuerId int, BusinessDate date, StateCode string")).collect()
    assert [tuple(r) for r in found] == [(1, days[2], days[1], 2, 8, 1, 1, 0.5)]
