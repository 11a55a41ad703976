import datetime as dt
import random

from feedlab.plans import chat, sales
from feedlab.plans.chat import offset_runs, parse_messages, response_times
from feedlab.streaming.chat import HourlyKeywords, file_records, run_hourly_keywords

RECORD = "rec_id long, topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp_ntz, msg_key string, value string"


def test_broken_payloads_yield_nothing(spark):
    good = '{"id": 1, "chattext": "it\'s \\"me\\"", "agentcustind": "c"}'
    broken = [good + "}", good + "} xyz", good + ', "n": 2', good.replace('"', "'"), good + good, good + "]", "", "[" + good, "5", "null"]
    rows = [(0, good), (1, f" [{good}, {good}]\n"), *enumerate(broken, start=10)]
    found = parse_messages(spark.createDataFrame(rows, "rec_id long, value string")).collect()
    assert sorted((r.rec_id, r.pos, r.id, r.chattext) for r in found) == [(0, 0, "1", 'it\'s "me"'), (1, 0, "1", 'it\'s "me"'), (1, 1, "1", 'it\'s "me"')]


def test_response_times_equal_a_plain_loop(spark):
    draw = random.Random(1)
    start = dt.datetime(2019, 11, 3, 0, 30)
    rows = []
    for n in range(1500):
        at = start + dt.timedelta(seconds=draw.choice([0.25, 1, 60, 1800]) * draw.randint(0, 40))
        rows.append((n, draw.randint(0, 1), n // 3, at, draw.randint(0, 1), draw.choice(["x", "y", "z", None]), draw.choice("ccaaC")))
    rows += [(2000, 0, 0, start, 0, "asked", "c"), (2001, 0, 0, start, 0, "told", "a")]
    expected = {}
    for _, partition, offset, at, pos, conv, who in sorted(rows, key=lambda r: (r[3], r[1], r[2], r[0], r[4])):
        if conv is None or who not in "ca":
            continue
        state = expected.setdefault(conv, [False, None, []])
        if who == "c":
            state[0] = True
            state[1] = state[1] or at
        elif state[1]:
            state[2].append((at - state[1]).total_seconds())
            state[1] = None
    draw.shuffle(rows)
    found = response_times(spark.createDataFrame(rows, "rec_id long, kafka_partition int, kafka_offset long, kafka_ts timestamp_ntz, pos int, id string, agentcustind string"))
    got = {r.id: (r.replies, r.first_wait_s, r.mean_wait_s and round(r.mean_wait_s, 6), r.max_wait_s, r.unanswered) for r in found.collect()}
    assert got == {k: (len(w), w[0] if w else None, round(sum(w) / len(w), 6) if w else None, max(w, default=None), since is not None)
                   for k, (asked, since, w) in expected.items() if asked}


def test_offset_runs_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "OFFSET_BLOCK", 10)
    offsets = [*range(5, 45), *range(18, 33), 60, 60, 75]
    random.Random(2).shuffle(offsets)
    found = offset_runs(spark.createDataFrame([("t", 1, o) for o in offsets] + [("t", 2, 7)], "topic string, kafka_partition int, kafka_offset long"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (1, 5, 17, 1), (1, 18, 32, 2), (1, 33, 44, 1), (1, 45, 59, 0), (1, 60, 60, 2), (1, 61, 74, 0), (1, 75, 75, 1), (2, 7, 7, 1)]


def test_hourly_keywords_for_any_cut_and_after_a_restart(spark, scratch):
    # the chats are made up for the test
    draw = random.Random(3)
    rows = []
    for n in range(200):
        at = dt.datetime(2019, 10, 1, draw.randint(0, 3), draw.randint(0, 59))
        text = " ".join(draw.choices(["net", "plan", "the", "card", ""], k=4))
        rows.append((n, "t", 0, n, at, None, f'{{"id": 1, "chattext": "{text}", "agentcustind": "c"}}'))
    stops = lambda: spark.createDataFrame([("the",)], "stopword string")
    results = []
    for cuts in ([200], [30, 31, 120, 200]):
        folder, first = f"{scratch}/{len(cuts)}", 0
        store = HourlyKeywords(f"{folder}/store", k=3)
        for last in cuts:  # each run starts anew from the checkpoint
            spark.createDataFrame(rows[first:last], RECORD).coalesce(1).write.mode("append").parquet(f"{folder}/in")
            run_hourly_keywords(file_records(spark, f"{folder}/in"), stops, store, f"{folder}/checkpoint", available_now=True)
            first = last
        store.add(spark.createDataFrame([("2019-10-01 09", "late")], "hour string, chat string"), 999)
        store.add(spark.createDataFrame([("2019-10-01 09", "late")], "hour string, chat string"), 999)
        results.append(sorted(tuple(r) for r in store.read(spark).collect()))
    assert results[0] == results[1] and ("2019-10-01 09", 1, "late", 1) in results[0] and len(results[0]) == 4 * 3 + 1


def test_customers_with_many_products_are_split(spark, monkeypatch):
    monkeypatch.setattr(sales, "BASKET_PART", 3)
    bought = [("all", f"p{i}") for i in range(10)] * 2 + [("few", "p1"), ("few", "p2"), ("one", "p3"), ("", "p1"), ("few", "")]
    found = {(r.product_a, r.product_b): (r.customers, r.lift) for r in sales.bought_together(spark.createDataFrame(bought, "custid string, product string")).collect()}
    assert len(found) == 45 and found["p1", "p2"] == (2, 1.5) and found["p0", "p3"] == (1, 1.5) and found["p4", "p5"] == (1, 3.0)
