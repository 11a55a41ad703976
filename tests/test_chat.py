"""Chat decoding, tokenizing and stopword handling on a small fixture."""

from pyspark.sql import functions as F

from feedlab.plans.chat import customer_words, drop_stopwords, parse_messages, stopword_left_join, stopwords
from tests.conftest import line_table

# Chat records made up for the test: two objects, an array with a double space, broken JSON.
RECORDS = [
    '{"id": 1, "chattext": "my tv is broken", "agentcustind": "c"}',
    '{"id": 1, "chattext": "please restart it", "agentcustind": "a"}',
    '[{"id": 2, "chattext": "tv  Is slow", "agentcustind": "c"}]',
    "{broken",
    "",
    "5",
    '[{"id": "7", "chattext": null, "agentcustind": "c"}, {"id": 8.0, "chattext": "Hi", "agentcustind": "C"}]',
]


def records(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(RECORDS)], "rec_id long, value string")


def stop_lines(spark):
    return stopwords(line_table(spark, {"stop": ["my", "is", "is", " "]}))


def test_decoding(spark):
    msgs = parse_messages(records(spark)).orderBy("rec_id", "pos").collect()
    assert [(m.rec_id, m.pos, m.id) for m in msgs] == [(0, 0, "1"), (1, 0, "1"), (2, 0, "2"), (6, 0, "7"), (6, 1, "8.0")]
    assert msgs[3].chattext is None and msgs[4].agentcustind == "C"


def test_customer_words_keep_empty_tokens(spark):
    words = customer_words(parse_messages(records(spark)))
    got = [w.chat for w in words.orderBy("rec_id", "pos", "word_no").collect()]
    assert got == ["my", "tv", "is", "broken", "tv", "", "Is", "slow"]


def test_stopwords_left_join_and_anti_join(spark):
    words = customer_words(parse_messages(records(spark))).select("id", "chat")
    stops = stop_lines(spark)
    assert stopword_left_join(words, stops).count() == 9
    kept = sorted(r.chat for r in drop_stopwords(words, stops).collect())
    assert kept == ["", "Is", "broken", "slow", "tv", "tv"]
    assert drop_stopwords(words, stops.filter(F.lit(False))).count() == 8
