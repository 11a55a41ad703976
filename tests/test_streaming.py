"""Chat streams over files equal the batch jobs, also across restarts."""

import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlab.plans.chat import drop_stopwords, logged_words, stop_list
from feedlab.plans.keywords import keyword_counts
from feedlab.sinks import keyed
from feedlab.streaming import chat
from tests.compare import as_bag


def stage_records(spark, folder, records, parts):
    """Write broker records as Parquet files ``folder/partN.parquet``, one per slice of offsets,
    the way a broker delivers them in order."""
    ordered = records.withColumn("__slice", F.ntile(parts).over(Window.orderBy("kafka_partition", "kafka_offset")))
    os.makedirs(folder, exist_ok=True)
    for i in range(1, parts + 1):
        tmp = f"{folder}/.tmp{i}"
        ordered.filter(F.col("__slice") == i).drop("__slice").coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(f"{tmp}/*.parquet")
        os.rename(part, f"{folder}/part{i}.parquet")


def test_word_log_stream_equals_batch_and_survives_restart(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    records = spark.read.parquet(f"{tables}/chat_msgs.parquet")
    src, store_path, ckpt = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ckpt"
    stage_records(spark, src, records, 4)
    os.makedirs(f"{scratch}/in")
    # the stream first sees three slices, then a restart picks up the fourth
    for i in range(1, 4):
        os.rename(f"{src}/part{i}.parquet", f"{scratch}/in/part{i}.parquet")
    first_three = spark.read.parquet(*[f"{scratch}/in/part{i}.parquet" for i in range(1, 4)])
    store = chat.FileWordLog(store_path)
    stops = lambda: stop_list(spark, tables)
    chat.run_word_log(chat.file_records(spark, f"{scratch}/in", 1), stops, store, ckpt, available_now=True)
    after_three = as_bag(store.read(spark).select("id", "chat").collect())
    expected_three = as_bag(drop_stopwords(chat.stream_words(first_three), stop_list(spark, tables)).collect())
    assert after_three == expected_three
    assert store.read(spark).select("batch_id").distinct().count() == 3
    os.rename(f"{src}/part4.parquet", f"{scratch}/in/part4.parquet")
    chat.run_word_log(chat.file_records(spark, f"{scratch}/in", 1), stops, store, ckpt, available_now=True)
    final = as_bag(store.read(spark).select("id", "chat").collect())
    assert final == as_bag(logged_words(spark, tables).collect())


def test_word_log_replay_replaces_its_batch(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    # chat words made up for the test
    words = spark.createDataFrame([("1", "tv"), ("1", "the")], "id string, chat string")
    store = chat.FileWordLog(f"{scratch}/log")
    handler = chat.word_log_batch(lambda: stop_list(spark, tables), store)
    handler(words, 0)
    handler(words, 0)
    assert as_bag(store.read(spark).select("id", "chat").collect()) == as_bag(drop_stopwords(words, stop_list(spark, tables)).collect())


def test_keyword_counts_stream_equals_batch(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    records = spark.read.parquet(f"{tables}/chat_msgs.parquet")
    stage_records(spark, f"{scratch}/in", records, 3)
    chat.run_keyword_counts(chat.file_records(spark, f"{scratch}/in", 1), stop_list(spark, tables),
                            f"{scratch}/index", f"{scratch}/ckpt", available_now=True)
    got = as_bag(keyed.read_files_index(spark, f"{scratch}/index", "chat").collect())
    assert got == as_bag(keyword_counts(logged_words(spark, tables)).collect())


def test_chat_keyword_job(spark, data_root, scratch):
    from feedlab.streaming.jobs import run_chat_keywords
    tables = os.path.join(data_root, "sf0.001")
    stage_records(spark, f"{scratch}/in", spark.read.parquet(f"{tables}/chat_msgs.parquet"), 2)
    index = run_chat_keywords(spark, chat.file_records(spark, f"{scratch}/in", 1), lambda: stop_list(spark, tables),
                              chat.FileWordLog(f"{scratch}/log"), f"{scratch}/index", f"{scratch}/ckpt", available_now=True)
    assert as_bag(index.collect()) == as_bag(keyword_counts(logged_words(spark, tables)).collect())


def test_catalog_word_log_replay_and_restart(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS chat_test LOCATION '{scratch}/db'")
    store = chat.CatalogWordLog(spark, "chat_test.word_log", f"{scratch}/wl")
    stage_records(spark, f"{scratch}/src", spark.read.parquet(f"{tables}/chat_msgs.parquet"), 2)
    os.makedirs(f"{scratch}/in")
    os.rename(f"{scratch}/src/part1.parquet", f"{scratch}/in/part1.parquet")
    stops = lambda: stop_list(spark, tables)
    chat.run_word_log(chat.file_records(spark, f"{scratch}/in", 1), stops, store, f"{scratch}/ckpt", available_now=True)
    first = store.read(spark).select("id", "chat").collect()
    handler = chat.word_log_batch(stops, store)
    replay = chat.stream_words(spark.read.parquet(f"{scratch}/in/part1.parquet"))
    handler(replay, 0)  # replaying batch 0 changes nothing
    assert as_bag(store.read(spark).select("id", "chat").collect()) == as_bag(first)
    os.rename(f"{scratch}/src/part2.parquet", f"{scratch}/in/part2.parquet")
    chat.run_word_log(chat.file_records(spark, f"{scratch}/in", 1), stops, store, f"{scratch}/ckpt", available_now=True)
    assert as_bag(store.read(spark).select("id", "chat").collect()) == as_bag(logged_words(spark, tables).collect())


def test_keyword_counts_survive_restart(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    stage_records(spark, f"{scratch}/src", spark.read.parquet(f"{tables}/chat_msgs.parquet"), 3)
    os.makedirs(f"{scratch}/in")
    for i in (1, 2):
        os.rename(f"{scratch}/src/part{i}.parquet", f"{scratch}/in/part{i}.parquet")
    args = (stop_list(spark, tables), f"{scratch}/index", f"{scratch}/ckpt")
    chat.run_keyword_counts(chat.file_records(spark, f"{scratch}/in", 1), *args, available_now=True)
    os.rename(f"{scratch}/src/part3.parquet", f"{scratch}/in/part3.parquet")
    chat.run_keyword_counts(chat.file_records(spark, f"{scratch}/in", 1), *args, available_now=True)
    got = as_bag(keyed.read_files_index(spark, f"{scratch}/index", "chat").collect())
    assert got == as_bag(keyword_counts(logged_words(spark, tables)).collect())


def test_processing_time_trigger_and_empty_batches(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    stage_records(spark, f"{scratch}/in", spark.read.parquet(f"{tables}/chat_msgs.parquet"), 2)
    store = chat.FileWordLog(f"{scratch}/log")
    handler = chat.word_log_batch(lambda: stop_list(spark, tables), store)
    handler(spark.createDataFrame([], "id string, chat string"), 99)  # an empty batch writes nothing
    assert not os.path.exists(f"{scratch}/log/batch_id=99")
    query = chat.start(chat.stream_words(chat.file_records(spark, f"{scratch}/in", 1)), handler,
                       f"{scratch}/ckpt", available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert as_bag(store.read(spark).select("id", "chat").collect()) == as_bag(logged_words(spark, tables).collect())
