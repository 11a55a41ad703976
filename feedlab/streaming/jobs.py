"""Bounded runs of the chat stream jobs over a tables folder.

The ``chat_msgs`` table holds broker records; it is read as a file stream and processed with
an available-now trigger (every record, then stop), each run in fresh checkpoint and output
folders. The results are what the live jobs (20-second batches, Kafka source) accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlab.plans.chat import CHAT_TABLE, stop_list
from feedlab.plans.keywords import run_keyword_index, word_log
from feedlab.session import job_dir, table_path
from feedlab.sinks import keyed
from feedlab.streaming import chat


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.file_records(spark, table_path(tables_dir, CHAT_TABLE))


def chat_word_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all chat records into a word log table (a catalog table partitioned by batch);
    returns the logged (id, chat) rows."""
    folder = job_dir(spark, "chat_word_log", fresh=True)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS chat_words LOCATION '{folder}/catalog'")
    store = chat.CatalogWordLog(spark, f"chat_words.word_log_{folder.rsplit('-', 1)[-1]}", f"{folder}/word_log")
    chat.run_word_log(_records(spark, tables_dir), lambda: stop_list(spark, tables_dir), store,
                      f"{folder}/checkpoint", available_now=True)
    return store.read(spark).select("id", "chat")


def chat_batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch counts of non-stopword customer words: (batch_id, chat, n)."""
    folder = job_dir(spark, "chat_batch_counts", fresh=True)
    spark.createDataFrame([], "chat string, n long").write.parquet(f"{folder}/counts/batch_id=-1")
    chat.run_batch_counts(_records(spark, tables_dir), lambda: stop_list(spark, tables_dir),
                          f"{folder}/counts", f"{folder}/checkpoint", available_now=True)
    return spark.read.schema("chat string, n long, batch_id long").parquet(f"{folder}/counts") \
        .select("batch_id", "chat", "n")


def chat_hourly_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent customer keywords of every hour of the chat stream, late records
    included."""
    folder = job_dir(spark, "chat_hourly_keywords", fresh=True)
    spark.createDataFrame([], chat.HourlyKeywords.TOP).write.parquet(f"{folder}/store/top")
    store = chat.HourlyKeywords(f"{folder}/store")
    chat.run_hourly_keywords(_records(spark, tables_dir), lambda: stop_list(spark, tables_dir), store,
                             f"{folder}/checkpoint", available_now=True)
    return store.read(spark)


def keyword_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative keyword counts of the chat stream, kept in a keyed index; returns the index."""
    folder = job_dir(spark, "keyword_counts_stream", fresh=True)
    keyed.upsert_files(spark.createDataFrame([], "chat string, chatcount long"), f"{folder}/index", "chat")
    chat.run_keyword_counts(_records(spark, tables_dir), stop_list(spark, tables_dir),
                            f"{folder}/index", f"{folder}/checkpoint", available_now=True)
    return keyed.read_files_index(spark, f"{folder}/index", "chat")


def keyword_index_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index first filled from the word log, then updated by the stream's counts."""
    folder = job_dir(spark, "keyword_index_upsert", fresh=True)
    run_keyword_index(spark, word_log(spark, tables_dir), f"{folder}/index")
    chat.run_keyword_counts(_records(spark, tables_dir), stop_list(spark, tables_dir),
                            f"{folder}/index", f"{folder}/checkpoint", available_now=True)
    return keyed.read_files_index(spark, f"{folder}/index", "chat")


def run_chat_keywords(spark: SparkSession, records: DataFrame, stopwords, store, index_path: str,
                      checkpoint: str, available_now: bool = False) -> DataFrame:
    """The chat keyword job: stream records into the word log, then count the logged
    words and upsert the counts into the keyword index. Returns the index."""
    chat.run_word_log(records, stopwords, store, checkpoint, available_now=available_now)
    return run_keyword_index(spark, store.read(spark).select("id", "chat"), index_path)


def chat_keyword_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chat chain: the words of earlier runs and those of all chat records in one word
    log, counted into a new keyword index."""
    folder = job_dir(spark, "chat_keyword_refresh", fresh=True)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS chat_words LOCATION '{folder}/catalog'")
    store = chat.CatalogWordLog(spark, f"chat_words.refresh_{folder.rsplit('-', 1)[-1]}", f"{folder}/word_log")
    store.write(word_log(spark, tables_dir), batch_id=-1)
    return run_chat_keywords(spark, _records(spark, tables_dir), lambda: stop_list(spark, tables_dir), store,
                             f"{folder}/index", f"{folder}/checkpoint", available_now=True)
