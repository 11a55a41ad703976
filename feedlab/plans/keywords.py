"""Keyword reports over the logged chat words: frequencies, top-k, sketches and the keyed
keyword index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.operators import aggregates, ranking, sketches
from feedlab.session import job_dir
from feedlab.sinks import keyed
from feedlab.sources.jdbc import read_jdbc
from feedlab.sources.lines import read_table

WORD_LOG_TABLE = "word_log"
TOP_K = 20


def word_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged chat words (id, chat). Only aggregated, so the scan is not spread."""
    return read_table(spark, tables_dir, WORD_LOG_TABLE, spread_rows=False).select("id", "chat")


def word_log_jdbc(spark: SparkSession, url: str, table: str = "chat_words",
                  properties: dict | None = None) -> DataFrame:
    """The word log as stored by the chat stream in a database table."""
    return read_jdbc(spark, url, table, properties).select("id", "chat")


def keyword_counts(words: DataFrame) -> DataFrame:
    """(chat, chatcount) for every non-null word."""
    return aggregates.keyword_frequency(words, "chat", "chatcount")


def publish_keyword_index(counts: DataFrame, index_path: str) -> None:
    """Upsert counts into a file-backed keyword index keyed by word."""
    keyed.upsert_files(counts, index_path, "chat")


def run_keyword_index(spark: SparkSession, words: DataFrame, index_path: str) -> DataFrame:
    """Count the logged words and upsert the counts into the keyword index; returns the index."""
    publish_keyword_index(keyword_counts(words), index_path)
    return keyed.read_files_index(spark, index_path, "chat")


def keyword_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword counts of the word log published to a fresh keyword index, most frequent first."""
    index = job_dir(spark, "keyword_index", fresh=True)
    counts = run_keyword_index(spark, word_log(spark, tables_dir), index)
    return counts.orderBy(F.col("chatcount").desc(), F.col("chat"))


def top_keywords(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent logged words, ranked by count then word."""
    counts = keyword_counts(word_log(spark, tables_dir))
    ranked = ranking.top_k_ranked(counts, k, [F.col("chatcount").desc(), F.col("chat").asc()])
    return ranked.select("rank", "chat", "chatcount")


def approx_top_keywords(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Approximate top-``k`` logged words with estimated counts (frequent-items sketch)."""
    return sketches.approx_top_k(word_log(spark, tables_dir), "chat", k, 10_000, item="chat", count="approx_count")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct logged words (HLL sketch, about 0.4% standard error)."""
    return sketches.approx_distinct(word_log(spark, tables_dir), "chat", lg_k=16, out="approx_words")
