"""Chat stream jobs: customer words to a word log, per-batch counts and cumulative keyword counts.

Sources: a Kafka topic read from the earliest offset, or, offline, a folder of Parquet files
holding the same broker records (``topic, kafka_partition, kafka_offset, kafka_ts, msg_key,
value``). Every job keeps its progress in a checkpoint folder, so a restart resumes where the
last committed micro-batch ended.

Sinks are written so that replaying a micro-batch changes nothing:

* the word log stores each batch under its batch id and replaces that batch on replay
  (files), or appends only rows not yet stored for that batch id (JDBC);
* keyword counts are absolute values upserted by word, so writing them twice is harmless.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlab.plans.chat import customer_words, drop_stopwords, parse_messages
from feedlab.sinks import keyed
from feedlab.sinks.jdbc import append_jdbc

RECORD_SCHEMA = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampNTZType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])
BATCH_INTERVAL = "20 seconds"
WAIT_SECONDS = 300


# ---- sources -----------------------------------------------------------------------------------

def kafka_records(spark: SparkSession, servers: str, topics: str, options: dict | None = None) -> DataFrame:
    """Subscribe to Kafka topics from the earliest offset; the value is kept as text."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))


def file_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records stored as Parquet files under ``path`` (a folder, a file or a glob),
    read as a stream; each new file is picked up once."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def _as_glob(path: str) -> str:
    """A single file or folder as a one-name glob, which the file source accepts for both."""
    if any(ch in path for ch in "*?[{"):
        return path
    head, tail = os.path.split(path.rstrip("/"))
    return f"{head}/{{{tail}}}"


def stream_words(records: DataFrame) -> DataFrame:
    """Customer words (id, chat) of a record stream."""
    messages = parse_messages(records, keep=())
    return customer_words(messages, keep=()).select("id", "chat")


# ---- word log stores ------------------------------------------------------------------------

class FileWordLog:
    """Word log kept as Parquet, one folder per micro-batch id (a replay replaces its folder)."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, words: DataFrame, batch_id: int) -> None:
        words.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("id string, chat string, batch_id long").parquet(self.path)


class CatalogWordLog:
    """Word log as a catalog table partitioned by micro-batch id. Each batch is written with
    ``INSERT OVERWRITE ... PARTITION (batch_id = N)``, so a replayed batch replaces exactly its
    own rows and earlier batches stay."""

    def __init__(self, spark: SparkSession, table: str, location: str):
        self.table = table
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id STRING, chat STRING, batch_id BIGINT) "
                  f"USING parquet PARTITIONED BY (batch_id) LOCATION '{location}'")

    def write(self, words: DataFrame, batch_id: int) -> None:
        view = f"word_log_batch_{int(batch_id)}".replace("-", "minus_")
        words.select("id", "chat").createOrReplaceTempView(view)
        words.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {self.table} PARTITION (batch_id = {int(batch_id)}) SELECT id, chat FROM {view}")
        words.sparkSession.catalog.dropTempView(view)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table)


class JdbcWordLog:
    """Word log in a database table with a ``batch_id`` column. A replayed batch appends only
    the rows not already stored for its id, so a partial earlier write is completed."""

    def __init__(self, url: str, table: str = "chat_words", properties: dict | None = None):
        self.url, self.table, self.properties = url, table, properties or {}

    def write(self, words: DataFrame, batch_id: int) -> None:
        spark = words.sparkSession
        rows = words.withColumn("batch_id", F.lit(batch_id).cast("long"))
        try:
            stored = spark.read.jdbc(self.url, self.table, properties=self.properties) \
                .filter(F.col("batch_id") == batch_id).select(*rows.columns)
            rows = rows.exceptAll(stored)
        except Exception as err:  # the table does not exist before the first batch
            if "exist" not in str(err).lower() and "not found" not in str(err).lower():
                raise
        append_jdbc(rows.checkpoint(eager=True), self.url, self.table, self.properties)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


# ---- jobs ------------------------------------------------------------------------------------

def word_log_batch(stopwords: Callable[[], DataFrame], store) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: skip empty batches, re-read the stopwords, drop them, store the rest."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        store.write(drop_stopwords(batch, stopwords(), keep=False), batch_id)

    return handle


def batch_counts(stopwords: Callable[[], DataFrame], path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler writing each batch's non-stopword word counts under its batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        counts = drop_stopwords(batch, stopwords(), keep=False).groupBy("chat").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return handle


def start(words: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = False, interval: str = BATCH_INTERVAL, output_mode: str = "append",
          name: str | None = None) -> StreamingQuery:
    """Start a foreachBatch query, every ``interval`` or once over all available input."""
    writer = words.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run(query: StreamingQuery, timeout_seconds: float | None = WAIT_SECONDS) -> None:
    """Wait until the query ends or ``timeout_seconds`` pass, then stop it."""
    try:
        query.awaitTermination(timeout_seconds) if timeout_seconds is not None else query.awaitTermination()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def run_word_log(records: DataFrame, stopwords: Callable[[], DataFrame], store, checkpoint: str,
                 available_now: bool = False, timeout_seconds: float | None = WAIT_SECONDS) -> None:
    """Stream records to customer words, drop stopwords re-read per batch and append to the word log."""
    run(start(stream_words(records), word_log_batch(stopwords, store), checkpoint, available_now),
        None if available_now else timeout_seconds)


def run_batch_counts(records: DataFrame, stopwords: Callable[[], DataFrame], path: str, checkpoint: str,
                     available_now: bool = False, timeout_seconds: float | None = WAIT_SECONDS) -> None:
    """Stream records and write per-batch counts of non-stopword customer words."""
    run(start(stream_words(records), batch_counts(stopwords, path), checkpoint, available_now),
        None if available_now else timeout_seconds)


TOP_PER_HOUR = 20


def hourly_words(records: DataFrame) -> DataFrame:
    """Customer words (hour, chat) of a record stream; the hour is that of the record's broker time as
    stored, written ``yyyy-MM-dd HH``."""
    stamped = records.withColumn("hour", F.date_format("kafka_ts", "yyyy-MM-dd HH"))
    return customer_words(parse_messages(stamped, keep=("hour",)), keep=("hour",)).select("hour", "chat")


class HourlyKeywords:
    """The most frequent words of every hour, kept from a stream without an end to lateness.

    Each micro-batch stores its counts by hour under its batch id and then ranks the hours that it
    touched anew, over all batches. A replayed batch replaces its own counts, so nothing is counted
    twice, and no state grows with the stream: an hour's counts are read again only when a record of
    that hour arrives.
    """

    COUNTS = "chat string, n long, batch_id long, hour string"
    TOP = "rank int, chat string, chatcount long, hour string"

    def __init__(self, path: str, k: int = TOP_PER_HOUR):
        self.path, self.k = path.rstrip("/"), k

    def add(self, words: DataFrame, batch_id: int) -> None:
        spark = words.sparkSession
        own = f"{self.path}/counts/batch_id={int(batch_id)}"
        counted = words.groupBy("hour", "chat").agg(F.count(F.lit(1)).alias("n"))
        counted.write.mode("overwrite").partitionBy("hour").parquet(own)
        hours = [r.hour for r in spark.read.schema("chat string, n long, hour string").parquet(own).select("hour").distinct().collect()]
        if not hours:
            return
        counts = spark.read.schema(self.COUNTS).parquet(f"{self.path}/counts").where(F.col("hour").isin(hours))
        totals = counts.groupBy("hour", "chat").agg(F.sum("n").alias("chatcount"))
        order = Window.partitionBy("hour").orderBy(F.desc("chatcount"), "chat")
        top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.k)
        top.select("rank", "chat", "chatcount", "hour").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(f"{self.path}/top")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.TOP).parquet(f"{self.path}/top").select("hour", "rank", "chat", "chatcount")


def run_hourly_keywords(records: DataFrame, stopwords: Callable[[], DataFrame], store: HourlyKeywords, checkpoint: str,
                        available_now: bool = False, timeout_seconds: float | None = WAIT_SECONDS) -> None:
    """Stream records and keep the most frequent non-stopword customer words of every hour."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.add(drop_stopwords(batch, stopwords(), keep=False), batch_id)

    run(start(hourly_words(records), handle, checkpoint, available_now), None if available_now else timeout_seconds)


def keyword_counts_stream(records: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Cumulative count per non-stopword customer word, as a streaming aggregate. The
    stopwords are fixed when the stream starts: words already counted could not be taken back."""
    words = drop_stopwords(stream_words(records), stopwords, keep=False)
    return words.groupBy("chat").agg(F.count(F.lit(1)).alias("chatcount"))


def run_keyword_counts(records: DataFrame, stopwords: DataFrame, index_path: str, checkpoint: str,
                       available_now: bool = False, timeout_seconds: float | None = WAIT_SECONDS,
                       es_resource: str | None = None, es_options: dict | None = None) -> None:
    """Keep cumulative keyword counts up to date in a keyed index: each micro-batch upserts the
    words whose counts changed (update mode)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if es_resource:
            keyed.upsert_es(batch, es_resource, "chat", es_options)
        else:
            keyed.upsert_files(batch, index_path, "chat")

    query = start(keyword_counts_stream(records, stopwords), handle, checkpoint, available_now,
                  output_mode="update")
    run(query, None if available_now else timeout_seconds)
