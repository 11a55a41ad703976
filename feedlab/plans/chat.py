"""Support-chat messages: broker records to customer words, stopword handling and counts.

Each record's payload is JSON holding one message object or an array of them. Payloads are
decoded with a declared schema (no per-batch inference), so a record that does not decode
simply yields no message. The same functions serve the batch jobs here and the streaming
jobs in :mod:`feedlab.streaming.chat`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlab.functions.text import tokenize_spaces, trim_control
from feedlab.operators.joins import broadcast_if_small, join_with_multiplicity
from feedlab.sources.lines import read_lines, read_table

CHAT_TABLE = "chat_msgs"
STOP_TABLE = "stop_lines"
# One message object; a payload is one of these or an array of them.
MESSAGE_SCHEMA = "struct<id:string,chattext:string,agentcustind:string>"
CUSTOMER, AGENT = "c", "a"
# Closes the array in which a payload is checked; no payload holds it.
PAYLOAD_END = "--end of payload--"


def parse_messages(records: DataFrame, keep: tuple[str, ...] = ("rec_id",)) -> DataFrame:
    """One row per decoded message object: ``keep`` columns, ``pos`` (0-based place in the
    payload), ``id`` (as text), ``chattext`` and ``agentcustind``.

    A payload must be one JSON value and nothing else. Left to itself the decoder stops after the
    first value and takes single quotes; so the payload is first read as the head of an array, whose
    last element must come right after it."""
    value = F.col("value")
    strict = {"allowSingleQuotes": "false"}
    parts = F.from_json(F.concat(F.lit("["), value, F.lit(f',"{PAYLOAD_END}"]')), "array<string>", strict)
    value = F.when((F.size(parts) == 2) & (F.get(parts, 1) == PAYLOAD_END), value)
    around = F.concat(F.lit('{"m":'), value, F.lit("}"))
    one = F.from_json(around, f"m {MESSAGE_SCHEMA}", strict)["m"]
    several = F.from_json(around, f"m array<{MESSAGE_SCHEMA}>", strict)["m"]
    messages = F.when(trim_control(value).startswith("["), several).otherwise(F.array(one))
    decoded = records.select(*keep, messages.alias("__msgs"))
    exploded = decoded.select(*keep, F.posexplode(F.col("__msgs")).alias("pos", "__m"))
    return exploded.filter(F.col("__m").isNotNull()).select(
        *keep, F.col("pos").cast("int").alias("pos"),
        F.col("__m.id").alias("id"), F.col("__m.chattext").alias("chattext"),
        F.col("__m.agentcustind").alias("agentcustind"))


def customer_words(messages: DataFrame, keep: tuple[str, ...] = ("rec_id", "pos")) -> DataFrame:
    """One row per space-separated token of every customer message (``agentcustind`` exactly
    'c'); empty tokens, case and punctuation are kept. Adds ``word_no`` and ``chat``."""
    cust = messages.filter((F.col("agentcustind") == CUSTOMER) & F.col("chattext").isNotNull())
    return cust.select(*keep, "id", F.posexplode(tokenize_spaces("chattext")).alias("word_no", "chat")) \
        .withColumn("word_no", F.col("word_no").cast("int"))


def stopwords(lines: DataFrame) -> DataFrame:
    """Stopwords exactly as written, one per non-blank line (repeats kept)."""
    return lines.filter(F.length(trim_control(F.col("value"))) > 0).select(F.col("value").alias("stopword"))


def stopwords_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Stopwords from a plain text file (or folder), one per line; read anew on every call,
    so a stream that calls it per micro-batch picks up edits to the file."""
    return stopwords(spark.read.text(path))


def drop_stopwords(words: DataFrame, stops: DataFrame, keep: bool = True) -> DataFrame:
    """Words equal to no stopword (exact, case-sensitive). An anti join, so a null stopword
    cannot empty the result the way NOT IN would. Pass ``keep=False`` when the stopwords
    are re-read for every micro-batch."""
    distinct_stops = broadcast_if_small(stops.select(F.col("stopword").alias("chat")).distinct(), keep=keep)
    return words.join(distinct_stops, "chat", "left_anti").select(*words.columns)


def stopword_left_join(words: DataFrame, stops: DataFrame) -> DataFrame:
    """Every word once per equal stopword line, or once if none: no word is removed and a
    stopword listed twice doubles its rows."""
    return join_with_multiplicity(words, stops, "chat", "stopword", "left")


def chat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker records of the support chats."""
    return read_table(spark, tables_dir, CHAT_TABLE)


def stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stopword table (a small, fixed-size line table) as stopwords."""
    return stopwords(read_lines(spark, tables_dir, STOP_TABLE, spread_rows=False))


def chat_messages_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded message object of every chat record."""
    return parse_messages(chat_records(spark, tables_dir).select("rec_id", "value"))


def chat_customer_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token of every customer message."""
    words = customer_words(chat_messages_parsed(spark, tables_dir))
    return words.select("rec_id", "pos", "word_no", "id", "chat")


def chat_stopword_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer words left-joined to the stopword lines: nothing is removed, and a word is
    repeated once per equal stopword line."""
    words = chat_customer_words(spark, tables_dir).select("id", "chat")
    return stopword_left_join(words, stop_list(spark, tables_dir)).select("id", "chat")


def logged_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer words that are not stopwords: what the chat stream appends to the word log."""
    words = chat_customer_words(spark, tables_dir).select("id", "chat")
    return drop_stopwords(words, stop_list(spark, tables_dir))


def conversation_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each non-stopword customer word per conversation id."""
    return logged_words(spark, tables_dir).groupBy("id", "chat").agg(F.count(F.lit(1)).alias("n"))


def chat_duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once on a topic: how many copies, and the first and last
    (partition, offset) that carried them.

    Payloads are compared by their SHA-256, so their texts are neither sorted nor shuffled to be
    counted; only the text of the repeated ones is then read from the first place that holds it.
    Copies are counted per broker partition first, so a payload repeated very often is still one
    row per task before each shuffle.
    """
    records = chat_records(spark, tables_dir).withColumn("digest", F.unhex(F.sha2(F.col("value").cast("binary"), 256)))
    per_partition = records.groupBy("topic", "digest", "kafka_partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"))
    grouped = per_partition.groupBy("topic", "digest").agg(
        F.sum("n").alias("copies"),
        F.min("kafka_partition").alias("first_partition"), F.min_by("lo", "kafka_partition").alias("first_offset"),
        F.max("kafka_partition").alias("last_partition"), F.max_by("hi", "kafka_partition").alias("last_offset"))
    repeated = broadcast_if_small(grouped.filter(F.col("copies") > 1).withColumnRenamed("topic", "of_topic").withColumnRenamed("digest", "of_digest"))
    here = [F.col(a).eqNullSafe(F.col(b)) for a, b in (
        ("topic", "of_topic"), ("digest", "of_digest"), ("kafka_partition", "first_partition"), ("kafka_offset", "first_offset"))]
    found = ["topic", "copies", "first_partition", "first_offset", "last_partition", "last_offset"]
    # a record read twice stands twice at its first place
    return records.join(repeated, here).select("topic", "value", *found[1:]).distinct()


# ---- order and completeness of the stream ----------------------------------------------------

# Messages of a conversation are first paired up within spans of this length.
SPAN_SECONDS = 3600
# Offsets of a broker partition are first compared within blocks of this length.
OFFSET_BLOCK = 1_000_000


def response_times(messages: DataFrame) -> DataFrame:
    """How long customers waited for an agent, per conversation id.

    ``messages`` has id, agentcustind, kafka_ts, and the columns that order messages of one time:
    kafka_partition, kafka_offset, rec_id, pos. A wait opens at a customer's message and closes at
    the next agent's message; other messages change nothing.

    Each conversation is cut into spans of an hour. A span is ordered by itself and reduced to what
    the spans around it need to know: its first customer message if no agent answered before it, its
    first agent message, the waits that lie within it, and a wait left open. So one conversation with
    a large share of all messages is many small groups, joined by a fold over its hours.
    """
    seconds = F.expr("cast(cast(kafka_ts - timestamp_ntz'1970-01-01' as interval second) as decimal(24, 6))")
    known = messages.where(F.col("id").isNotNull() & F.col("agentcustind").isin(CUSTOMER, AGENT)).select(
        "id", (F.col("agentcustind") == AGENT).alias("agent"), (seconds * 1_000_000).cast("long").alias("at"),
        "kafka_partition", "kafka_offset", "rec_id", "pos")
    known = known.withColumn("span", F.floor(F.col("at") / (SPAN_SECONDS * 1_000_000)))
    order = Window.partitionBy("id", "span").orderBy("at", "kafka_partition", "kafka_offset", "rec_id", "pos")
    turns = known.withColumn("before", F.lag("agent").over(order)).where("before is null or before <> agent")
    turns = turns.withColumn("answer", F.lead("at").over(order))
    # the first customer message of a span may belong to a wait opened earlier, so it isn't paired here
    inner = F.when(~F.col("agent") & F.col("before").isNotNull(), F.col("answer") - F.col("at"))
    spans = turns.groupBy("id", "span").agg(
        F.min(F.when(F.col("before").isNull() & ~F.col("agent"), F.col("at"))).alias("customer"),
        F.min(F.when(F.col("agent"), F.col("at"))).alias("agent"),
        F.count(inner).alias("n"), F.coalesce(F.sum(inner), F.lit(0)).alias("total"), F.max(inner).alias("longest"),
        F.min(F.when(inner.isNotNull(), F.struct("at", inner.alias("wait"))))["wait"].alias("first"),
        F.max(F.when(~F.col("agent") & F.col("before").isNotNull() & F.col("answer").isNull(), F.col("at"))).alias("open"),
    )
    fields = "asked boolean, open bigint, n bigint, total bigint, longest bigint, first bigint"
    start = F.from_json(F.lit('{"asked": false, "n": 0, "total": 0}'), fields)

    def add(state: F.Column, span: F.Column) -> F.Column:
        since = F.coalesce(state["open"], span["customer"])
        wait = span["agent"] - since
        asked = state["asked"] | span["customer"].isNotNull() | (span["n"] > 0) | span["open"].isNotNull()
        return F.struct(
            asked.alias("asked"), F.when(span["agent"].isNull(), since).otherwise(span["open"]).alias("open"),
            (state["n"] + span["n"] + F.when(wait.isNotNull(), 1).otherwise(0)).alias("n"),
            (state["total"] + span["total"] + F.coalesce(wait, F.lit(0))).alias("total"),
            F.greatest(state["longest"], span["longest"], wait).alias("longest"),
            F.coalesce(state["first"], wait, span["first"]).alias("first"))

    whole = spans.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        "span", "customer", "agent", "n", "total", "longest", "first", "open"))).alias("spans"))
    found = whole.select("id", F.aggregate("spans", start, add).alias("s")).where("s.asked")
    return found.select(
        "id", F.col("s.n").alias("replies"), (F.col("s.first") / 1e6).alias("first_wait_s"),
        F.try_divide(F.col("s.total"), F.col("s.n") * 1e6).alias("mean_wait_s"), (F.col("s.longest") / 1e6).alias("max_wait_s"),
        F.col("s.open").isNotNull().alias("unanswered"))


def chat_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation: replies, the first, mean and longest wait for an agent in seconds, and whether
    a customer still waits."""
    keep = ("rec_id", "kafka_ts", "kafka_partition", "kafka_offset")
    return response_times(parse_messages(chat_records(spark, tables_dir), keep))


def offset_runs(records: DataFrame) -> DataFrame:
    """Runs of neighbouring offsets that occur equally often, per topic and broker partition: copies is
    0 for missing offsets and 2 or more for offsets read again.

    Runs are found within blocks of offsets and then joined where they meet, so the records of a busy
    partition are never one group.
    """
    part = ["topic", "kafka_partition"]
    offsets = records.groupBy(*part, F.col("kafka_offset").alias("first")).agg(F.count(F.lit(1)).alias("copies"))
    runs = offsets.select(*part, "first", F.col("first").alias("last"), "copies")
    for block in (F.floor(F.col("first") / OFFSET_BLOCK), F.lit(0)):
        order = Window.partitionBy(*part, "block").orderBy("first")
        joins = (F.lag("last").over(order) + 1 == F.col("first")) & (F.lag("copies").over(order) == F.col("copies"))
        marked = runs.withColumn("block", block).withColumn("new", F.when(joins, 0).otherwise(1)).withColumn("run", F.sum("new").over(order))
        runs = marked.groupBy(*part, "block", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("copies").alias("copies"))
        runs = runs.select(*part, "first", "last", "copies")
    runs = runs.withColumn("after", F.lead("first").over(Window.partitionBy(*part).orderBy("first")))
    missing = F.struct((F.col("last") + 1).alias("first"), (F.col("after") - 1).alias("last"), F.lit(0).cast("long").alias("copies"))
    gap = F.when(F.col("after") > F.col("last") + 1, missing)
    both = runs.select(*part, F.explode(F.array_compact(F.array(F.struct("first", "last", "copies"), gap))).alias("r"))
    return both.select(*part, F.col("r.first").alias("first_offset"), F.col("r.last").alias("last_offset"), F.col("r.copies").alias("copies"))


def chat_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which offsets of each broker partition are missing from the chat records, and which were read
    more than once."""
    return offset_runs(chat_records(spark, tables_dir).select("topic", "kafka_partition", "kafka_offset"))
