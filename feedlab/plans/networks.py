"""Insurance networks: ad-hoc SQL over named views, line accounting, and a report kept by date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.functions.text import scrub_letters, url_protocol
from feedlab.operators.components import connected_components
from feedlab.operators.joins import broadcast_if_small
from feedlab.operators.ranking import sequence_in_group
from feedlab.operators.sql import sql_over_views
from feedlab.operators.udfs import sql_macro
from feedlab.plans.feed import FEED_SCHEMA, feed_lines, typed_feed_csv
from feedlab.plans.insurance import EXPORT_DB, REPORT_COLUMNS, dimensions
from feedlab.plans.party import customers_by_nulls, party_headerless, states_by_nulls
from feedlab.session import checkpoint_dir, job_dir
from feedlab.sinks.files import write_by_date
from feedlab.sources.files import read_csv_typed, read_text_lines
from feedlab.sources.lines import parse_csv_lines, spread

# ---- SQL over views ------------------------------------------------------------------------------

# What each network reaches. Values are told apart before they are counted, so the rows that a join
# would multiply are never built. Every row of step1 has its state and customer, so the left joins find
# what inner joins would; those would filter step1 each in its own way and so read the feed again.
NETWORK_REACH = [
    """
    SELECT DISTINCT trim(clean_network_name(NetworkName)) AS network, IssuerId, StateCode, custnum
    FROM insurance
    WHERE StateCode IN (SELECT s.statecode FROM states s) AND custnum IN (SELECT custid FROM customers)
    """,
    """
    SELECT network, 'issuer' AS kind, CAST(IssuerId AS STRING) AS value FROM step1
    UNION SELECT network, 'customer', CAST(custnum AS STRING) FROM step1
    UNION SELECT r.network, 'state', s.state FROM step1 r LEFT JOIN (SELECT DISTINCT statecode, state FROM states) s ON r.StateCode = s.statecode
    UNION SELECT r.network, 'profession', c.prof FROM step1 r LEFT JOIN (SELECT DISTINCT custid, prof FROM customers) c ON r.custnum = c.custid
    """,
    """
    SELECT network, count_if(kind = 'state' AND value IS NOT NULL) AS states, count_if(kind = 'issuer' AND value IS NOT NULL) AS issuers,
           count_if(kind = 'customer' AND value IS NOT NULL) AS customers, count_if(kind = 'profession' AND value IS NOT NULL) AS professions
    FROM step2 GROUP BY network
    """,
]


def network_views(spark: SparkSession, feed_files: str, party_files: str) -> dict[str, DataFrame]:
    """The views ``insurance``, ``states`` and ``customers`` over CSV files, and the SQL function
    ``clean_network_name``, for any statement run with :func:`feedlab.operators.sql.sql_over_views`."""
    sql_macro(spark, "clean_network_name", "name STRING", "STRING", "regexp_replace(regexp_replace(name, '[^A-Za-z ]', ''), ' {2,}', ' ')")
    parties = party_headerless(read_text_lines(spark, party_files))
    return {"insurance": read_csv_typed(spark, feed_files, FEED_SCHEMA), "states": states_by_nulls(parties), "customers": customers_by_nulls(parties)}


def network_reach(spark: SparkSession, feed_files: str, party_files: str) -> DataFrame:
    """How many states, issuers, customers and professions each network reaches, over feed rows with a
    known state and customer."""
    return sql_over_views(spark, network_views(spark, feed_files, party_files), NETWORK_REACH)


# ---- where the report's lines go -----------------------------------------------------------------

def network_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What becomes of every feed line on its way into the network report, per file and in total."""
    lines = feed_lines(spark, tables_dir)
    parsed = parse_csv_lines(lines, FEED_SCHEMA, header=True, keep=("file_name",), mark_malformed="malformed")
    counts = parsed.groupBy("file_name", "malformed", "StateCode", "custnum").agg(F.count(F.lit(1)).alias("n"))
    states, customers = dimensions(spark, tables_dir)
    for dim, key, column, out in ((states, "statecode", "StateCode", "s"), (customers, "custid", "custnum", "c")):
        copies = dim.groupBy(F.col(key).alias(f"__{out}")).agg(F.count(F.lit(1)).alias(out))
        counts = counts.join(broadcast_if_small(copies), F.col(column) == F.col(f"__{out}"), "left")
    kept, state, customer = ~F.col("malformed"), F.col("s").isNotNull(), F.col("c").isNotNull()
    outcomes = {
        "lines": F.lit(True), "malformed": F.col("malformed"), "reported": kept & state & customer, "no_state": kept & ~state & customer,
        "no_customer": kept & state & ~customer, "no_match": kept & ~state & ~customer,
    }
    sums = [F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for name, c in outcomes.items()]
    found = counts.groupBy("file_name").agg(*sums, F.sum(F.when(kept & state & customer, F.col("n") * F.col("s") * F.col("c")).otherwise(0)).alias("joined_rows"))
    columns = [*outcomes, "joined_rows"]
    files = lines.select("file_name").distinct().join(found, "file_name", "left").fillna(0, columns)
    total = files.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]).select(F.lit(None).cast("string").alias("file_name"), *columns)
    return files.select("file_name", *columns).unionByName(total)


# ---- the report kept by business date --------------------------------------------------------------

GROUP = ["state", "Protocol", "prof"]
FIGURES = "state string, Protocol string, prof string, rows bigint, age_sum bigint, aged bigint, as_of date"


def add_report_date(feed: DataFrame, states: DataFrame, customers: DataFrame, as_of: dt.date, store: str, table: str | None = None) -> None:
    """Take the feed rows that arrived with ``as_of`` into the network report.

    Their sums by group are stored under the date; sums can be added up, so the report over all rows so
    far is made from these figures alone and no earlier feed row is read. Every date's report stays in
    ``store``; the latest one also replaces ``table``. A date given again replaces its own figures.
    """
    spark = feed.sparkSession
    compact = feed.groupBy("StateCode", url_protocol("NetworkURL").alias("Protocol"), "custnum").agg(F.count(F.lit(1)).alias("n"))
    st = broadcast_if_small(states.select(F.col("statecode").alias("StateCode"), "state"))
    cu = broadcast_if_small(customers.select(F.col("custid").alias("custnum"), "age", "prof"))
    joined = compact.join(st, "StateCode").join(cu, "custnum")
    joined.groupBy(*GROUP).agg(
        F.sum("n").alias("rows"), F.sum(F.col("age").cast("long") * F.col("n")).alias("age_sum"),
        F.sum(F.when(F.col("age").isNotNull(), F.col("n"))).alias("aged"),
    ).write.mode("overwrite").parquet(f"{store}/figures/as_of={as_of}")
    figures = spark.read.schema(FIGURES).parquet(f"{store}/figures").where(F.col("as_of") <= F.lit(as_of))
    now = figures.groupBy(*GROUP).agg(
        F.try_divide(F.sum("age_sum").cast("double"), F.sum("aged")).alias("Avgage"), F.sum("rows").alias("count"),
        F.sum(F.when(F.col("as_of") == F.lit(as_of), F.col("rows")).otherwise(0)).alias("added"))
    order = [F.desc("count"), F.col("state").asc_nulls_first(), F.col("prof").asc_nulls_first()]
    sequence_in_group(now, ["Protocol"], order).select("Seqno", "Avgage", "count", "added", *GROUP) \
        .write.mode("overwrite").parquet(f"{store}/reports/as_of={as_of}")
    if table:
        latest = spark.read.parquet(f"{store}/reports/as_of={as_of}").select(*REPORT_COLUMNS)
        latest.write.mode("overwrite").format("parquet").option("path", f"{store}/latest").saveAsTable(table)


def network_report_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The network report after each business date, every date's feed rows read once; publishes the
    latest as a table. Rows without a date arrive with the earliest one."""
    out = job_dir(spark, "network_report_update", fresh=True)
    checkpoint_dir(spark)
    states, customers = (df.drop("line_id").checkpoint() for df in dimensions(spark, tables_dir))
    known = broadcast_if_small(states.select(F.col("statecode").alias("StateCode")).distinct()), broadcast_if_small(customers.select(F.col("custid").alias("custnum")).distinct())
    feed = typed_feed_csv(spark, tables_dir).select("BusinessDate", "StateCode", "NetworkURL", "custnum")
    write_by_date(feed.join(known[0], "StateCode", "left_semi").join(known[1], "custnum", "left_semi"), f"{out}/arrived", "BusinessDate")
    arrived = spark.read.schema("StateCode string, NetworkURL string, custnum int, BusinessDate date").parquet(f"{out}/arrived")
    dates = sorted(r.BusinessDate for r in arrived.select("BusinessDate").distinct().collect() if r.BusinessDate)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{EXPORT_DB}` LOCATION '{out}/catalog'")
    for as_of in dates:
        there = F.col("BusinessDate") == F.lit(as_of)
        add_report_date(arrived.where(there | F.col("BusinessDate").isNull() if as_of == dates[0] else there), states, customers, as_of,
                        out, f"`{EXPORT_DB}`.`report_{out.rsplit('-', 1)[-1]}`")
    schema = "Seqno int, Avgage double, count bigint, added bigint, state string, Protocol string, prof string, as_of date"
    try:
        return spark.read.schema(schema).parquet(f"{out}/reports").select("as_of", *[c for c in ("Seqno", "Avgage", "count", "added", *GROUP)])
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema).select("as_of", "Seqno", "Avgage", "count", "added", *GROUP)


# ---- names that differ by a slip ---------------------------------------------------------------------

def _without_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, spot, rest) for every name and each of its characters, `rest` standing for the name without
    it; with spot 0 for the whole name.

    A text's hash is the sum of its characters' numbers, each times the number of its place. Leaving one
    out moves those behind it by a place, so two running sums give all hashes of a name at once.
    """
    for batch in batches:
        for i, name in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            chars = _scatter(np.frombuffer(name.encode("utf-32-le"), np.uint32).astype(np.uint64))
            n = len(chars)
            places = _scatter(np.arange(n, dtype=np.uint64) + np.uint64(1 << 32))
            none = np.zeros(1, np.uint64)
            here = np.concatenate([none, np.cumsum(chars * places, dtype=np.uint64)])
            moved = np.concatenate([none, np.cumsum(chars[1:] * places[:-1], dtype=np.uint64)])
            rest = np.concatenate([here[-1:], here[:-1] + (moved[-1] - moved)]) if n else here
            for at in range(0, n + 1, 1 << 16):
                part = rest[at : at + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), i, np.int64)), pa.array(np.arange(at, at + len(part), dtype=np.int32)), pa.array(_scatter(part).view(np.int64))], names=["id", "spot", "rest"])


def _scatter(x: np.ndarray) -> np.ndarray:
    """Whole numbers spread over 64 bits, different ones to different ones."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def similar_names(names: DataFrame) -> DataFrame:
    """(a, b) for names one character apart, as numbers that stand for the names.

    ``names`` has id and name, each name once. Leaving out one character of a longer name gives the
    shorter one; two names of one length that differ in a character are equal without it. So names meet
    by what is left of them, and at most an alphabet of them can meet in one place. The work grows with
    the characters of the names, however long one is.
    """
    left = spread(names.select("id", "name")).mapInArrow(_without_one, "id long, spot int, rest long")
    shorter = left.where("spot > 0")
    replaced = shorter.groupBy("spot", "rest").agg(F.min("id").alias("a"), F.collect_set("id").alias("ids")).where(F.size("ids") > 1)
    removed = shorter.join(left.where("spot = 0").select("rest", F.col("id").alias("a")), "rest")
    return replaced.select("a", F.explode("ids").alias("b")).unionByName(removed.select("a", F.col("id").alias("b"))).where("a <> b").distinct()


def network_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spellings of network names in groups joined by typing slips, each group under its most
    frequent spelling."""
    checkpoint_dir(spark)
    written = typed_feed_csv(spark, tables_dir).groupBy("NetworkName").agg(F.count(F.lit(1)).alias("rows"))
    name = F.lower(F.trim(scrub_letters("NetworkName")))
    names = written.select(name.alias("name"), "rows").where("name <> ''").groupBy("name").agg(F.sum("rows").alias("rows"))
    names = names.withColumn("id", F.xxhash64("name")).checkpoint()
    groups = connected_components(similar_names(names.select("id", "name")), "a", "b")
    placed = names.join(groups, names.id == groups.node, "left").withColumn("group", F.coalesce("component", "id"))
    heads = placed.groupBy("group").agg(F.min(F.struct((-F.col("rows")).alias("rows"), "name"))["name"].alias("group_name"), F.count(F.lit(1)).alias("group_size"))
    return placed.join(heads, "group").select("name", "rows", "group_name", "group_size")
