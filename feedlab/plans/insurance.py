"""Insurance network report: typed feed rows enriched, joined to states and customers, ranked.

The report only needs, from each feed row, its state code, URL protocol and customer number,
so feed rows are first counted per (state code, protocol, customer) with a map-side partial
aggregate. Whatever the skew of the feed (one issuer or customer may own a large share of
rows), the joins then see at most one row per such triple. Dimensions are broadcast only
after their size is measured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.functions.text import composite_key, scrub_letters, url_protocol
from feedlab.operators.columns import date_parts, load_stamps
from feedlab.operators.joins import broadcast_if_small
from feedlab.operators.ranking import nth_highest_in_group, sequence_in_group
from feedlab.plans.feed import typed_feed_csv
from feedlab.plans.party import customers_by_nulls, party_headerless, states_by_nulls
from feedlab.session import checkpoint_dir, job_dir
from feedlab.sinks import catalog, files as file_sinks, jdbc as jdbc_sinks
from feedlab.sources.lines import read_lines

DETAIL_COLUMNS = ["IssuerId", "IssuerId2", "BusinessDate", "stcd", "srcnm", "CleanNetworkName", "NetworkURL",
                  "Protocol", "custnum", "MarketCoverage", "sysdt", "systs", "yr", "mth", "state", "age", "prof"]
# Detail rows alike in these take little room side by side.
DETAIL_ALIKE = ["NetworkURL", "CleanNetworkName", "custnum"]
REPORT_COLUMNS = ["Seqno", "Avgage", "count", "state", "Protocol", "prof"]
EXPORT_COLUMNS = ["line_id", "IssuerId", "IssuerId2", "BusinessDate", "stcd", "srcnm", "CleanNetworkName",
                  "NetworkURL", "custnum", "MarketCoverage", "issueridcomposite", "sysdt", "systs"]
EXPORT_REQUIRED = ["IssuerId", "IssuerId2", "BusinessDate", "StateCode", "SourceName", "NetworkName",
                   "NetworkURL", "custnum", "MarketCoverage"]
# Layout of the external export table (by position), as declared in its DDL.
EXPORT_TABLE_COLUMNS = [
    ("IssuerId", "int"), ("IssuerId2", "int"), ("BusinessDate", "date"), ("stcd", "varchar(10)"),
    ("srcnm", "varchar(20)"), ("NetworkName", "string"), ("NetworkURL", "string"), ("custnum", "int"),
    ("MarketCoverage", "string"), ("issueridcomposite", "bigint"), ("sysdt", "date"), ("systs", "string"),
]
EXPORT_DB = "insurance"
EXPORT_TABLE = "network_export"
REPORT_TABLE = "network_report"


def dimensions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(states, customers) taken from the mixed party file by null pattern."""
    positional = party_headerless(read_lines(spark, tables_dir, "party_lines"))
    return states_by_nulls(positional), customers_by_nulls(positional)


def network_report(feed: DataFrame, states: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean customer age and joined-row count per (state, protocol, profession), numbered
    1..n within each protocol by count descending, then state and profession.

    Feed rows are counted per (StateCode, Protocol, custnum) before joining; each joined row
    stands for ``n`` rows, so count = sum(n) and the mean age weights each age by ``n``.
    """
    compact = feed.groupBy("StateCode", url_protocol("NetworkURL").alias("Protocol"), "custnum") \
        .agg(F.count(F.lit(1)).alias("n"))
    st = broadcast_if_small(states.select("statecode", "state"))
    cu = broadcast_if_small(customers.select("custid", "age", "prof"))
    joined = compact.join(st, compact.StateCode == st.statecode, "inner") \
        .join(cu, compact.custnum == cu.custid, "inner")
    aged = F.when(F.col("age").isNotNull(), F.col("n"))
    groups = joined.groupBy("state", "Protocol", "prof").agg(
        F.sum("n").alias("count"),
        F.sum(F.col("age").cast("long") * F.col("n")).alias("__age_sum"),
        F.sum(aged).alias("__aged"),
    )
    groups = groups.withColumn("Avgage", F.try_divide(F.col("__age_sum").cast("double"), F.col("__aged")))
    ranked = sequence_in_group(groups, ["Protocol"],
                               [F.col("count").desc(), F.col("state").asc_nulls_first(),
                                F.col("prof").asc_nulls_first()])
    return ranked.select(*REPORT_COLUMNS)


def report_from_detail(detail: DataFrame) -> DataFrame:
    """The network report computed from joined detail rows (state, Protocol, prof, age)."""
    groups = detail.groupBy("state", "Protocol", "prof").agg(
        F.count(F.lit(1)).alias("count"), F.avg("age").alias("Avgage"))
    ranked = sequence_in_group(groups, ["Protocol"],
                               [F.col("count").desc(), F.col("state").asc_nulls_first(),
                                F.col("prof").asc_nulls_first()])
    return ranked.select(*REPORT_COLUMNS)


def joined_detail(feed: DataFrame, states: DataFrame, customers: DataFrame,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Feed rows with cleaned names, protocol, stamps, date parts, state name, age and profession:
    one row per (feed row, matching state row, matching customer row)."""
    enriched = feed.withColumnsRenamed({"StateCode": "stcd", "SourceName": "srcnm"}).withColumns({
        "CleanNetworkName": scrub_letters("NetworkName"),
        "Protocol": url_protocol("NetworkURL"),
    })
    enriched = date_parts(load_stamps(enriched, as_of), "BusinessDate")
    st = broadcast_if_small(states.select("statecode", "state"))
    cu = broadcast_if_small(customers.select("custid", "age", "prof"))
    joined = enriched.join(st, enriched.stcd == st.statecode, "inner").join(cu, enriched.custnum == cu.custid, "inner")
    return joined.select(*DETAIL_COLUMNS)


def insurance_export(feed: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Complete typed rows with cleaned network names, composite issuer key and load stamps."""
    complete = feed.drop("DentalOnlyPlan").na.drop(how="any", subset=EXPORT_REQUIRED)
    out = complete.withColumns({
        "CleanNetworkName": scrub_letters("NetworkName"),
        "issueridcomposite": composite_key("IssuerId", "IssuerId2"),
    }).withColumnsRenamed({"StateCode": "stcd", "SourceName": "srcnm"})
    return load_stamps(out, as_of).select(*EXPORT_COLUMNS)


def _run_stamp() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def run_insurance_report(spark: SparkSession, tables_dir: str, out_dir: str,
                         jdbc_url: str | None = None, jdbc_table: str = "network_report",
                         jdbc_properties: dict | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """The flagship job: publish the report and write the joined detail as one Parquet file,
    replacing both. The report goes to a JDBC table when ``jdbc_url`` is given, else to a
    catalog table stored under ``out_dir``. Returns the published report.

    The detail is first written in parallel. The report is aggregated from that, reading only the
    four columns it needs, and the single file is made from it last, so the feed text is parsed and
    joined once and the report never waits for one task to write every row.
    """
    as_of = as_of or _run_stamp()
    feed = typed_feed_csv(spark, tables_dir)
    states, customers = dimensions(spark, tables_dir)
    detail = file_sinks.write_parquet_packed(joined_detail(feed, states, customers, as_of), f"{out_dir}/detail_parts", DETAIL_ALIKE)
    report = report_from_detail(detail)
    if jdbc_url:
        jdbc_sinks.overwrite_jdbc(report, jdbc_url, jdbc_table, jdbc_properties)
        file_sinks.write_parquet_single(detail, f"{out_dir}/joined_detail", packed=True)
        return spark.read.jdbc(jdbc_url, jdbc_table, properties=jdbc_properties or {})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{EXPORT_DB}` LOCATION '{out_dir}/catalog'")
    name = f"`{EXPORT_DB}`.`{REPORT_TABLE}`"
    report.write.mode("overwrite").format("parquet").option("path", f"{out_dir}/report").saveAsTable(name)
    file_sinks.write_parquet_single(detail, f"{out_dir}/joined_detail", packed=True)
    return spark.table(name).select(*REPORT_COLUMNS)


def insurance_network_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean customer age and row count per state, protocol and profession, ranked within each
    protocol; writes the joined detail as one Parquet file and publishes the report table."""
    return run_insurance_report(spark, tables_dir, job_dir(spark, "insurance_report", tables_dir))


def insurance_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report alone, with no outputs written."""
    states, customers = dimensions(spark, tables_dir)
    return network_report(typed_feed_csv(spark, tables_dir), states, customers)


def insurance_joined_detail(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Joined detail, written as exactly one Parquet file (replacing earlier output) and read back."""
    out = out_dir or job_dir(spark, "insurance_joined_detail", tables_dir)
    states, customers = dimensions(spark, tables_dir)
    file_sinks.write_parquet_single(joined_detail(typed_feed_csv(spark, tables_dir), states, customers, _run_stamp()), out, DETAIL_ALIKE)
    return spark.read.parquet(out).select(*DETAIL_COLUMNS)


def insurance_second_oldest_prof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and protocol, the professions with the second-highest mean customer age."""
    report = insurance_report_rows(spark, tables_dir)
    return nth_highest_in_group(report.select("state", "Protocol", "prof", "Avgage"), ["state", "Protocol"], "Avgage", 2)


def run_insurance_export(spark: SparkSession, tables_dir: str, out_dir: str,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """Export complete rows to JSON and '~'-delimited text (both replaced) and append them to
    the external export table (created if absent). Returns the exported rows."""
    checkpoint_dir(spark)
    export = insurance_export(typed_feed_csv(spark, tables_dir), as_of or _run_stamp())
    export = export.checkpoint(eager=True)
    file_sinks.write_json(export, f"{out_dir}/json")
    file_sinks.write_csv(export, f"{out_dir}/text", sep="~", header=True)
    append_export_table(export, f"{out_dir}/table", f"{out_dir}/catalog")
    return export


def append_export_table(export: DataFrame, location: str, db_location: str,
                        table: str = EXPORT_TABLE) -> str:
    """Append export rows (by position) to the external delimited table."""
    rows = export.select(*[c for c in EXPORT_COLUMNS if c != "line_id"])
    return catalog.append_external_table(rows, EXPORT_DB, table, EXPORT_TABLE_COLUMNS, location,
                                         sep=",", db_location=db_location)


def insurance_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete typed feed rows with cleaned names, composite issuer key and load stamps;
    writes JSON and '~'-delimited text and appends to the external export table."""
    return run_insurance_export(spark, tables_dir, job_dir(spark, "insurance_export", tables_dir))


def insurance_export_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the export twice into a table that starts absent; return the table's rows.
    Both runs share one load stamp, so each export row is there exactly twice. They also share the
    export's rows, so the feed is parsed once."""
    out = job_dir(spark, "insurance_export_table", fresh=True)
    table = f"{EXPORT_TABLE}_{out.rsplit('-', 1)[-1]}"
    checkpoint_dir(spark)
    export = insurance_export(typed_feed_csv(spark, tables_dir), _run_stamp()).drop("line_id").checkpoint()
    name = None
    for _ in range(2):
        name = append_export_table(export, f"{out}/table", f"{out}/catalog", table)
    return spark.table(name)


def customers_without_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer ids that no typed feed row refers to."""
    _, customers = dimensions(spark, tables_dir)
    ids = customers.select("custid").filter(F.col("custid").isNotNull()).distinct()
    used = typed_feed_csv(spark, tables_dir).select(F.col("custnum").alias("custid")).filter(F.col("custid").isNotNull()).distinct()
    return ids.join(used, "custid", "left_anti")


def state_customer_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: joined feed rows, distinct customers, and their mean age counted once per
    (customer, age) pair."""
    feed = typed_feed_csv(spark, tables_dir)
    states, customers = dimensions(spark, tables_dir)
    compact = feed.groupBy("StateCode", "custnum").agg(F.count(F.lit(1)).alias("n"))
    st = broadcast_if_small(states.select("statecode", "state"))
    cu = broadcast_if_small(customers.select("custid", "age"))
    joined = compact.join(st, compact.StateCode == st.statecode, "inner").join(cu, compact.custnum == cu.custid, "inner")
    pairs = joined.groupBy("state", "custid", "age").agg(F.sum("n").alias("rows"))
    return pairs.groupBy("state").agg(
        F.sum("rows").alias("feed_rows"),
        F.count_distinct("custid").alias("customers"),
        F.avg("age").alias("avg_age"),
    )
