"""Insurance-network feed: raw comma-separated feed files to one merged, typed table.

Two readings of the same files are supported:

* the line path (``staged_feed``): every line is classified as header copy, footer, blank,
  reject or accepted, and accepted lines are typed field by field;
* the CSV path (``typed_feed_csv``): each file is read as headed CSV with a declared schema and
  malformed records dropped, the way a CSV reader treats it.

The line path feeds the cleansing job, its audit and the per-issuer and per-day reports; the
CSV path feeds the insurance export and the network report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlab.functions.text import SECURED_PREFIX, trim_control
from feedlab.operators import aggregates, cleanse, filters, sets, sketches
from feedlab.operators.columns import select_by_type
from feedlab.operators.joins import broadcast_if_small
from feedlab.session import checkpoint_dir, job_dir
from feedlab.sinks import files as file_sinks
from feedlab.sources.lines import parse_csv_lines, read_lines

FEED_TABLE = "feed_lines"
# Text that marks a footer line of a feed file ("footer count is N").
FOOTER_MARKER = "footer count is"
# Positional fields of a feed record and how each is typed on the line path.
FEED_SPEC = [
    ("IssuerId", "int"),
    ("IssuerId2", "int"),
    ("BusinessDate", "date"),
    ("StateCode", "text"),
    ("SourceName", "text"),
    ("NetworkName", "text"),
    ("NetworkURL", "text"),
    ("custnum", "int"),
    ("MarketCoverage", "text"),
    ("DentalOnlyPlan", "text"),
]
FEED_COLUMNS = [n for n, _ in FEED_SPEC]
FEED_WIDTH = len(FEED_SPEC)
KEY_FIELDS = ["IssuerId", "IssuerId2"]
# Declared schema of the CSV reading of a feed file.
FEED_SCHEMA = T.StructType([
    T.StructField("IssuerId", T.IntegerType()),
    T.StructField("IssuerId2", T.IntegerType()),
    T.StructField("BusinessDate", T.DateType()),
    T.StructField("StateCode", T.StringType()),
    T.StructField("SourceName", T.StringType()),
    T.StructField("NetworkName", T.StringType()),
    T.StructField("NetworkURL", T.StringType()),
    T.StructField("custnum", T.IntegerType()),
    T.StructField("MarketCoverage", T.StringType()),
    T.StructField("DentalOnlyPlan", T.StringType()),
])
SPLIT_DATES = [dt.date(2019, 10, 1), dt.date(2019, 10, 2)]


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed line table."""
    return read_lines(spark, tables_dir, FEED_TABLE)


def stage_feed(lines: DataFrame) -> DataFrame:
    """Classify feed lines into cleansing stages and type the full-width ones."""
    return cleanse.mark_stages(lines, FEED_SPEC, FOOTER_MARKER, KEY_FIELDS)


def staged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line with its cleansing stage and typed fields."""
    return stage_feed(feed_lines(spark, tables_dir))


def accepted_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed rows of all files merged: line_id, file_name and the ten typed columns."""
    return cleanse.accepted_rows(staged_feed(spark, tables_dir), FEED_SPEC)


def typed_feed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files read as headed CSV with the declared schema, malformed lines dropped."""
    return parse_csv_lines(feed_lines(spark, tables_dir), FEED_SCHEMA, header=True, drop_malformed=True)


# ---- single cleansing steps -------------------------------------------------------------

def feed_drop_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each file except every copy of that file's first line."""
    return cleanse.drop_header(feed_lines(spark, tables_dir))


def feed_drop_footer_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not contain the footer marker."""
    return cleanse.drop_footer_marker(feed_lines(spark, tables_dir), FOOTER_MARKER)


def feed_drop_last_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each file except its physical last line."""
    return cleanse.drop_last_line(feed_lines(spark, tables_dir))


def feed_drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed lines that are not empty."""
    return cleanse.drop_blank_lines(feed_lines(spark, tables_dir))


def feed_split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into fields (no trimming), with the field count."""
    split = cleanse.split_line_fields(feed_lines(spark, tables_dir))
    return split.select("line_id", "fields", F.col("numcols").cast("int").alias("numcols"))


def feed_width_filter(spark: SparkSession, tables_dir: str, n: int = FEED_WIDTH) -> DataFrame:
    """Trimmed lines that split into exactly ``n`` fields, headers included."""
    split = cleanse.split_line_fields(feed_lines(spark, tables_dir), trim=True)
    return cleanse.filter_field_count(split, n).select("line_id", "fields")


def feed_typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-width lines after header, footer and blank removal, typed, before the key check."""
    staged = staged_feed(spark, tables_dir)
    rows = staged.filter(F.col("stage").isin(cleanse.REJECT, cleanse.ACCEPTED) & (F.col("numcols") == FEED_WIDTH))
    return rows.select("line_id", "file_name", *FEED_COLUMNS)


def feed_reject_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected lines (wrong width or unusable ids), also written as text lines
    ``numcols~first_field~line``, replacing earlier output."""
    checkpoint_dir(spark)
    rejects = cleanse.reject_records(staged_feed(spark, tables_dir)).checkpoint()
    out = out_dir or job_dir(spark, "feed_rejects", tables_dir)
    file_sinks.write_text(rejects, out, ["numcols", "first_field", "line"], sep="~")
    return rejects


def feed_cleansing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left after each stage, per file and in total, and lines removed."""
    return cleanse.cleansing_audit(staged_feed(spark, tables_dir), FEED_WIDTH)


# ---- the cleansing job ---------------------------------------------------------------------

def run_feed_cleansing(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean all feed files into one merged typed table and write, replacing earlier output:

    * ``accepted/``: accepted rows, one folder per business date (Parquet);
    * ``rejects/``: rejected lines as ``numcols~first_field~line`` text, with the raw line;
    * ``audit/``: lines left after each stage per file and in total (JSON).

    The staged lines (only the columns the outputs use) are checkpointed first, so the three
    outputs read one classification and a lost executor does not replay the whole parse. Returns the accepted rows read back from
    the written table.
    """
    checkpoint_dir(spark)
    staged = stage_feed(feed_lines(spark, tables_dir))
    # keep only what the three outputs read: typed columns, stage, and the text of rejects alone
    text = F.when(F.col("stage") == cleanse.REJECT, F.col("text")).alias("text")
    kept = staged.select("line_id", "file_name", "stage", "numcols", text,
                         F.get(F.col("fields"), 0).alias("first_field"), *FEED_COLUMNS).checkpoint(eager=True)
    accepted = cleanse.accepted_rows(kept, FEED_SPEC)
    file_sinks.write_by_date(accepted, f"{out_dir}/accepted", "BusinessDate")
    rejects = kept.filter(F.col("stage") == cleanse.REJECT).select(
        "numcols", "first_field", F.col("text").alias("line"))
    file_sinks.write_text(rejects, f"{out_dir}/rejects", ["numcols", "first_field", "line"], sep="~")
    file_sinks.write_json(cleanse.cleansing_audit(kept, FEED_WIDTH), f"{out_dir}/audit")
    schema = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType())]
                          + list(FEED_SCHEMA.fields))
    back = spark.read.schema(schema).parquet(f"{out_dir}/accepted")
    return back.select("line_id", "file_name", *FEED_COLUMNS)


def feed_cleansing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feed files cleansed into one merged typed table of accepted rows; writes the rows
    by business date, the rejects and the per-stage audit, replacing earlier output."""
    return run_feed_cleansing(spark, tables_dir, job_dir(spark, "feed_cleansing", tables_dir))


# ---- reports over accepted rows ----------------------------------------------------------------

def feed_split_by_date(spark: SparkSession, tables_dir: str,
                       dates: Sequence[dt.date] = tuple(SPLIT_DATES)) -> DataFrame:
    """Accepted rows of the requested business dates (all subsets in one pass)."""
    rows = filters.filter_dates(accepted_feed(spark, tables_dir), "BusinessDate", list(dates))
    return rows.select("line_id", "BusinessDate", "IssuerId", "IssuerId2")


def feed_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and surplus accepted rows, compared on the ten typed columns."""
    return aggregates.duplicate_count(accepted_feed(spark, tables_dir), FEED_COLUMNS)


def feed_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct accepted row once, with its number of copies."""
    return aggregates.distinct_rows(accepted_feed(spark, tables_dir), FEED_COLUMNS, copies="copies")


def feed_reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that the accepted rows which the cleansing job counts in each feed file add up to the rows
    of the merged table that it writes. The check has a folder of its own, so it replaces no earlier
    output."""
    folder = job_dir(spark, "feed_reconcile", fresh=True)
    merged = run_feed_cleansing(spark, tables_dir, folder)
    audit = spark.read.schema("file_name string, accepted long").json(f"{folder}/audit")
    return sets.reconcile_counts(audit.where("file_name is not null"), merged, "file_name", "accepted")


def issuer_network_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issuer: accepted rows, distinct network names, rows with a secured URL and their share."""
    rows = accepted_feed(spark, tables_dir)
    secured = F.col("NetworkURL").startswith(SECURED_PREFIX)
    out = rows.groupBy("IssuerId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("NetworkName").alias("networks"),
        F.count_if(secured).alias("secured_rows"),
    )
    return out.withColumn("secured_share", F.col("secured_rows") / F.col("rows"))


def daily_source_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows and distinct issuers per business date and source."""
    rows = accepted_feed(spark, tables_dir)
    return rows.groupBy("BusinessDate", "SourceName").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("IssuerId").alias("issuers"))


def approx_distinct_issuers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct issuers per state code (HLL sketch, about 0.8% standard error)."""
    rows = accepted_feed(spark, tables_dir)
    return sketches.approx_distinct(rows, "IssuerId", ["StateCode"], lg_k=14, out="approx_issuers")


# ---- CSV path ----------------------------------------------------------------------------------------

def feed_typed_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files read as headed CSV with the declared schema, malformed lines dropped."""
    return typed_feed_csv(spark, tables_dir)


def insurance_drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed CSV rows with a value in every column."""
    return typed_feed_csv(spark, tables_dir).na.drop(how="any", subset=FEED_COLUMNS)


def insurance_integer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly the 32-bit integer columns of the typed CSV rows, in schema order."""
    return select_by_type(typed_feed_csv(spark, tables_dir).drop("line_id"), T.IntegerType())



# ---- feed monitoring -----------------------------------------------------------------------------

def file_date(file_name_col: str = "file_name", pattern: str = r"(\d{8})") -> F.Column:
    """Date written in a feed file's name as eight digits yyyyMMdd (null if none)."""
    digits = F.regexp_extract(F.col(file_name_col), pattern, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def feed_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows per file and days of lateness: how far each row's business date lies
    before the date in its file's name (0 = same day; negative = dated after the file;
    null when either date is missing)."""
    rows = accepted_feed(spark, tables_dir)
    late = F.datediff(file_date(), F.col("BusinessDate"))
    return rows.groupBy("file_name", late.alias("days_late")).agg(F.count(F.lit(1)).alias("rows"))


def issuer_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each issuer's accepted rows per business date and their share of that date's rows,
    to watch a dominant issuer. Per-date totals come from a second aggregate over the counts
    (one row per date, size-checked and broadcast back), so no single task holds a date."""
    checkpoint_dir(spark)
    counts = accepted_feed(spark, tables_dir).groupBy("BusinessDate", "IssuerId").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    totals = broadcast_if_small(counts.groupBy("BusinessDate").agg(F.sum("rows").alias("__total")))
    joined = counts.join(totals, counts.BusinessDate.eqNullSafe(totals.BusinessDate), "inner").drop(totals.BusinessDate)
    return joined.select("BusinessDate", "IssuerId", "rows", (F.col("rows") / F.col("__total")).alias("share"))


def state_drift(rows: DataFrame) -> DataFrame:
    """How an issuer's rows move between state codes from one of its business dates to the next:
    one row per issuer and date on which any code's share differs from the issuer's date before.

    ``moved_share`` is the part of the rows that would have to change code. Case and padding of a
    code don't count; rows without a date or a code are left out. Rows are counted before any are
    compared, so a dominant issuer is a few rows per date.
    """
    code = F.upper(trim_control("StateCode"))
    counts = rows.groupBy("IssuerId", "BusinessDate", code.alias("code")).agg(F.count(F.lit(1)).alias("n"))
    days = counts.where((F.col("code") != "") & F.col("BusinessDate").isNotNull()).groupBy("IssuerId", "BusinessDate").agg(
        F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("code", "n"))).alias("codes"))
    before = Window.partitionBy("IssuerId").orderBy("BusinessDate")
    pairs = days.select("*", *[F.lag(c).over(before).alias(f"prev_{c}") for c in ("BusinessDate", "rows", "codes")]).where("prev_rows is not null")
    now, then = F.map_keys("codes"), F.map_keys("prev_codes")
    # shares are compared as whole numbers: each count times the other date's rows
    wide = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(19,0)")
    moved = F.aggregate(F.array_union(now, then), F.lit(0).cast("decimal(38,0)"), lambda total, c: (total + F.abs(
        wide(F.try_element_at("codes", c)) * wide(F.col("prev_rows")) - wide(F.try_element_at("prev_codes", c)) * wide(F.col("rows")))).cast("decimal(38,0)"))
    return pairs.withColumn("moved", moved).where("moved > 0").select(
        "IssuerId", "BusinessDate", F.col("prev_BusinessDate").alias("prev_date"), "rows", "prev_rows",
        F.size(F.array_except(now, then)).cast("long").alias("codes_gained"), F.size(F.array_except(then, now)).cast("long").alias("codes_lost"),
        (F.col("moved").cast("double") / (2.0 * F.col("rows") * F.col("prev_rows"))).alias("moved_share"))


def issuer_state_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issuers whose accepted feed rows move between state codes across business dates."""
    return state_drift(accepted_feed(spark, tables_dir))


def reject_reason() -> F.Column:
    """Why a staged line was rejected: wrong width, a blank key id, or a key id that is not a
    32-bit integer (null for lines that are not rejects)."""
    first, second = F.get(F.col("fields"), 0), F.get(F.col("fields"), 1)
    blank = (F.length(trim_control(first)) == 0) | (F.length(trim_control(second)) == 0)
    return (
        F.when(F.col("stage") != cleanse.REJECT, F.lit(None).cast("string"))
        .when(F.col("numcols") != FEED_WIDTH, F.lit("width"))
        .when(blank, F.lit("blank_id"))
        .otherwise(F.lit("bad_id"))
    )


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines per file and reason ('width', 'blank_id', 'bad_id')."""
    staged = staged_feed(spark, tables_dir)
    rejects = staged.filter(F.col("stage") == cleanse.REJECT)
    return rejects.groupBy("file_name", reject_reason().alias("reason")).agg(F.count(F.lit(1)).alias("lines"))
