"""Feed files as they arrive: a ledger of loaded files, and a store of distinct rows by business date."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlab.operators import cleanse
from feedlab.operators.joins import broadcast_if_small
from feedlab.plans.feed import FEED_COLUMNS, FEED_SCHEMA, FEED_SPEC, FOOTER_MARKER, accepted_feed, feed_lines, stage_feed
from feedlab.session import checkpoint_dir, job_dir
from feedlab.sources.files import read_text_lines

ROW_TYPES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)
LEDGER = ("file_name string, load_no int, stated_rows bigint, data_rows bigint, complete boolean, "
          "accepted_rows bigint, new_rows bigint, merged_rows bigint")
# The name of a feed file within its path: a file's own, or that of a folder of part files.
NAME = r"([^/=]+)(?:/part-[^/]*)?$"


def _read_or_none(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def _name_of(path: Column) -> Column:
    """What NAME finds. A regex would try every place of every line's path."""
    own = lambda part: F.substring_index(part, "=", -1)
    last, folder = F.substring_index(path, "/", -1), F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(last.startswith("part-") & (own(folder) != ""), own(folder)).otherwise(own(last))


# ---- loading files ---------------------------------------------------------------------------

def load_feed_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load the feed files of ``folder`` that ``store`` doesn't have yet; return the whole ledger.

    New files are loaded in the order of their names, after all earlier ones. Their accepted rows are
    added to the merged typed table ``rows/``, and each file gets one line in ``ledger/``: the count its
    footer states, the data rows found, whether both agree, and how many distinct rows no earlier file
    had. The ledger is written last: a run that breaks off before leaves nothing that counts, and the
    next one replaces what it left.
    """
    checkpoint_dir(spark)
    ledger = _read_or_none(spark, f"{LEDGER}, run int", f"{store}/ledger")
    past = ledger.agg(F.max("run"), F.max("load_no"), F.max("merged_rows")).first() if ledger is not None else (None, 0, 0)
    run = 0 if past[0] is None else past[0] + 1
    known = {r.file_name for r in ledger.select("file_name").collect()} if ledger is not None else set()
    found = map(unquote, spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles())
    paths = {p: re.search(NAME, p)[1] for p in found}
    names = sorted(set(paths.values()) - known)
    if names:
        order = spark.createDataFrame([(n, i) for i, n in enumerate(names, past[1] + 1)], "file_name string, load_no int")
        lines = read_text_lines(spark, [p for p, n in paths.items() if n in names])
        named = lines.withColumn("file_name", _name_of(F.url_decode("file_name")))
        stated = F.when(F.col("text").contains(FOOTER_MARKER), F.regexp_extract("text", rf"{FOOTER_MARKER}\s+(\d+)", 1).try_cast("bigint"))
        staged = stage_feed(named).select("file_name", "line_no", "stage", F.col("text").contains(FOOTER_MARKER).alias("footer"), stated.alias("stated"), *FEED_COLUMNS).checkpoint()
        rows = staged.where(F.col("stage") == cleanse.ACCEPTED).join(broadcast_if_small(order), "file_name")
        rows.select("load_no", *FEED_COLUMNS).write.mode("overwrite").parquet(f"{store}/rows/run={run}")
        figures = staged.groupBy("file_name").agg(
            F.max_by("stated", F.when(F.col("footer"), F.col("line_no"))).alias("stated_rows"),
            F.count_if(F.col("stage").isin(cleanse.REJECT, cleanse.ACCEPTED)).alias("data_rows"),
            F.count_if(F.col("stage") == cleanse.ACCEPTED).alias("accepted_rows"))
        merged = spark.read.schema(f"load_no int, {ROW_TYPES}, run int").parquet(f"{store}/rows").where(F.col("run") <= run)
        firsts = merged.groupBy(*FEED_COLUMNS).agg(F.min("load_no").alias("load_no")).groupBy("load_no").agg(F.count(F.lit(1)).alias("new_rows"))
        loaded = order.join(figures, "file_name", "left").join(firsts, "load_no", "left").fillna(0, ["data_rows", "accepted_rows", "new_rows"])
        so_far = F.sum("accepted_rows").over(Window.orderBy("load_no")) + past[2]
        loaded.select("file_name", "load_no", "stated_rows", "data_rows", F.coalesce(F.col("stated_rows") == F.col("data_rows"), F.lit(False)).alias("complete"),
                      "accepted_rows", "new_rows", so_far.alias("merged_rows")).coalesce(1).write.mode("overwrite").parquet(f"{store}/ledger/run={run}")
    found = _read_or_none(spark, f"{LEDGER}, run int", f"{store}/ledger")
    return spark.createDataFrame([], LEDGER) if found is None else found.drop("run")


# ---- distinct rows by business date ------------------------------------------------------------

def _on_dates(df: DataFrame, dates: list) -> DataFrame:
    there = F.col("BusinessDate").isin([d for d in dates if d is not None])
    return df.where(there | F.col("BusinessDate").isNull() if None in dates else there)


def merge_by_date(rows: DataFrame, store: str) -> DataFrame:
    """Add the rows that ``store`` lacks; return rows_before, rows_added and rows_after for every
    business date that changes.

    The store has a folder for each date and holds each distinct row once. Only the folders of dates in
    ``rows`` are read, and only those that gain a row are written, each as a whole. So the same rows
    again change nothing, also after a run that broke off.

    ``rows`` may hold several loads, numbered from 1 in a column load_no. They are merged in that order,
    and the changes are those of each load; a date that several of them change is written once.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    several = "load_no" in rows.columns
    fresh = rows.select(*FEED_COLUMNS, F.col("load_no") if several else F.lit(1).alias("load_no"))
    stored = _read_or_none(spark, ROW_TYPES, store)
    if stored is not None:
        dates = [r.BusinessDate for r in fresh.select("BusinessDate").distinct().collect()]
        fresh = fresh.unionByName(_on_dates(stored, dates).withColumn("load_no", F.lit(0)))
    staged = job_dir(spark, "merge_by_date", fresh=True)
    fresh.groupBy(*FEED_COLUMNS).agg(F.min("load_no").alias("load_no")).write.parquet(staged)
    merged = spark.read.schema(f"{ROW_TYPES}, load_no int").parquet(staged)
    counts = merged.groupBy("BusinessDate", "load_no").agg(F.count(F.lit(1)).alias("rows_added"))
    so_far = F.sum("rows_added").over(Window.partitionBy("BusinessDate").orderBy("load_no"))
    changed = counts.withColumn("rows_after", so_far).where("load_no > 0").select(
        *["load_no"] * several, "BusinessDate", (F.col("rows_after") - F.col("rows_added")).alias("rows_before"), "rows_added", "rows_after").checkpoint()
    dates = [r.BusinessDate for r in changed.select("BusinessDate").distinct().collect()]
    if dates:
        _on_dates(merged, dates).drop("load_no").hint("rebalance", "BusinessDate").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("BusinessDate").parquet(store)
    return changed


def load_batches(sizes: list[int]) -> list[range]:
    """Loads 1, 2, ... of these sizes in batches, each at least as large as all before it together, but
    for the last. So merging one batch after another handles each row a few times, however many loads
    there are."""
    batches, first, waiting, merged = [], 1, 0, 0
    for load_no, size in enumerate(sizes, start=1):
        waiting += size
        if waiting and (waiting >= merged or load_no == len(sizes)):
            batches.append(range(first, load_no + 1))
            first, waiting, merged = load_no + 1, 0, merged + waiting
    return batches


def feed_late_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed files in the order of their names into a store of distinct rows by business date;
    return what each file changed on each date."""
    folder = job_dir(spark, "feed_late_merge", fresh=True)
    names = sorted(r.file_name for r in feed_lines(spark, tables_dir).select("file_name").distinct().collect())
    order = spark.createDataFrame(list(enumerate(names, start=1)), "load_no int, file_name string")
    accepted_feed(spark, tables_dir).join(broadcast_if_small(order), "file_name").select("load_no", *FEED_COLUMNS).write.partitionBy("load_no").parquet(f"{folder}/arrived")
    arrived = spark.read.schema(f"{ROW_TYPES}, load_no int").parquet(f"{folder}/arrived")
    sizes = {r.load_no: r["count"] for r in arrived.groupBy("load_no").count().collect()}
    changes = spark.createDataFrame([], "load_no int, BusinessDate date, rows_before bigint, rows_added bigint, rows_after bigint")
    for batch in load_batches([sizes.get(n, 0) for n in range(1, len(names) + 1)]):
        changes = changes.unionByName(merge_by_date(arrived.where(F.col("load_no").between(batch[0], batch[-1])), f"{folder}/store"))
    return changes.join(order, "load_no").select("file_name", "load_no", "BusinessDate", "rows_before", "rows_added", "rows_after")
