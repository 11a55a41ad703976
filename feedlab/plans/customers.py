"""One record per customer from all three sources that know them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.functions.text import scrub_letters
from feedlab.plans.feed import typed_feed_csv
from feedlab.plans.party import PARTY_TABLE, POSITIONAL_SCHEMA, customers_by_nulls
from feedlab.plans.sales import txns
from feedlab.sources.lines import parse_csv_lines, read_lines

DETAILS = ["fname", "lname", "age", "prof"]


def customer_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest details, and their feed rows, networks, transactions and spending.

    Every source is reduced to one row per customer before they are joined, so repeated customer lines
    multiply nothing. A customer with a large share of all rows is a few rows per task.
    """
    order = ["file_name", "line_no", "line_id"]
    lines = parse_csv_lines(read_lines(spark, tables_dir, PARTY_TABLE), POSITIONAL_SCHEMA, keep=tuple(order))
    places = lines.select("line_id", "file_name", "line_no")
    listed = customers_by_nulls(lines).where("custid is not null").join(places, "line_id")
    people = listed.groupBy("custid", *DETAILS).agg(F.max(F.struct(*order)).alias("at")).groupBy("custid").agg(
        F.max_by(F.struct(*DETAILS), "at").alias("last"), F.count(F.lit(1)).alias("versions"))
    feed = typed_feed_csv(spark, tables_dir).where("custnum is not null").groupBy(F.col("custnum").alias("custid"), scrub_letters("NetworkName").alias("network")) \
        .agg(F.count(F.lit(1)).alias("n")).groupBy("custid").agg(F.sum("n").alias("feed_rows"), F.count("network").alias("networks"))
    day = F.when(F.col("txndate").rlike(r"^\d{2}-\d{2}-\d{4}$"), F.try_to_date("txndate", "MM-dd-yyyy"))
    number = F.col("custid").try_cast("int")
    bought = txns(spark, tables_dir).where(number.cast("string") == F.col("custid")).groupBy(number.alias("custid")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount"), F.max(day).alias("last_txn"))
    whole = people.join(feed, "custid", "left").join(bought, "custid", "left").fillna(0, ["feed_rows", "networks", "txns"])
    return whole.select("custid", *[F.col(f"last.{c}").alias(c) for c in DETAILS], "versions", "feed_rows", "networks", "txns", "total_amount", "last_txn")
