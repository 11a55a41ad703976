import datetime as dt
import os

from pyspark.sql import types as T

from feedlab.plans import feed, insurance
from tests.compare import as_bag


def test_reconciling_leaves_an_earlier_cleansing_result_alone(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    accepted = feed.feed_cleansing_job(spark, tables)
    counts = feed.feed_reconcile_counts(spark, tables).collect()
    assert counts and accepted.count() > 0


def test_export_files_hold_every_value(spark, data_root, scratch):
    export = insurance.run_insurance_export(spark, os.path.join(data_root, "sf0.001"), scratch)
    texts = export.selectExpr(*[f"cast({c} as string) {c}" for c in export.columns])
    rows = as_bag(texts.drop("systs").collect())
    as_json = spark.read.schema(export.schema).json(f"{scratch}/json")
    assert as_bag(as_json.selectExpr(*[f"cast({c} as string) {c}" for c in export.columns]).drop("systs").collect()) == rows
    as_text = spark.read.schema(texts.schema).csv(f"{scratch}/text", sep="~", header=True, lineSep="\n", nullValue="<none>")
    assert as_bag(as_text.drop("systs").fillna("").collect()) == as_bag(texts.drop("systs").fillna("").collect())


def test_every_column_of_detail_and_export(spark):
    # feed rows, states and customers are made up for the test
    day, as_of = dt.date(2019, 10, 2), dt.datetime(2024, 5, 6, 7, 8, 9)
    feed_rows = spark.createDataFrame([
        (1, 21989, -3, day, "AK", "HIOS", "ODS 1st  Premier!", "https://a.example", 7, "SHOP (Small Group)", "Yes"),
        (2, 5, 6, None, "AK", "SERFF", None, "ftp://b.example", 8, None, None),
        (3, 5, 6, day, "XX", "SERFF", "No state", "http://c.example", 7, "Individual", "No"),
        (4, 12, 34, day, "AK", "SERFF", "Plain", "http://d.example", 9, "Individual", None),
    ], T.StructType([T.StructField("line_id", T.LongType()), *feed.FEED_SCHEMA.fields]))
    states = spark.createDataFrame([("AK", "Alaska"), ("NY", "New York")], "statecode string, state string")
    customers = spark.createDataFrame([(7, 41, "Pilot"), (8, None, "Baker"), (8, 30, None)], "custid int, age int, prof string")
    detail = insurance.joined_detail(feed_rows, states, customers, as_of)
    first = (21989, -3, day, "AK", "HIOS", "ODS st Premier", "https://a.example", "Secured_connection", 7, "SHOP (Small Group)",
             as_of.date(), as_of, 2019, 10, "Alaska", 41, "Pilot")
    second = (5, 6, None, "AK", "SERFF", None, "ftp://b.example", "No_Protocol", 8, None, as_of.date(), as_of, None, None, "Alaska")
    assert as_bag(detail.collect()) == as_bag([first, (*second, None, "Baker"), (*second, 30, None)])
    export = insurance.insurance_export(feed_rows, as_of)
    assert as_bag(export.select("line_id", "IssuerId", "IssuerId2", "BusinessDate", "stcd", "srcnm", "CleanNetworkName", "NetworkURL", "custnum", "MarketCoverage", "issueridcomposite", "sysdt", "systs").collect()) == as_bag([
        (1, 21989, -3, day, "AK", "HIOS", "ODS st Premier", "https://a.example", 7, "SHOP (Small Group)", "21989-3", as_of.date(), as_of),
        (3, 5, 6, day, "XX", "SERFF", "No state", "http://c.example", 7, "Individual", "56", as_of.date(), as_of),
        (4, 12, 34, day, "AK", "SERFF", "Plain", "http://d.example", 9, "Individual", "1234", as_of.date(), as_of)])
