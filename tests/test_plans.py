"""Physical-plan properties: pruned scans, broadcast dimensions, hash aggregates, one parse per row."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from feedlab.plans import exams, feed, insurance


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan(exams.exam_grade_bands(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("student" not in s and "subject" not in s for s in schemas)


def test_report_broadcasts_dimensions_and_aggregates_by_hash(spark, data_root):
    report = insurance.insurance_report_rows(spark, os.path.join(data_root, "sf0.001"))
    report.collect()
    text = plan(report)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "SortAggregate" not in text
    feed_scans = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", text) if "value" in s]
    assert feed_scans and all("line_id" not in s for s in feed_scans)


def test_feed_stages_parse_each_line_once(spark, data_root):
    staged = feed.staged_feed(spark, os.path.join(data_root, "sf0.001"))
    rejects = staged.filter(F.col("stage") == "reject").select("line_id")
    text = plan(rejects, "extended")
    optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # the split happens inside the generator, never again in the pushed-down filter
    assert optimized.count("split(") == 1
    assert "SortAggregate" not in plan(rejects)


def test_csv_parse_runs_once_per_line(spark, data_root):
    rows = feed.insurance_drop_null_rows(spark, os.path.join(data_root, "sf0.001"))
    text = plan(rows, "extended")
    optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("from_csv(") == 1


def test_first_lines_push_line_numbers_into_the_scan(spark, data_root):
    from feedlab.sources.lines import file_bounds, read_lines
    bounds = file_bounds(read_lines(spark, os.path.join(data_root, "sf0.001"), "feed_lines"))
    text = plan(bounds)
    assert re.search(r"PushedFilters: \[[^\]]*(In|EqualTo)\(line_no", text)
    assert bounds.count() == 2


def test_reports_over_line_tables_use_hash_aggregates(spark, data_root):
    from feedlab.plans import chat, keywords, sales
    folder = os.path.join(data_root, "sf0.001")
    jobs = [feed.feed_distinct_rows, feed.daily_source_volume, feed.issuer_network_profile, feed.reject_reasons,
            feed.feed_late_rows, sales.city_sales_totals, sales.monthly_state_sales, sales.txn_minus_exercise_distinct,
            chat.conversation_keyword_counts, chat.chat_duplicate_payloads, keywords.keyword_index_job]
    for job in jobs:
        assert "SortAggregate" not in plan(job(spark, folder)), job.__name__


def test_report_counts_feed_rows_before_joining(spark, data_root):
    report = insurance.insurance_report_rows(spark, os.path.join(data_root, "sf0.001"))
    text = plan(report)
    # a hot issuer or customer shrinks to one row per (state code, protocol, customer) per task
    assert re.search(r"Keys \[3\]: \[StateCode#\d+, _groupingexpression#\d+, custnum#\d+\]|Keys \[3\]: \[StateCode#\d+, Protocol#\d+, custnum#\d+\]", text)
    assert "partial_count(1)" in text


def test_spread_only_redistributes_under_split_input(spark):
    from feedlab.sources.lines import spread
    parallelism = spark.sparkContext.defaultParallelism
    split = spark.range(1000, numPartitions=parallelism * 2)
    assert spread(split) is split
    single = spark.range(1000, numPartitions=1)
    spread_out = spread(single)
    assert spread_out.rdd.getNumPartitions() == parallelism
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))
