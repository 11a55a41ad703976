"""Cleansing stages on a small feed with placed defects, and the mixed party file."""

import datetime as dt

from pyspark.sql import functions as F

from feedlab.operators import cleanse
from feedlab.plans.feed import FEED_SCHEMA, FEED_SPEC, FOOTER_MARKER, KEY_FIELDS
from feedlab.plans.party import customers_by_nulls, party_headerless, records_by_width, states_by_nulls
from feedlab.sources.lines import parse_csv_lines
from tests.conftest import line_table

# Feed lines below are made up for the test, with defects placed on purpose.
HEADER = "IssuerId,IssuerId2,BusinessDate,StateCode,SourceName,NetworkName,NetworkURL,custnum,MarketCoverage,DentalOnlyPlan"
FEED1 = [
    HEADER,
    "101,11,2019-10-01,AK,SRC1,Plan - 2X (basic),https://a.example,1,Individual,Yes",
    "101,11,2019-10-01,AK,SRC1,Plan - 2X (basic),https://a.example,1,Individual,Yes",
    "102,12,2019-10-02,AL,SRC2,North_Net,http://b.example,2,Group,No",
    "103,13,2019-10-02,AK,SRC1,South/Net,www.c.example,3,Individual,",
    "",
    "104,14,2019-10-01,AK,SRC1,Short",
    ",,,,,,,4,Individual,Yes",
    '105,15,2019-10-01,AL,SRC2,"East, West",https://d.example,2,Group,No',
    "footer count is 7",
]


def staged(spark, files):
    return cleanse.mark_stages(line_table(spark, files), FEED_SPEC, FOOTER_MARKER, KEY_FIELDS)


def test_stage_counts_follow_the_line_path(spark):
    audit = cleanse.cleansing_audit(staged(spark, {"feed1": FEED1}), 10)
    row = audit.filter(F.col("file_name") == "feed1").first()
    assert (row.lines_in, row.after_header, row.after_footer, row.after_blank, row.width_ok, row.accepted) == (10, 9, 8, 7, 4, 3)
    assert row.removed == 7
    total = audit.filter(F.col("file_name").isNull()).first()
    assert total.lines_in == 10 and total.accepted == 3


def test_every_line_has_exactly_one_stage(spark):
    files = {"f1": FEED1, "f2": FEED1[:4] + ["  \t", HEADER, HEADER.lower(), FEED1[1] + "\r", "footer count is 3", ""]}
    st = staged(spark, files)
    counts = {r.stage: r["count"] for r in st.groupBy("stage").count().collect()}
    assert sum(counts.values()) == len(files["f1"]) + len(files["f2"])
    # the repeated header goes, the lower-case copy is a width-ok reject, the CR line is accepted
    f2 = {r.line_no: r.stage for r in st.filter(F.col("file_name") == "f2").collect()}
    assert f2[6] == "header" and f2[7] == "reject" and f2[8] == "accepted" and f2[5] == "blank"


def test_rejects_carry_width_and_first_field(spark):
    rejects = cleanse.reject_records(staged(spark, {"feed1": FEED1}))
    got = sorted((r.numcols, r.first_field) for r in rejects.collect())
    assert got == [(6, "104"), (9, "103"), (10, ""), (11, "105")]


def test_accepted_rows_are_typed(spark):
    rows = cleanse.accepted_rows(staged(spark, {"feed1": FEED1}), FEED_SPEC).collect()
    assert sorted(r.IssuerId for r in rows) == [101, 101, 102]
    assert rows[0].BusinessDate in (dt.date(2019, 10, 1), dt.date(2019, 10, 2))


def test_csv_reading_drops_malformed_lines(spark):
    rows = parse_csv_lines(line_table(spark, {"feed1": FEED1}), FEED_SCHEMA, header=True, drop_malformed=True)
    ids = sorted((r.IssuerId is None, r.IssuerId or 0) for r in rows.collect())
    assert ids == [(False, 101), (False, 101), (False, 102), (False, 103), (False, 105), (True, 0)]
    east = rows.filter(F.col("IssuerId") == 105).first()
    assert east.NetworkName == "East, West"
    assert rows.filter(F.col("IssuerId") == 103).first().DentalOnlyPlan is None
    # a narrow projection must not accept rows of the wrong width
    assert rows.select("IssuerId").count() == 6
    assert rows.na.drop(how="any").count() == 4


def test_mixed_file_by_nulls_and_by_width(spark):
    mixed = line_table(spark, {"mixed": ["AK,Alaska", "1,Ana,Ray,30,Pilot", "AL,Alabama", "2,Bo,Lin,40,Teacher",
                                         "3,Cy,Fox,,Nurse", "4,Di,Oak,50,"]})
    positional = party_headerless(mixed)
    assert positional.count() == 6
    assert sorted(r.statecode for r in states_by_nulls(positional).collect()) == ["AK", "AL"]
    # customer 3 has a blank age, so by null pattern it is in neither layout
    assert sorted(r.custid for r in customers_by_nulls(positional).collect()) == [1, 2]
    by_width = records_by_width(mixed, ["custid", "fname", "lname", "age", "prof"])
    assert sorted(r.custid for r in by_width.collect()) == ["1", "2", "3"]
    assert records_by_width(mixed, ["statecode", "state"]).count() == 2


def test_drop_steps(spark):
    lines = line_table(spark, {"a": ["h", "x", "h", "footer count is 2", ""], "b": ["only"]})
    assert [r.line_no for r in cleanse.drop_header(lines).orderBy("file_name", "line_no").collect()] == [2, 4, 5]
    assert [r.value for r in cleanse.drop_footer_marker(lines, "footer count is").filter(F.col("file_name") == "a").collect()] == ["h", "x", "h", ""]
    kept = cleanse.drop_last_line(lines).collect()
    assert sorted((r.file_name, r.line_no) for r in kept) == [("a", 1), ("a", 2), ("a", 3), ("a", 4)]
    assert cleanse.drop_blank_lines(lines).count() == 5


def test_files_starting_at_different_line_numbers(spark):
    from feedlab.sources.lines import file_bounds
    rows = [(0, "a", 3, "h1"), (1, "a", 4, "x"), (2, "a", 5, "h1"), (3, "b", 1, "h2"), (4, "b", 2, "y")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")
    bounds = sorted(tuple(r) for r in file_bounds(lines).collect())
    assert bounds == [("a", "h1", 3, 5), ("b", "h2", 1, 2)]
    assert sorted(r.line_id for r in cleanse.drop_header(lines).collect()) == [1, 4]


def test_csv_header_is_first_non_blank_line(spark):
    from feedlab.sources.lines import first_content_lines
    files = {"a": ["", "  ", "H", "1"], "b": ["H", "2"], "c": ["\t", "H"]}
    heads = sorted(tuple(r) for r in first_content_lines(line_table(spark, files)).collect())
    assert heads == [("a", 3), ("b", 1), ("c", 2)]
