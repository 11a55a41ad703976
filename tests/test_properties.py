"""Properties: every line lands in exactly one cleansing stage, and results do not depend on
how the input is partitioned."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlab.operators import cleanse
from feedlab.plans.chat import stopwords_from_file
from feedlab.plans.feed import FEED_SPEC, FOOTER_MARKER, KEY_FIELDS
from tests.compare import as_bag
from tests.conftest import line_table
from tests.test_cleanse import FEED1, HEADER

# Line pool made up for the test: clean, damaged, blank, header and footer lines.
LINES = st.sampled_from(FEED1[1:] + ["", " \t", HEADER, HEADER.lower(), "footer count is 9", ",,,", "a,b", "x" * 300,
                                    "106,16,10/01/2019,ak ,SRC,N,http://e,9,Individual,No\r"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(LINES, min_size=1, max_size=12), min_size=1, max_size=3))
def test_each_line_has_one_stage(spark, files):
    table = {f"f{i}": [HEADER] + lines for i, lines in enumerate(files)}
    staged = cleanse.mark_stages(line_table(spark, table), FEED_SPEC, FOOTER_MARKER, KEY_FIELDS)
    rows = staged.select("file_name", "line_no", "stage", "IssuerId", "IssuerId2", "numcols").collect()
    assert len(rows) == sum(len(v) for v in table.values())
    for r in rows:
        line = table[r.file_name][r.line_no - 1].removesuffix("\r")
        if line == HEADER:
            assert r.stage == "header"
        elif FOOTER_MARKER in line:
            assert r.stage == "footer"
        elif line.strip(" \t\r\n") == "":
            assert r.stage == "blank"
        elif r.stage == "accepted":
            assert r.numcols == 10 and r.IssuerId is not None and r.IssuerId2 is not None
        else:
            assert r.stage == "reject"
    audit = cleanse.cleansing_audit(staged, 10).filter(F.col("file_name").isNull()).first()
    counts = {s: sum(1 for r in rows if r.stage == s) for s in cleanse.STAGES}
    assert audit.lines_in == sum(counts.values())
    assert audit.accepted == counts["accepted"]


def test_results_do_not_depend_on_partitioning(spark):
    table = {"f1": FEED1, "f2": FEED1[:5] + ["footer count is 4"]}
    lines = line_table(spark, table)
    results = []
    for n in (1, 3, 7):
        staged = cleanse.mark_stages(lines.repartition(n), FEED_SPEC, FOOTER_MARKER, KEY_FIELDS)
        results.append(as_bag(cleanse.accepted_rows(staged, FEED_SPEC).collect()))
        results.append(as_bag(cleanse.cleansing_audit(staged, 10).collect()))
    assert results[0] == results[2] == results[4]
    assert results[1] == results[3] == results[5]


def test_stopwords_from_text_file(spark, scratch):
    with open(f"{scratch}/stop.txt", "w") as fh:
        fh.write("the\nThe\n\nis \nis\n")
    words = sorted(r.stopword for r in stopwords_from_file(spark, f"{scratch}/stop.txt").collect())
    assert words == ["The", "is", "is ", "the"]
