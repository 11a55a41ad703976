"""Column functions: Java-style trim and split, scrubbing, protocols, keys and grades."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlab.functions import (
    composite_key, field_at, field_count, grade_band, normalize_upper, scrub_letters, split_fields,
    strip_trailing_cr, trim_control, url_protocol,
)


def java_split(s: str) -> list[str]:
    """Brute-force model of splitting on ',' with trailing empty fields dropped."""
    parts = s.split(",")
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_fields_examples(spark):
    cases = {"a,b,,": ["a", "b"], ",,a": ["", "", "a"], ",,,": [], "": [""], "a": ["a"], "a,,b": ["a", "", "b"]}
    for text, expected in cases.items():
        assert one(spark, split_fields("v"), text) == expected
        assert one(spark, field_count("v"), text) == len(expected)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from(["", "a", "b c", " ", "x\t", "é"]), min_size=0, max_size=6))
def test_split_matches_model(spark, parts):
    text = ",".join(parts)
    got = one(spark, F.struct(split_fields("v").alias("f"), field_count("v").alias("n"),
                              *[field_at("v", i).alias(f"a{i}") for i in range(3)]), text)
    expected = java_split(text)
    assert got["f"] == expected
    assert got["n"] == len(expected)
    for i in range(min(3, len(expected))):
        assert got[f"a{i}"] == expected[i]


def test_trim_control_strips_all_low_characters(spark):
    assert one(spark, trim_control("v"), "\t \r abc \x01\n") == "abc"
    assert one(spark, trim_control("v"), " abc") == " abc"  # other Unicode spaces stay
    assert one(spark, trim_control("v"), " \t ") == ""


def test_strip_one_trailing_cr(spark):
    assert one(spark, strip_trailing_cr("v"), "a\r\r") == "a\r"
    assert one(spark, strip_trailing_cr("v"), "a\rb") == "a\rb"
    assert one(spark, strip_trailing_cr("v"), "") == ""


def test_scrub_letters(spark):
    assert one(spark, scrub_letters("v"), "Pathway - 2X (with dental)") == "Pathway X with dental"
    assert one(spark, scrub_letters("v"), None) is None
    assert one(spark, scrub_letters("v"), "  a  b ") == " a b "


def test_url_protocol(spark):
    urls = ["https://a", "http://a", "www.a", "HTTP://a", None]
    df = spark.createDataFrame([(u,) for u in urls], "v string").select(url_protocol("v").alias("p"))
    assert [r.p for r in df.collect()] == ["Secured_connection", "Non_Secured_connection",
                                             "No_Protocol", "No_Protocol", "No_Protocol"]


def test_composite_key(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (None, 4)], "a int, b int")
    got = [r.k for r in df.select(composite_key("a", "b").alias("k")).collect()]
    assert got == ["123", "123", None]
    got = [r.k for r in df.select(composite_key("a", "b", sep="-").alias("k")).collect()]
    assert got == ["1-23", "12-3", None]


def test_normalize_upper_full_unicode(spark):
    assert one(spark, normalize_upper("v"), " straße\t") == "STRASSE"


def test_grade_band(spark):
    rows = [(0, "p"), (40, "p"), (41, "p"), (69, "p"), (70, "p"), (80, "p"), (90, "p"), (95, "P"), (None, "p"), (50, None), (75, "a")]
    df = spark.createDataFrame(rows, "m int, a string").select(grade_band("m", "a").alias("g"))
    assert [r.g for r in df.collect()] == ["ABSENT_OR_ZERO", "NO_GRADE", "C", "C", "B", "A", "A+",
                                             "ABSENT_OR_ZERO", "ABSENT_OR_ZERO", "ABSENT_OR_ZERO", "ABSENT_OR_ZERO"]
