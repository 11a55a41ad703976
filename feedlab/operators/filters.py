"""Row filters: equality, case-insensitive match, substrings, whole-field membership, thresholds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equality(df: DataFrame, equal: Mapping[str, object] | None = None,
                    not_equal: Mapping[str, object] | None = None) -> DataFrame:
    """Keep rows where every ``equal`` column equals its value and every ``not_equal`` differs."""
    cond = F.lit(True)
    for c, v in (equal or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (not_equal or {}).items():
        cond = cond & (F.col(c) != F.lit(v))
    return df.filter(cond)


def filter_ignore_case(df: DataFrame, col: str, value: str) -> DataFrame:
    """Keep rows whose column, upper-cased, equals ``value`` upper-cased (no trimming)."""
    return df.filter(F.upper(F.col(col)) == F.lit(value.upper()))


def contains_or_prefix(contains_col: str, substring: str, prefix_col: str, prefix: str) -> Column:
    """True when one column upper-cased contains ``substring`` or another starts with ``prefix``."""
    return F.upper(F.col(contains_col)).contains(substring.upper()) | \
        F.upper(F.col(prefix_col)).startswith(prefix.upper())


def filter_contains_or_prefix(df: DataFrame, contains_col: str, substring: str,
                              prefix_col: str, prefix: str) -> DataFrame:
    """Rows matching :func:`contains_or_prefix`, ignoring case."""
    return df.filter(contains_or_prefix(contains_col, substring, prefix_col, prefix))


def filter_not_contains(df: DataFrame, col: str, substring: str) -> DataFrame:
    """Keep rows whose column lacks ``substring`` (case-sensitive; a null column is dropped)."""
    return df.filter(~F.col(col).contains(substring))


def filter_no_field_equals(df: DataFrame, value: str, fields: str = "fields") -> DataFrame:
    """Keep records none of whose whole fields equals ``value`` (substrings do not count)."""
    return df.filter(~F.array_contains(F.col(fields), value))


def filter_threshold(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Keep rows whose column is strictly above ``threshold`` (nulls dropped)."""
    return df.filter(F.col(col) > F.lit(threshold))


def split_by_date(df: DataFrame, col: str, dates: Sequence[dt.date | str]) -> dict:
    """One filtered DataFrame per requested date; rows with a null date belong to none."""
    return {d: df.filter(F.col(col) == F.lit(d).cast("date")) for d in dates}


def filter_dates(df: DataFrame, col: str, dates: Sequence[dt.date | str]) -> DataFrame:
    """All rows whose date is one of ``dates``: the union of :func:`split_by_date` in one pass."""
    return df.filter(F.col(col).isin([F.lit(d).cast("date") for d in dates]))
