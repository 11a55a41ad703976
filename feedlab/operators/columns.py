"""Projections: select, rename, drop, cast, pick columns by type, stamps and date parts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def evaluate_once(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add columns whose values are computed exactly once per row.

    Catalyst pushes a filter below the projection that defines the columns it tests and
    substitutes their definitions, so an expensive expression (parsing a line, splitting it)
    would be evaluated again for every predicate that uses it. A generator is a boundary that
    filters on its output cannot cross; emitting the values through ``inline`` of a
    one-element array keeps each one at a single evaluation.
    """
    packed = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select("*", F.inline(packed))


def columns_of_type(df: DataFrame, data_type: T.DataType) -> list[str]:
    """Names of the columns whose type equals ``data_type``, in schema order."""
    return [f.name for f in df.schema.fields if f.dataType == data_type]


def select_by_type(df: DataFrame, data_type: T.DataType) -> DataFrame:
    """Keep exactly the columns of one type, in schema order."""
    return df.select(*columns_of_type(df, data_type))


def date_parts(df: DataFrame, col: str, year: str = "yr", month: str = "mth") -> DataFrame:
    """Add the year and month of a date column (null for a null date)."""
    return df.withColumns({year: F.year(col), month: F.month(col)})


def load_stamps(df: DataFrame, as_of: dt.datetime | None = None, date_col: str = "sysdt",
                ts_col: str = "systs") -> DataFrame:
    """Add the run date and timestamp. Pass ``as_of`` so every output of one run carries the
    same stamps; otherwise the query's own current time is used."""
    if as_of is None:
        return df.withColumns({date_col: F.current_date(), ts_col: F.current_timestamp()})
    return df.withColumns({
        date_col: F.lit(as_of.date()).cast("date"),
        ts_col: F.lit(as_of).cast("timestamp"),
    })


def line_profile(lines: DataFrame, fields: str = "fields") -> DataFrame:
    """Length in code points and field count of every line."""
    return lines.withColumns({
        "length": F.length("value").cast("int"),
        "numcols": F.size(fields).cast("int"),
    })
