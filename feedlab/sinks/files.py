"""File sinks. Every write replaces earlier output at the same path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.session import job_dir


def text_line(cols: Sequence[str], sep: str = "~", parens: bool = False):
    """One text column joining the columns with ``sep``; nulls are written as empty fields."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    line = F.concat_ws(sep, *parts)
    if parens:
        line = F.concat(F.lit("("), line, F.lit(")"))
    return line.alias("value")


def write_text(df: DataFrame, path: str, cols: Sequence[str] | None = None, sep: str = "~",
               parens: bool = False) -> None:
    """Write rows as text lines, ``a~b`` or ``(a,b,c)``."""
    df.select(text_line(cols or df.columns, sep, parens)).write.mode("overwrite").text(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines."""
    df.write.mode("overwrite").json(path)


def write_csv(df: DataFrame, path: str, sep: str = "~", header: bool = True) -> None:
    """Write delimited text with a header line. Spaces at the edges of a value are kept."""
    df.write.mode("overwrite").csv(path, sep=sep, header=header, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def write_parquet_packed(df: DataFrame, path: str, alike: Sequence[str]) -> DataFrame:
    """Write Parquet in parallel with rows that have the same values in ``alike`` side by side, which
    columnar files store in a few bytes a row; return the rows read back."""
    df.hint("rebalance", *alike).sortWithinPartitions(*alike).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet_single(df: DataFrame, path: str, alike: Sequence[str] = (), packed: bool = False) -> None:
    """Write Parquet as exactly one data file.

    One task has to read every row for that. So the rows are first packed in parallel (see
    :func:`write_parquet_packed`; ``packed`` tells that ``df`` was), and that task reads the small
    files in place of shuffled rows.
    """
    if not packed:
        df = write_parquet_packed(df, job_dir(df.sparkSession, "packed", fresh=True), alike or df.columns[:1])
    df.coalesce(1).write.mode("overwrite").parquet(path)


def write_by_date(df: DataFrame, path: str, date_col: str, fmt: str = "parquet") -> None:
    """Write one folder per value of a date column (``date_col=YYYY-MM-DD``).

    The rows are rebalanced by date first: adaptive execution splits a date holding a large
    share of the rows over several tasks and merges small dates up to the advisory partition
    size, so each folder gets a few well-sized files instead of one file per input task.
    """
    df.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col).format(fmt).save(path)
