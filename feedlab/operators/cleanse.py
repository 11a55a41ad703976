"""Cleansing of raw delimited lines: headers, footers, blanks, widths, types and rejects.

Every line of a line table gets exactly one stage, in order:

``header``   equal to its file's first line (a repeated header anywhere in the file goes too)
``footer``   contains the footer marker text
``blank``    empty after a control-and-space trim
``reject``   wrong field count, or a key field that is not a usable integer
``accepted`` everything else

So input lines = headers + footers + blanks + rejects + accepted, by construction. The only
per-file fact needed is the first line, which comes from one small aggregate joined back by a
size-checked broadcast; all other work is row-local.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlab.functions.text import split_fields, strip_trailing_cr, trim_control
from feedlab.operators.columns import evaluate_once
from feedlab.sources.lines import with_file_bounds

HEADER, FOOTER, BLANK, REJECT, ACCEPTED = "header", "footer", "blank", "reject", "accepted"
STAGES = [HEADER, FOOTER, BLANK, REJECT, ACCEPTED]


def convert_field(raw: Column, kind: str, date_format: str = "yyyy-MM-dd") -> Column:
    """A text field converted by ``kind``: 'int' / 'long' / 'double' (trimmed, else null),
    'date' (a valid date in ``date_format``, else null) or 'text' (unchanged)."""
    if kind == "int":
        return trim_control(raw).try_cast("int")
    if kind == "long":
        return trim_control(raw).try_cast("long")
    if kind == "date":
        return F.try_to_date(raw, date_format)
    if kind == "double":
        return trim_control(raw).try_cast("double")
    return raw


def typed_field(fields: Column, index: int, kind: str, date_format: str = "yyyy-MM-dd") -> Column:
    """Positional field ``index`` of an array column converted by ``kind``."""
    return convert_field(F.get(fields, index), kind, date_format)


def typed_records(df: DataFrame, spec: Sequence[tuple[str, str]], fields: str = "fields") -> DataFrame:
    """Add one named, typed column per positional field of ``spec`` [(name, kind), ...]."""
    return df.withColumns({name: typed_field(F.col(fields), i, kind) for i, (name, kind) in enumerate(spec)})


def drop_header(lines: DataFrame) -> DataFrame:
    """Drop every line equal to its own file's first line (compared exactly)."""
    text = lines.withColumn("value", strip_trailing_cr("value"))
    marked = with_file_bounds(text)
    return marked.filter(F.col("value") != F.col("first_line")).select(*lines.columns)


def drop_footer_marker(lines: DataFrame, marker: str) -> DataFrame:
    """Drop every line containing ``marker`` (case-sensitive substring)."""
    text = lines.withColumn("value", strip_trailing_cr("value"))
    return text.filter(~F.col("value").contains(marker))


def drop_last_line(lines: DataFrame) -> DataFrame:
    """Drop the physical last line of each file, whatever it holds."""
    text = lines.withColumn("value", strip_trailing_cr("value"))
    marked = with_file_bounds(text, first_line=False)
    return marked.filter(F.col("line_no") != F.col("last_no")).select(*lines.columns)


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Trim every line and keep the non-empty ones, with the trimmed text as value."""
    trimmed = lines.withColumn("value", trim_control(strip_trailing_cr("value")))
    return trimmed.filter(F.length("value") > 0)


def split_line_fields(lines: DataFrame, sep: str = ",", trim: bool = False) -> DataFrame:
    """Add ``fields`` and ``numcols``: the line split on every separator, quotes not special,
    trailing empty fields dropped; ``trim`` trims the line first."""
    text = strip_trailing_cr("value")
    if trim:
        text = trim_control(text)
    split = evaluate_once(lines, {"fields": split_fields(text, sep)})
    return split.withColumn("numcols", F.size("fields"))


def filter_field_count(df: DataFrame, n: int, fields: str = "fields") -> DataFrame:
    """Keep records with exactly ``n`` fields."""
    return df.filter(F.size(fields) == n)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key columns are null or blank text."""
    cond = F.lit(True)
    for k in keys:
        c = F.col(k)
        blank = F.length(trim_control(c.cast("string"))) == 0
        cond = cond & c.isNotNull() & ~blank
    return df.filter(cond)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column, or in any of ``subset``."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def mark_stages(lines: DataFrame, spec: Sequence[tuple[str, str]], marker: str,
                key_fields: Sequence[str], sep: str = ",") -> DataFrame:
    """Classify every line into one cleansing stage and type the fields of full-width lines.

    Adds ``text`` (line minus one trailing CR), ``trimmed``, ``fields``, ``numcols``, the typed
    columns of ``spec`` (null unless the line is full width) and ``stage``. Each line is
    trimmed and split once, behind a generator boundary: filters on the stage or the typed
    columns are pushed below this projection and would otherwise split the line again for
    every predicate.
    """
    width = len(spec)
    text = lines.withColumn("text", strip_trailing_cr("value"))
    marked = with_file_bounds(text, "text")
    trimmed = trim_control(F.col("text"))
    marked = evaluate_once(marked, {"trimmed": trimmed, "fields": split_fields(trimmed, sep)})
    numcols = F.size("fields")
    full = numcols == width
    typed = {name: F.when(full, typed_field(F.col("fields"), i, kind)) for i, (name, kind) in enumerate(spec)}
    keys_ok = F.lit(True)
    for k in key_fields:
        keys_ok = keys_ok & typed[k].isNotNull()
    stage = (
        F.when(F.col("text") == F.col("first_line"), F.lit(HEADER))
        .when(F.col("text").contains(marker), F.lit(FOOTER))
        .when(F.length("trimmed") == 0, F.lit(BLANK))
        .when(~full | ~keys_ok, F.lit(REJECT))
        .otherwise(F.lit(ACCEPTED))
    )
    return marked.select(*lines.columns, "text", "trimmed", "fields", numcols.alias("numcols"),
                         *[c.alias(n) for n, c in typed.items()], stage.alias("stage"))


def accepted_rows(staged: DataFrame, spec: Sequence[tuple[str, str]],
                  extra: Sequence[str] = ("line_id", "file_name")) -> DataFrame:
    """The typed rows of accepted lines."""
    return staged.filter(F.col("stage") == ACCEPTED).select(*extra, *[n for n, _ in spec])


def reject_records(staged: DataFrame) -> DataFrame:
    """Rejected lines with their field count, first field (null if none) and trimmed text."""
    return staged.filter(F.col("stage") == REJECT).select(
        "line_id", "file_name",
        F.col("numcols").cast("int").alias("numcols"),
        F.get(F.col("fields"), 0).alias("first_field"),
        F.col("trimmed").alias("line"),
    )


def cleansing_audit(staged: DataFrame, width: int) -> DataFrame:
    """Lines left after each stage, per file and in a total row (file_name null).

    One partial aggregate per file; the total is summed from the per-file rows, so the whole
    audit costs a single pass over the lines.
    """
    stage = F.col("stage")
    per_file = staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_in"),
        F.count_if(stage != HEADER).alias("after_header"),
        F.count_if(~stage.isin(HEADER, FOOTER)).alias("after_footer"),
        F.count_if(stage.isin(REJECT, ACCEPTED)).alias("after_blank"),
        F.count_if(stage.isin(REJECT, ACCEPTED) & (F.col("numcols") == width)).alias("width_ok"),
        F.count_if(stage == ACCEPTED).alias("accepted"),
    )
    counts = ["lines_in", "after_header", "after_footer", "after_blank", "width_ok", "accepted"]
    total = per_file.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]) \
        .select(F.lit(None).cast("string").alias("file_name"), *counts)
    both = per_file.select("file_name", *[F.col(c).cast("long").alias(c) for c in counts]).unionByName(total)
    return both.withColumn("removed", F.col("lines_in") - F.col("accepted"))
