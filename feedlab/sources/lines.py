"""Line tables: one row per physical line of a source file.

A line table has ``line_id`` (unique), ``file_name``, ``line_no`` (1-based position in its file)
and ``value`` (the text without its newline). Ordering by ``(file_name, line_no)`` restores a
file. Per-file facts (first line, last line) come from one aggregate over the table and a
size-checked broadcast back, never from a window over a whole file: a single file may hold a
large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlab.functions.text import strip_trailing_cr, trim_control
from feedlab.operators.columns import evaluate_once
from feedlab.operators.joins import broadcast_if_small
from feedlab.session import checkpoint_dir, table_path

LINE_COLUMNS = ["line_id", "file_name", "line_no", "value"]
CORRUPT_COLUMN = "_corrupt_record"
SPLIT_ENOUGH = 32


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Give row-local parsing enough tasks.

    A scan that arrives in fewer partitions than the session's parallelism (for example one
    large file written as a single row group, which cannot be split) is redistributed round
    robin. A scan of ``SPLIT_ENOUGH`` partitions or more, as any large input has, is returned
    unchanged whatever the cluster's size: shuffling all its text would cost more than idle cores.
    """
    target = partitions or min(df.sparkSession.sparkContext.defaultParallelism, SPLIT_ENOUGH)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read one Parquet table of a tables folder, spread over the session's parallelism unless
    ``spread_rows`` is off (for small side tables, where a shuffle costs more than it saves)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if spread_rows else df


def read_lines(spark: SparkSession, tables_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read a line table, keeping only the line columns."""
    return read_table(spark, tables_dir, name, spread_rows).select(*LINE_COLUMNS)


def with_line_text(lines: DataFrame, out: str = "value") -> DataFrame:
    """Replace (or add) ``out`` with the line text minus one trailing carriage return."""
    return lines.withColumn(out, strip_trailing_cr(F.col("value")))


def file_line_numbers(lines: DataFrame) -> DataFrame:
    """One row per file: its first and last line numbers (a hash aggregate, combined map-side)."""
    return lines.groupBy("file_name").agg(F.min("line_no").alias("first_no"), F.max("line_no").alias("last_no"))


# Up to this many distinct first line numbers are pushed into the scan as a literal filter.
MAX_PUSHED_START_NUMBERS = 1000


def file_bounds(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row per file: its first line's text, first and last line numbers.

    The first line is fetched by joining the (small, size-checked) per-file numbers back to
    the lines, which avoids a sort-based aggregate over every line of a file. Files nearly
    always start at the same line number, so the few distinct first numbers are also given
    to the scan as a literal filter: Parquet then skips the row groups that hold no first
    line instead of reading every line's text a second time.
    """
    numbers = broadcast_if_small(file_line_numbers(lines))
    candidates = lines
    if isinstance(lines.schema["line_no"].dataType, T.IntegralType):
        starts = [r.first_no for r in numbers.select("first_no").distinct().limit(MAX_PUSHED_START_NUMBERS + 1).collect()]
        if len(starts) <= MAX_PUSHED_START_NUMBERS:
            candidates = lines.filter(F.col("line_no").isin(starts))
    firsts = candidates.join(numbers, "file_name").filter(F.col("line_no") == F.col("first_no"))
    return firsts.select("file_name", F.col(text).alias("first_line"), "first_no", "last_no")


def with_file_bounds(lines: DataFrame, text: str = "value", first_line: bool = True) -> DataFrame:
    """Attach each file's bounds to its lines through a size-checked broadcast join; with
    ``first_line=False`` only the line numbers are attached."""
    bounds = file_bounds(lines, text) if first_line else file_line_numbers(lines)
    return lines.join(broadcast_if_small(bounds), "file_name", "left")


def first_content_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """(file_name, line_no) of each file's first line that is not blank after trimming.

    Usually that is the file's first line, found through :func:`file_bounds` without reading
    every line's text. Only files whose first line is blank are searched further, with the
    scan restricted to those files.
    """
    checkpoint_dir(lines.sparkSession)
    bounds = file_bounds(lines, text).checkpoint()
    blank = F.length(trim_control(F.col("first_line"))) == 0
    found = bounds.filter(~blank).select("file_name", F.col("first_no").alias("line_no"))
    pending = [r.file_name for r in bounds.filter(blank).select("file_name").limit(MAX_PUSHED_START_NUMBERS + 1).collect()]
    if not pending:
        return found
    if len(pending) <= MAX_PUSHED_START_NUMBERS:
        rest = lines.filter(F.col("file_name").isin(pending))
    else:
        rest = lines.join(bounds.filter(blank).select("file_name"), "file_name", "left_semi")
    content = rest.filter(F.length(trim_control(F.col(text))) > 0)
    return found.unionByName(content.groupBy("file_name").agg(F.min("line_no").alias("line_no")))


def parse_csv_lines(lines: DataFrame, schema: T.StructType, header: bool = False,
                    drop_malformed: bool = False, options: dict | None = None,
                    keep: tuple[str, ...] = ("line_id",), mark_malformed: str | None = None) -> DataFrame:
    """Parse each line as one CSV record with Spark's CSV parser, the way ``spark.read.csv``
    reads a file line by line.

    Lines end at LF, CR LF or CR, so one trailing CR is not data. Lines blank after trimming
    are skipped; with ``header`` each file's first non-blank line is skipped. With
    ``drop_malformed`` a record whose field count differs from the schema or whose field
    fails its type is dropped; otherwise missing fields are null and extra fields ignored.
    With ``mark_malformed`` such records stay and that column tells which they are.
    Columns in ``keep`` are carried over from the line table.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    names = [f.name for f in schema.fields]
    base = lines.withColumn("__text", strip_trailing_cr(F.col("value")))
    text = base.filter(F.length(trim_control(F.col("__text"))) > 0)
    if header:
        heads = broadcast_if_small(first_content_lines(base, "__text"))
        text = text.join(heads, ["file_name", "line_no"], "left_anti")
    opts = {"mode": "PERMISSIVE", "dateFormat": "yyyy-MM-dd", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    opts.update(options or {})
    parse_ddl = ddl + (f", `{CORRUPT_COLUMN}` string" if drop_malformed or mark_malformed else "")
    parsed = evaluate_once(text.select(*keep, "__text"), {"__rec": F.from_csv(F.col("__text"), parse_ddl, opts)})
    if drop_malformed:
        parsed = parsed.filter(F.col(f"__rec.{CORRUPT_COLUMN}").isNull())
    marks = [F.col(f"__rec.{CORRUPT_COLUMN}").isNotNull().alias(mark_malformed)] if mark_malformed else []
    return parsed.select(*keep, *marks, *[F.col(f"__rec.`{n}`").alias(n) for n in names])
