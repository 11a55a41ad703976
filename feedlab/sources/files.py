"""File readers: text lines with their position, CSV (typed, headerless, inferred), JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlab.sources.lines import parse_csv_lines, spread


def read_text_lines(spark: SparkSession, paths: str | Sequence[str], min_partitions: int | None = None) -> DataFrame:
    """Read text files as a line table: ``line_id``, ``file_name``, ``line_no`` and ``value``.

    ``line_no`` orders the lines of a file: the start offset of the file block holding a line,
    then the line's place in its partition. That order holds when a large file is split
    across many tasks. With ``min_partitions`` the files are read in at least that many tasks.
    Only a line feed ends a line; a carriage return before it stays in the value.
    """
    raw = spark.read.text(list(paths) if not isinstance(paths, str) else paths, lineSep="\n")
    lines = raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("line_no"),
        F.col("value"),
    )
    return spread(lines, min_partitions) if min_partitions else lines


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read headed CSV files with a declared schema, dropping malformed records.

    Files are read as text lines and each line parsed by Spark's CSV parser with the full
    schema, so a record is malformed exactly when its field count or a field's type is wrong,
    whichever columns a later query selects (column pruning cannot change which rows count).
    """
    lines = read_text_lines(spark, paths)
    rows = parse_csv_lines(lines, schema, header=True, drop_malformed=True,
                           options={"dateFormat": date_format}, keep=())
    return rows


def read_csv_headerless(spark: SparkSession, path: str | Sequence[str], width: int) -> DataFrame:
    """Read CSV as ``width`` string columns ``_c0..``; short rows are padded with nulls.
    An explicit schema keeps the width fixed whatever the first row holds."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    return spark.read.schema(schema).csv(path if isinstance(path, str) else list(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV with inferred column types (an extra pass over the data)."""
    return spark.read.csv(path, header=True, inferSchema=True)
