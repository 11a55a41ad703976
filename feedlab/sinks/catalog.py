"""External catalog tables over delimited files, appended by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_external_table(spark: SparkSession, db: str, table: str, columns: Sequence[tuple[str, str]],
                          location: str, sep: str = ",", db_location: str | None = None) -> str:
    """Create the database and a delimited external table if absent; return its full name.

    A null is written as `<null>`, which keeps it apart from an empty text, and only a line feed ends a
    row, so a carriage return may stand within a value."""
    db_clause = f" LOCATION '{db_location}'" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{db_clause}")
    cols = ", ".join(f"`{n}` {t}" for n, t in columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{db}`.`{table}` ({cols}) USING csv "
        f"OPTIONS (sep '{sep}', nullValue '<null>', lineSep '\\n', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') LOCATION '{location}'"
    )
    return f"`{db}`.`{table}`"


def _storage_type(declared: str) -> str:
    """Type to cast to before an insert: char and varchar values travel as strings and the
    table checks their length."""
    return "string" if declared.lower().startswith(("varchar", "char")) else declared


def append_by_position(df: DataFrame, full_name: str, columns: Sequence[tuple[str, str]]) -> None:
    """Cast each column to the table's type by position and append; nothing is overwritten. A
    value that the type can't hold is stored as null and its row is kept."""
    typed = df.select(*[F.col(c).try_cast(_storage_type(t)) for c, (_, t) in zip(df.columns, columns)])
    typed.write.insertInto(full_name, overwrite=False)


def append_external_table(df: DataFrame, db: str, table: str, columns: Sequence[tuple[str, str]],
                          location: str, sep: str = ",", db_location: str | None = None) -> str:
    """Create database and table if absent, then append ``df`` by position."""
    spark = df.sparkSession
    name = ensure_external_table(spark, db, table, columns, location, sep, db_location)
    append_by_position(df, name, columns)
    return name
