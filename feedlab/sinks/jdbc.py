"""JDBC table sinks (a MySQL-style database, for example)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict | None = None,
               num_partitions: int | None = None) -> None:
    """Write to a database table; ``mode`` is 'overwrite' (replace) or 'append'.
    ``num_partitions`` caps concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode=mode, properties=properties or {})


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table."""
    write_jdbc(df, url, table, "overwrite", properties)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append to a database table."""
    write_jdbc(df, url, table, "append", properties)
