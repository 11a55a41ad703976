"""Reading input tables and cutting lineage with tables written to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlab.session import job_dir, table_path


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one input table."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once as Parquet below the shared checkpoint folder and read back, so that a
    lost executor never repeats the work before this point."""
    path = job_dir(df.sparkSession, job, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
