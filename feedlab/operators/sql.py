"""SQL over registered views, for steps that read best as SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], statements: str | Sequence[str]) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run SQL over them.

    With several statements, each result is registered as view ``step1``, ``step2``, ... so
    later statements can build on earlier ones; the last result is returned. Catalyst plans
    the chain as one query, exactly as if it had been written with the DataFrame API.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    steps = [statements] if isinstance(statements, str) else list(statements)
    result = None
    for i, sql in enumerate(steps, start=1):
        result = spark.sql(sql)
        result.createOrReplaceTempView(f"step{i}")
    return result
