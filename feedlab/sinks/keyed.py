"""Keyed document indexes: the same id replaced, other ids kept.

Two backends behave the same way. With an Elasticsearch connector on the classpath, rows go
to an index with the id column as document id. Without one, the index is a folder of
Parquet versions: each upsert appends a new ``version=`` folder holding only the written
rows, and reading takes the newest version of every id. Rewriting the same rows therefore
changes nothing, and nothing is ever deleted.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ES_FORMAT = "org.elasticsearch.spark.sql"


def upsert_es(df: DataFrame, resource: str, id_col: str, options: dict | None = None) -> None:
    """Upsert into an Elasticsearch index (created if absent) keyed by ``id_col``."""
    opts = {"es.mapping.id": id_col, "es.write.operation": "upsert", "es.index.auto.create": "true"}
    opts.update(options or {})
    df.write.format(ES_FORMAT).options(**opts).mode("append").save(resource)


# Every so many versions, one holds all documents, so that reads need no version before it.
WHOLE_EVERY = 20


def newest_version(spark: SparkSession, path: str) -> int:
    """The newest version of a file-backed index; -1 if there is none. Only file names are read."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return -1
    return max((int(v) for f in files for v in re.findall(r"/version=(\d+)/", f)), default=0)


def _since_whole(spark: SparkSession, path: str, newest: int) -> DataFrame:
    """The versions from the last whole one up to `newest`."""
    return spark.read.parquet(path).where(F.col("version").between(newest - newest % WHOLE_EVERY, newest))


def upsert_files(df: DataFrame, path: str, id_col: str, version: int | None = None) -> int:
    """Upsert ``df`` into a file-backed keyed index at ``path``; returns the version written.

    Each id must occur once in ``df``. Without a given version the next after the newest is used,
    whatever the clock says. An empty ``df`` creates the index. Every twentieth version holds all
    documents; versions before it may be removed by the index's owner.
    """
    spark = df.sparkSession
    v = version if version is not None else newest_version(spark, path) + 1
    if v and v % WHOLE_EVERY == 0:
        rest = _newest(_since_whole(spark, path, v - 1), id_col).join(df.select(id_col), id_col, "left_anti")
        df = rest.select(*df.columns).unionByName(df)
    df.write.mode("append").parquet(f"{path.rstrip('/')}/version={v}")
    return v


def _newest(versions: DataFrame, id_col: str) -> DataFrame:
    """An id occurs at most once per version, so each field can be taken from the newest version on its
    own; with numeric fields that is a hash aggregate, combined map-side."""
    cols = [c for c in versions.columns if c != "version"]
    latest = versions.groupBy(id_col).agg(
        *[F.max_by(F.col(c), F.col("version")).alias(c) for c in cols if c != id_col])
    return latest.select(*cols)


def read_files_index(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """Current documents of a file-backed index: the newest version of every id."""
    return _newest(_since_whole(spark, path, newest_version(spark, path)), id_col)


def compact_files_index(spark: SparkSession, path: str, id_col: str, new_path: str) -> None:
    """Write the current documents of a file-backed index as a single version at ``new_path``.

    The old index is left in place for its owner to retire.
    """
    upsert_files(read_files_index(spark, path, id_col), new_path, id_col, version=0)
