"""Session helpers: a configured SparkSession and the shared folders jobs write into."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.feedlab.outputDir"


def build_session(master: str | None = None, app_name: str = "feedlab",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions are coalesced and skewed join partitions are split at
    run time; the UI stays off because batch jobs need no web server. Settings only apply to
    a session this call creates.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # streaming keyword counts keep one state entry per distinct word; RocksDB keeps
        # that state off the JVM heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh folder of its own; on a cluster the
    setting must name storage every executor can reach, so a missing value is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="feedlab-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.feedlab.outputDir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/feedlab-output"


def job_dir(spark: SparkSession, job: str, tables_dir: str | None = None, fresh: bool = False) -> str:
    """Folder for one job's outputs over one tables folder, so that runs on other tables never
    replace them. ``fresh`` gives a new folder for runs that must start empty."""
    base = f"{output_root(spark)}/{job}"
    if tables_dir:
        base += f"/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table (a Parquet file or folder) inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
