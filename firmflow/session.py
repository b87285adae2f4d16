"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "firmflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so that shuffle partitions coalesce for small inputs and skewed
    join partitions split at run time; the UI is off; timestamps are UTC so
    that filing times compare the same on every executor.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the
    session's warehouse folder (also shared storage on a cluster) is used.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, never used folder ``<root>/firmflow/<name>/<stamp>`` for one run.

    Every run writes to its own folder, so nothing that already exists is
    overwritten or removed.
    """
    base = (root or work_root(spark)).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]
    return f"{base}/firmflow/{name}/{stamp}"


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` (one parquet folder or file) in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
