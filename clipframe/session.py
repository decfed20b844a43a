"""Session settings and the shared work folder.

Every job that writes a table or keeps streaming progress writes below one
shared folder: the session's ``spark.checkpoint.dir``.  On a cluster that
setting names storage every executor can reach (HDFS, S3, ...); the library
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

# Settings a job over the catalogue and its event tables relies on.  Adaptive
# execution re-plans joins from runtime sizes (broadcast only what proved
# small), coalesces small shuffle partitions and splits skewed join
# partitions, which matters because a few hot videos and accounts carry a
# large share of events.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume (UTC time, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: the jobs write their tables and "
            "streaming progress below it, so it must name shared storage"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = posixpath.join(shared_dir(spark), "clipframe", "checkpoints")
    sc.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'tables', 'tags')``."""
    return posixpath.join(shared_dir(spark), "clipframe", *parts)


def table_path(spark: SparkSession, name: str) -> str:
    """Where a job writes its output table ``name``."""
    return work_path(spark, "tables", name)
