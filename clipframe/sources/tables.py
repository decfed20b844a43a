"""Reading the service's raw tables.

Each table is one Parquet dataset named after the table below a base folder.
Reading is lazy; column pruning and filters reach the Parquet scan because the
operators only select what they use.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The raw tables of the video service and their key columns.
TABLE_KEYS = {
    "users": ["userid"],
    "videos": ["videoid"],
    "ratings": ["videoid", "userid"],
    "comments": ["commentid"],
    "playback_events": ["event_id"],
    "moderation_flags": ["contentid", "flagid"],
    "payment_info": ["userid", "payment_id"],
    "user_activity": ["activity_id"],
    "video_changes": ["change_id"],
    "staged_videos": ["video_id", "source"],
    "video_csv_lines": ["file_name", "line_no"],
}


def table_location(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_location(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).videos`` reads ``videos``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.
    Any other error is raised: a table that cannot be read is not an empty one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
