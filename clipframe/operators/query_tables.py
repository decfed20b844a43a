"""Query tables that repeat the catalogue under other keys, and keeping them
in step with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.functions.text import tag_set

KEYS = ["table_name", "partition_key", "videoid"]
VALUES = ["userid", "added_date", "name"]


def query_tables(videos: DataFrame) -> DataFrame:
    """The rows of ``videos_by_tag`` and ``user_videos`` for a catalogue."""
    once = videos.dropDuplicates(["videoid"])
    by_tag = once.select(F.lit("videos_by_tag").alias("table_name"), F.explode(tag_set("tags")).alias("partition_key"),
                         "videoid", *VALUES)
    by_user = once.filter(F.col("userid").isNotNull()).select(
        F.lit("user_videos").alias("table_name"), F.col("userid").alias("partition_key"), "videoid", *VALUES)
    return by_tag.unionByName(by_user)


def query_table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows to insert, update and delete so that the query tables of
    catalogue ``old`` become those of ``new``."""
    side = lambda videos, name: query_tables(videos).select(*KEYS, F.struct(*VALUES).alias(name))
    both = side(old, "before").join(side(new, "after"), KEYS, "full_outer")
    action = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    return both.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        *KEYS, action.alias("action"), *(F.col(f"after.{c}").alias(c) for c in VALUES))


def apply_query_table_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` query-table rows after ``changes``; applying them again
    changes nothing."""
    kept = stored.join(changes.select(*KEYS), KEYS, "left_anti")
    return kept.unionByName(changes.filter(F.col("action") != "delete").drop("action"))
