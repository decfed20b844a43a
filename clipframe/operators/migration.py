"""Schema migrations between table layouts, and their reconciliation.

* Day keys stored as ``yyyymmdd`` text become dates.
* ``comments_by_video`` becomes ``comments``, gaining sentiment_score
  (NULL until scored).
* Tag counts are backfilled by counting the videos-by-tag index.

After migrating, each table is reconciled with a reference copy (missing,
extra, changed and equal keys) with ``quality.reconcile``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.operators.quality import reconcile


def day_text_to_date(df: DataFrame, col: str = "day") -> DataFrame:
    """``yyyymmdd`` text to a date; text that is no such date becomes NULL."""
    parsed = F.when(F.col(col).rlike(r"^\d{8}$"), F.try_to_timestamp(F.col(col), F.lit("yyyyMMdd")))
    return df.withColumn(col, F.to_date(parsed))


def comments_from_by_video(comments_by_video: DataFrame) -> DataFrame:
    """The renamed comments table with its new column."""
    return comments_by_video.select("videoid", "commentid", "userid", "comment",
                                    F.lit(None).cast("float").alias("sentiment_score"))


def backfill_tag_counts(videos_by_tag: DataFrame) -> DataFrame:
    """Videos per tag counted from the tag index (one row per tag, video)."""
    return videos_by_tag.select("tag", "videoid").distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("count"))


def migration_report(name: str, old: DataFrame, migrated: DataFrame, reference: DataFrame, key: str,
                     columns: Sequence[str]) -> DataFrame:
    """One row: old and new row counts and the reconcile status counts of
    ``migrated`` against ``reference``."""
    statuses = reconcile(reference, migrated, key, columns).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("missing", "extra", "changed", "equal")])
    return statuses.select(F.lit(name).alias("table_name"), F.lit(old.count()).alias("rows_old"),
                           F.lit(migrated.count()).alias("rows_new"), "missing", "extra", "changed", "equal")
