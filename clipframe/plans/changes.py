"""Snapshot, derived-table and migration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.operators import activity as act
from clipframe.operators import catalog as cat
from clipframe.operators import changes as chg
from clipframe.operators import engagement as eng
from clipframe.operators import quality as q
from clipframe.operators import query_tables as qt
from clipframe.operators import recommend as rec
from clipframe.operators import tags as tg
from clipframe.session import ensure_checkpoint_dir, table_path
from clipframe.sources.sinks import save_and_reload, write_table
from clipframe.sources.tables import Tables


def apply_video_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The videos table after the whole change log; written as a new
    snapshot keyed by videoid (the log itself is only read)."""
    t = Tables(spark, base_dir)
    out = chg.apply_video_changes(t.videos, t.video_changes)
    return save_and_reload(spark, out, "videos_snapshot", keys=["videoid"])


def sync_query_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to insert, update and delete in the by-tag and by-user tables after
    the change log; writes both tables as they are with the changes applied."""
    t = Tables(spark, base_dir)
    touched = t.videos.join(t.video_changes.select("videoid"), "videoid", "left_semi")
    changes = save_and_reload(spark, qt.query_table_changes(touched, chg.apply_video_changes(touched, t.video_changes)),
                              "query_table_changes", keys=["table_name", "partition_key"])
    synced = qt.apply_query_table_changes(qt.query_tables(t.videos), changes)
    write_table(synced, table_path(spark, "query_tables"), partition_by=["table_name"], order=["table_name", "partition_key"])
    return changes


# The derived tables, their source operators and keys.
def _derived(videos, users, ratings, comments, events) -> dict[str, tuple[DataFrame, list[str]]]:
    return {
        "latest_videos": (cat.latest_videos(videos), ["day"]),
        "tags": (tg.tag_dimension(videos), ["tag"]),
        "tag_counts": (tg.tag_counts(videos), ["tag"]),
        "video_ratings": (eng.rating_totals(ratings), ["videoid"]),
        "user_preferences": (rec.user_preferences(ratings, videos, users), ["userid"]),
        "comments_by_user": (act.comments_by_user(comments), ["userid"]),
        "video_playback_stats": (eng.playback_stats(events), ["videoid"]),
    }


def build_dataset_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derive the service's query tables from the rows that pass the
    reference checks, write them and the orphan report, and return rows per
    table.  Writes replace earlier output, so reruns give the same tables."""
    t = Tables(spark, base_dir)
    users, videos = t.users, t.videos
    ensure_checkpoint_dir(spark)
    # Each checked input feeds several derived tables: pin it once.
    v_ok = q.without_orphans(videos, [("userid", users, "userid")]).checkpoint()
    refs = [("userid", users, "userid"), ("videoid", videos, "videoid")]
    r_ok = q.without_orphans(t.ratings, refs).checkpoint()
    c_ok = q.without_orphans(t.comments, refs).checkpoint()
    e_ok = q.without_orphans(t.playback_events, refs).checkpoint()
    report = q.orphan_report({n: getattr(t, n) for n in ("users", "videos", "ratings", "comments", "playback_events",
                                                           "payment_info", "user_activity", "moderation_flags")})
    write_table(report, table_path(spark, "orphan_report"))
    counts = []
    for name, (df, keys) in _derived(v_ok, users, r_ok, c_ok, e_ok).items():
        path = table_path(spark, f"dataset_{name}")
        write_table(df, path, keys=keys)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
