"""Keyed changes as batch transforms: snapshot plus changes to a new snapshot.

Plain Parquet has no MERGE, so each operator computes the next snapshot from
the previous one and a change table, and writes it as a new version; the
change input is never modified, so a rerun reproduces the same snapshot.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.sources.tables import read_if_written
from clipframe.functions.text import norm_tag
from clipframe.operators.engagement import counted_events, valid_ratings
from clipframe.session import work_path

# --------------------------------------------------------------------------
# Incremental playback counters

_COUNTER_COLS = ["views", "total_play_time", "complete_views"]


def _counters(ev: DataFrame) -> DataFrame:
    return ev.groupBy("videoid").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("seconds").cast("bigint").alias("total_play_time"),
        F.count_if(F.col("completed")).alias("complete_views"),
    )


class CounterStore:
    """Per-video playback counters kept in versioned snapshots.

    Layout below ``root``: ``v<N>/`` counter snapshots, ``seen/`` the counted
    event ids partitioned by the batch that counted them, and ``log/`` one
    row per applied batch naming the snapshot version it produced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _p(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def _log(self) -> list:
        log = read_if_written(self.spark, self._p("log"))
        return [] if log is None else log.orderBy("version").collect()

    def snapshot(self) -> DataFrame | None:
        log = self._log()
        if not log:
            return None
        return self.spark.read.parquet(self._p(f"v{log[-1]['version']}"))

    def reset(self, events: DataFrame, batch_id: str = "initial") -> DataFrame:
        """Start over from counters over ``events`` (version 0)."""
        ev = counted_events(events)
        _counters(ev).write.mode("overwrite").parquet(self._p("v0"))
        (ev.select("event_id", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").partitionBy("batch_id").parquet(self._p("seen")))
        self._write_log([(batch_id, 0)], "overwrite")
        return self.spark.read.parquet(self._p("v0"))

    def _write_log(self, rows, mode: str) -> None:
        schema = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("version", T.IntegerType())])
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(self._p("log"))

    def apply(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Add a batch of events; a batch already applied changes nothing.

        Events whose id an earlier batch counted are skipped (anti-join on
        event_id), so replays and reruns never double count.
        """
        log = self._log()
        done = {r["batch_id"]: r["version"] for r in log}
        if batch_id in done:
            return self.spark.read.parquet(self._p(f"v{done[batch_id]}"))
        version = log[-1]["version"] + 1
        prev = self.spark.read.parquet(self._p(f"v{version - 1}"))
        seen = self.spark.read.parquet(self._p("seen")).filter(F.col("batch_id") != batch_id).select("event_id")
        new_ev = counted_events(batch).join(seen, "event_id", "left_anti")
        merged = prev.unionByName(_counters(new_ev)).groupBy("videoid").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in _COUNTER_COLS])
        merged.write.mode("overwrite").parquet(self._p(f"v{version}"))
        (new_ev.select("event_id").write.mode("overwrite")
         .parquet(self._p("seen", f"batch_id={batch_id}")))
        self._write_log([(batch_id, version)], "append")
        return self.spark.read.parquet(self._p(f"v{version}"))


def apply_counter_batch(spark: SparkSession, stored_events: DataFrame, batch: DataFrame, batch_id: str,
                        root: str | None = None) -> DataFrame:
    """Apply ``batch`` to the counters stored below ``root`` and record it as
    ``batch_id``.  A store that is still empty starts from ``stored_events``; a
    filled one is only added to, and a batch that it has seen changes nothing."""
    store = CounterStore(spark, root or work_path(spark, "playback_counters"))
    if store.snapshot() is None:
        store.reset(stored_events)
    return store.apply(batch, batch_id).select("videoid", *_COUNTER_COLS)


# --------------------------------------------------------------------------
# Catalogue change log

_VIDEO_COLS = ["name", "description", "category", "content_rating", "language"]


def apply_video_changes(videos: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log to the videos table, giving the new snapshot.

    Per video, changes apply in (changed_at, change_id) order.  The last
    delete resets the row; each column then takes the value of the latest
    later change that wrote it (NULL clears), and each tag's presence is
    decided by the latest later change that added or removed it (a removal
    wins within one change).  All of that is grouped ``max`` over
    (order, value) structs per video, per (video, column) and per
    (video, tag), so no video's history is sorted in one task.  userid and
    added_date are not in the log: they come from the base row, and are NULL
    for a video that the log creates, after a delete too.
    """
    from clipframe.functions.text import tag_set

    ch = changes.dropDuplicates(["change_id"]).withColumn("ord", F.struct("changed_at", "change_id"))
    last_delete = ch.filter(F.col("op") == "delete").groupBy("videoid").agg(F.max("ord").alias("del_ord"))
    ups = ch.filter(F.col("op") == "upsert").join(last_delete, "videoid", "left").filter(
        F.col("del_ord").isNull() | (F.col("ord") > F.col("del_ord")))

    latest_cols = ups.groupBy("videoid").agg(
        F.count(F.lit(1)).alias("n_upserts"),
        *[F.max(F.when(F.array_contains("written", c), F.struct(F.col("ord"), F.col(c).alias("v")))).alias(f"w_{c}")
          for c in _VIDEO_COLS],
    )
    adds = ups.select("videoid", "ord", F.explode("tags_added").alias("tag"), F.lit(0).alias("rm"))
    rems = ups.select("videoid", "ord", F.explode("tags_removed").alias("tag"), F.lit(1).alias("rm"))
    tag_last = (adds.unionByName(rems).withColumn("tag", norm_tag("tag")).filter(F.col("tag") != "")
                .groupBy("videoid", "tag").agg(F.max(F.struct("ord", "rm")).alias("last")))

    base = videos.select("videoid", "userid", "added_date", *[F.col(c).alias(f"b_{c}") for c in _VIDEO_COLS],
                         tag_set("tags").alias("b_tags"), F.lit(True).alias("in_base"))
    touched = ch.select("videoid").distinct()
    st = touched.join(last_delete, "videoid", "left").join(latest_cols, "videoid", "left").join(base, "videoid", "left")
    base_alive = F.coalesce(F.col("in_base"), F.lit(False)) & F.col("del_ord").isNull()
    st = st.filter(base_alive | (F.coalesce(F.col("n_upserts"), F.lit(0)) > 0)).select(
        "videoid", *[F.when(base_alive, F.col(c)).alias(c) for c in ("userid", "added_date")],
        *[F.when(F.col(f"w_{c}").isNotNull(), F.col(f"w_{c}.v")).when(base_alive, F.col(f"b_{c}")).alias(c)
          for c in _VIDEO_COLS],
        F.when(base_alive, F.col("b_tags")).alias("b_tags"),
    )
    kept_base = st.select("videoid", F.explode("b_tags").alias("tag")).join(tag_last, ["videoid", "tag"], "left_anti")
    added = tag_last.filter(F.col("last.rm") == 0).select("videoid", "tag")
    tags = (kept_base.unionByName(added).join(st.select("videoid"), "videoid", "left_semi")
            .groupBy("videoid").agg(F.array_sort(F.collect_set("tag")).alias("tags")))
    changed = st.drop("b_tags").join(tags, "videoid", "left").withColumn(
        "tags", F.coalesce("tags", F.array().cast("array<string>")))

    untouched = videos.join(touched, "videoid", "left_anti").select(
        "videoid", "userid", "added_date", *_VIDEO_COLS, tag_set("tags").alias("tags"))
    return untouched.unionByName(changed.select(untouched.columns))


# --------------------------------------------------------------------------
# Conditional writes, deletes, expiry


def first_vote_only(ratings: DataFrame) -> DataFrame:
    """``IF NOT EXISTS`` semantics for votes: per (videoid, userid) only the
    earliest valid vote (ties: higher rating; one of identical copies) is
    applied; every other valid row is refused with ``applied`` false.

    The winner is found with a grouped ``min`` and joined back; among
    identical copies the first by a per-row id is applied.
    """
    valid = valid_ratings(ratings).select("videoid", "userid", "rating", "rating_date").withColumn(
        "_row", F.monotonically_increasing_id())
    win = valid.groupBy("videoid", "userid").agg(
        F.min(F.struct("rating_date", (-F.col("rating")).alias("neg"), "_row")).alias("w"))
    joined = valid.join(win, ["videoid", "userid"])
    return joined.select("videoid", "userid", "rating", "rating_date",
                         (F.col("_row") == F.col("w._row")).alias("applied"))


def delete_ratings(ratings: DataFrame, videos: Sequence[str] = (), pairs: Sequence[tuple[str, str]] = (),
                   ranges: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Ratings matched by no delete: whole videos, (videoid, userid) keys,
    or [lo, hi) rating_date ranges within a video.  Copies are kept."""
    spark = ratings.sparkSession
    out = ratings
    if videos:
        out = out.filter(~F.coalesce(F.col("videoid").isin(list(videos)), F.lit(False)))
    if pairs:
        keys = spark.createDataFrame(list(pairs), "videoid string, userid string")
        out = out.join(keys, ["videoid", "userid"], "left_anti")
    if ranges:
        rng = spark.createDataFrame(list(ranges), "videoid string, lo string, hi string").select(
            F.col("videoid").alias("r_vid"), F.col("lo").cast("timestamp").alias("lo"),
            F.col("hi").cast("timestamp").alias("hi"))
        cond = (out["videoid"] == rng["r_vid"]) & (out["rating_date"] >= rng["lo"]) & (out["rating_date"] < rng["hi"])
        out = out.join(rng, cond, "left_anti")
    return out


DEFAULT_TTL_POLICY = {"login": 7 * 86400, "login_failed": 7 * 86400, "search": 365 * 86400}
DEFAULT_TTL_SECONDS = 180 * 86400


def expire(df: DataFrame, ts_col: str, type_col: str, policy: dict[str, int], as_of,
           default_ttl: int = DEFAULT_TTL_SECONDS, soon_seconds: int = 7 * 86400) -> DataFrame:
    """Apply time-to-live policies: ``expires_at = ts + ttl`` (NULL when the
    ttl is 0, meaning never); rows expired at ``as_of`` are dropped;
    ``seconds_left`` and ``expiring_soon`` are added."""
    spark = df.sparkSession
    pol = spark.createDataFrame(list(policy.items()), "ptype string, ttl bigint")
    j = df.join(F.broadcast(pol), df[type_col] == pol["ptype"], "left").drop("ptype")
    ttl = F.coalesce(F.col("ttl"), F.lit(default_ttl))
    expires = F.when(ttl > 0, F.timestamp_add("SECOND", ttl, F.col(ts_col)))
    asof = F.lit(as_of).cast("timestamp")
    out = j.withColumn("expires_at", expires).drop("ttl").filter(
        F.col("expires_at").isNull() | (F.col("expires_at") > asof))
    micros_left = F.unix_micros(F.col("expires_at").cast("timestamp")) - F.unix_micros(asof)
    left = F.floor(micros_left.cast("decimal(20,0)") / F.lit(1_000_000)).cast("bigint")
    return out.withColumn("seconds_left", left).withColumn(
        "expiring_soon", F.coalesce(F.col("seconds_left") <= soon_seconds, F.lit(False)))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (a grouped max)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in list(order) + rest]).select(df.columns)
