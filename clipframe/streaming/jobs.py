"""Structured Streaming jobs that keep service tables current.

Each job reads a table as a stream of files in arrival order, keeps its state
in a checkpoint below the shared folder, and writes through ``foreachBatch``
into a keyed table.  The sink is idempotent per batch id: a batch that was
already committed is skipped, and a batch rerun after a failure rewrites its
own output, so a restart from the checkpoint neither loses nor double counts
events.  Run with ``trigger(availableNow=True)`` each job equals its batch
twin over the same rows.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.sources.tables import read_if_written
from clipframe.functions.text import utrim
from clipframe.functions.time import timeuuid_time
from clipframe.operators.catalog import catalog_rows, staged_check
from clipframe.operators.changes import apply_video_changes
from clipframe.operators.tags import tag_counts
from clipframe.session import ensure_checkpoint_dir, work_path


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder (or one table file) in
    arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


class KeyedTableSink:
    """A Parquet table kept as versioned snapshots, upserted by key from
    micro-batches.  ``log/`` lists committed batch ids; each committed batch
    writes snapshot ``v<batch_id>``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _p(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def committed(self) -> list[int]:
        log = read_if_written(self.spark, self._p("log"))
        return [] if log is None else sorted(r["batch_id"] for r in log.collect())

    def current(self) -> DataFrame | None:
        done = self.committed()
        return self.spark.read.parquet(self._p(f"v{done[-1]}")) if done else None

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the rows whose keys ``batch`` has.  It is read twice, so pass
        a checkpointed one where it is costly or keeps streaming state."""
        done = self.committed()
        if batch_id in done:
            return
        prev = self.current()
        rows = batch
        if prev is not None:
            new = batch.select(*(F.col(k).alias(f"_{k}") for k in self.keys))
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
            rows = prev.join(new, same, "left_anti").unionByName(batch.select(*prev.columns))
        rows.repartition(*self.keys).write.mode("overwrite").parquet(self._p(f"v{batch_id}"))
        (self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(self._p("log")))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _job_root(spark: SparkSession, name: str, source_path: str) -> str:
    tag = hashlib.sha1(source_path.encode()).hexdigest()[:12]
    return work_path(spark, "streams", f"{name}-{tag}")


def playback_counters_stream(events: DataFrame) -> DataFrame:
    """Running per-video counters; every event id counts once, whenever its
    copies arrive (the dedup state keeps every id, so none is late)."""
    ev = events.filter(F.col("videoid").isNotNull()).dropDuplicates(["event_id"])
    return ev.groupBy("videoid").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(F.greatest(F.coalesce("seconds_watched", F.lit(0)), F.lit(0))).cast("bigint").alias("total_play_time"),
        F.count_if(F.coalesce("completed", F.lit(False))).alias("complete_views"),
    )


def engagement_windows_stream(events: DataFrame, delay: str = "2 hours", width: str = "1 hour") -> DataFrame:
    """Hourly per-video views and watch time in event-time windows; events
    behind the watermark (max event time seen minus ``delay``) may be
    dropped, and window state is freed once the watermark passes."""
    ev = (events.withColumn("event_time", F.col("event_time").cast("timestamp"))
          .withWatermark("event_time", delay).filter(F.col("videoid").isNotNull())
          .dropDuplicatesWithinWatermark(["event_id"]))
    return ev.groupBy(F.window("event_time", width), "videoid").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(F.greatest(F.coalesce("seconds_watched", F.lit(0)), F.lit(0))).cast("bigint").alias("total_play_time"),
    ).select("videoid", F.col("window.start").alias("window_start"), "views", "total_play_time")


def latest_ratings_stream(ratings: DataFrame) -> DataFrame:
    """Current rating per (videoid, userid): latest rating_date, ties by the
    higher rating, whatever the arrival order."""
    valid = ratings.filter(F.col("rating").between(1, 5))
    cur = valid.groupBy("videoid", "userid").agg(F.max(F.struct("rating_date", "rating")).alias("c"))
    return cur.select("videoid", "userid", F.col("c.rating").alias("rating"), F.col("c.rating_date").alias("rating_date"))


def failed_logins_stream(activity: DataFrame) -> DataFrame:
    a = activity.filter((F.col("activity_type") == "login_failed") & F.col("email").isNotNull())
    a = a.dropDuplicates(["activity_id"])
    return a.groupBy(F.lower(utrim("email")).alias("email")).agg(
        F.count(F.lit(1)).alias("failed_attempts"), F.max("activity_timestamp").alias("last_failed_at"))


def staged_choice_stream(staged: DataFrame) -> DataFrame:
    """The preferred valid record per external id so far (lowest
    source_rank, then earliest collected_at, then source)."""
    valid = staged.filter(staged_check(staged).isNull())
    rest = [c for c in staged.columns if c not in ("video_id", "source_rank", "collected_at", "source")]
    best = valid.groupBy("video_id").agg(F.min(F.struct("source_rank", "collected_at", "source", *rest)).alias("r"))
    return best.select("video_id", "r.*")


# --------------------------------------------------------------------------
# Jobs: each streams a table to completion and returns its final table.


def _keyed_job(spark: SparkSession, name: str, source_path: str, schema: T.StructType, transform, keys,
               finish=None, max_files: int | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    root = _job_root(spark, name, source_path)
    sink = KeyedTableSink(spark, posixpath.join(root, "table"), keys)
    stream = transform(stream_source(spark, source_path, schema, max_files))

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.upsert((finish(batch) if finish else batch).checkpoint(), batch_id)

    _run(stream.writeStream.outputMode("update").foreachBatch(write), posixpath.join(root, "checkpoint"))
    out = sink.current()
    if out is None:
        out = spark.createDataFrame([], (finish(spark.createDataFrame([], stream.schema)) if finish else stream).schema)
    return out


def run_playback_counters(spark: SparkSession, source_path: str, schema: T.StructType,
                          max_files: int | None = None) -> DataFrame:
    return _keyed_job(spark, "playback_counters", source_path, schema, playback_counters_stream, ["videoid"],
                      max_files=max_files)


def run_latest_ratings(spark: SparkSession, source_path: str, schema: T.StructType,
                       max_files: int | None = None) -> DataFrame:
    return _keyed_job(spark, "latest_ratings", source_path, schema, latest_ratings_stream, ["videoid", "userid"],
                      max_files=max_files)


def run_rating_counters(spark: SparkSession, source_path: str, schema: T.StructType,
                        max_files: int | None = None) -> DataFrame:
    """Rating counter and total per video from each user's current vote.

    A batch first updates the table of current votes, then recounts the videos
    it touched; either step can be repeated, so a batch that failed between
    them is made good when it runs again.
    """
    ensure_checkpoint_dir(spark)
    root = _job_root(spark, "rating_counters", source_path)
    votes = KeyedTableSink(spark, posixpath.join(root, "votes"), ["videoid", "userid"])
    totals = KeyedTableSink(spark, posixpath.join(root, "table"), ["videoid"])
    stream = latest_ratings_stream(stream_source(spark, source_path, schema, max_files).filter("videoid is not null"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        votes.upsert(batch, batch_id)
        touched = votes.current().join(batch.select("videoid").distinct(), "videoid", "left_semi")
        totals.upsert(touched.groupBy("videoid").agg(
            F.count("*").alias("rating_counter"), F.sum("rating").cast("long").alias("rating_total")).checkpoint(), batch_id)

    _run(stream.writeStream.outputMode("update").foreachBatch(write), posixpath.join(root, "checkpoint"))
    out = totals.current()
    return spark.createDataFrame([], "videoid string, rating_counter long, rating_total long") if out is None else out


def run_tag_counters(spark: SparkSession, videos: DataFrame, source_path: str, schema: T.StructType,
                     max_files: int | None = None) -> DataFrame:
    """Videos per tag, starting from ``videos`` and kept current as changes of
    the catalogue arrive.

    The changes are kept in arrival order by batch.  Each batch replays the
    history of the videos it touches without and with its own changes, and adds
    the difference in tag counts, so changes that arrive late still take their
    place in their video's history.
    """
    ensure_checkpoint_dir(spark)
    root = _job_root(spark, "tag_counters", source_path)
    log = posixpath.join(root, "changes")
    counters = KeyedTableSink(spark, posixpath.join(root, "table"), ["tag"])
    counters.upsert(tag_counts(videos), -1)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id in counters.committed():
            return
        batch.write.mode("overwrite").parquet(posixpath.join(log, f"batch_id={batch_id}"))
        history = spark.read.parquet(log)
        touched = history.filter(F.col("batch_id") == batch_id).select("videoid").distinct()
        history = history.filter(F.col("batch_id") <= batch_id).join(touched, "videoid", "left_semi").checkpoint()
        base = videos.join(touched, "videoid", "left_semi").checkpoint()
        before = tag_counts(apply_video_changes(base, history.filter(F.col("batch_id") < batch_id)))
        after = tag_counts(apply_video_changes(base, history))
        moved = (after.unionByName(before.withColumn("count", -F.col("count"))).groupBy("tag")
                 .agg(F.sum("count").alias("more")).filter("more != 0"))
        changed = moved.join(counters.current(), "tag", "left").select(
            "tag", (F.coalesce("count", F.lit(0)) + F.col("more")).alias("count")).checkpoint()
        counters.upsert(changed, batch_id)

    _run(stream_source(spark, source_path, schema, max_files).writeStream.foreachBatch(write),
         posixpath.join(root, "checkpoint"))
    return counters.current().filter("count > 0")


def run_failed_logins(spark: SparkSession, source_path: str, schema: T.StructType,
                      max_files: int | None = None) -> DataFrame:
    return _keyed_job(spark, "failed_logins", source_path, schema, failed_logins_stream, ["email"],
                      max_files=max_files)


def run_engagement_windows(spark: SparkSession, source_path: str, schema: T.StructType, delay: str = "2 hours",
                           max_files: int | None = None) -> DataFrame:
    """Windows are upserted as they change and become final once the
    watermark passes their end; the stored table holds every window with a
    counted event."""
    return _keyed_job(spark, "engagement_windows", source_path, schema,
                      lambda s: engagement_windows_stream(s, delay), ["videoid", "window_start"], max_files=max_files)


def run_staged_records(spark: SparkSession, source_path: str, schema: T.StructType,
                       max_files: int | None = None, *, keywords: Sequence[str]) -> DataFrame:
    """Collector records as they land: invalid ones are set aside with
    their reason, the preferred record per external id is kept in state,
    and the catalogue table is upserted by external id with a videoid
    derived from it (stable across batches and restarts).  Tags are the
    ``keywords`` found in title and description."""
    root = _job_root(spark, "staged_records", source_path)
    rejects = posixpath.join(root, "rejects")
    src = stream_source(spark, source_path, schema, max_files)

    def write_rejects(batch: DataFrame, batch_id: int) -> None:
        bad = batch.withColumn("reason", staged_check(batch)).filter(F.col("reason").isNotNull()).select(
            "video_id", "source", "source_rank", "collected_at", "reason")
        bad.write.mode("overwrite").parquet(posixpath.join(rejects, f"batch_id={batch_id}"))

    _run(src.writeStream.foreachBatch(write_rejects), posixpath.join(root, "rejects_checkpoint"))
    cols = ["youtube_id", "videoid", "name", "description", "added_date", "tags", "category"]
    return _keyed_job(spark, "staged_records", source_path, schema, staged_choice_stream, ["youtube_id"],
                      finish=lambda b: catalog_rows(b, keywords).select(*cols), max_files=max_files)


def run_comment_fanout(spark: SparkSession, source_path: str, schema: T.StructType,
                       max_files: int | None = None) -> DataFrame:
    """Each new comment goes to the by-video and the by-user table under the
    same commentid; copies are dropped by the dedup state, and a rerun
    batch rewrites only its own partition, so replays never duplicate."""
    root = _job_root(spark, "comment_fanout", source_path)
    by_video = posixpath.join(root, "comments_by_video")
    by_user = posixpath.join(root, "comments_by_user")
    src = stream_source(spark, source_path, schema, max_files).dropDuplicates(["commentid"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("commentid", "videoid", "userid", "comment", "sentiment_score",
                            timeuuid_time("commentid").alias("comment_time")).persist()
        rows.write.mode("overwrite").parquet(posixpath.join(by_video, f"batch_id={batch_id}"))
        rows.write.mode("overwrite").parquet(posixpath.join(by_user, f"batch_id={batch_id}"))
        rows.unpersist()

    _run(src.writeStream.foreachBatch(write), posixpath.join(root, "checkpoint"))
    cols = ["commentid", "videoid", "userid", "comment", "sentiment_score", "comment_time"]
    written = read_if_written(spark, by_video)
    if written is None:
        written = spark.createDataFrame([], "commentid string, videoid string, userid string, comment string, "
                                            "sentiment_score float, comment_time timestamp")
    return written.select(*cols)
