"""Streaming jobs: several arrival files, a stop and a restart from the
checkpoint, replayed copies; the final tables must equal the batch twins."""

from __future__ import annotations

from functools import partial
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from clipframe.operators import catalog as cat
from clipframe.operators import engagement as eng
from clipframe.sources.tables import read_table
from clipframe.streaming import jobs
from tests.frames import diff_rows


def stage_in_parts(df, folder: str, parts: int, order: str) -> list[str]:
    """Write ``df`` in arrival order as ``parts`` files, returning their
    paths (the caller moves them into the watched folder one by one)."""
    n = df.count()
    numbered = df.withColumn("_i", F.row_number().over(Window.orderBy(order)))
    paths = []
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        path = os.path.join(folder, f"part-{p:03d}")
        numbered.filter((F.col("_i") > lo) & (F.col("_i") <= hi)).drop("_i").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(path: str, watched: str, p: int) -> None:
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.link(os.path.join(path, f), os.path.join(watched, f"{p:03d}-{f}"))


@pytest.fixture()
def stage(spark):
    def make(df, order, parts=3):
        root = tempfile.mkdtemp(prefix="stream-")
        watched = os.path.join(root, "in")
        os.makedirs(watched)
        return watched, stage_in_parts(df, os.path.join(root, "staged"), parts, order)
    return make


def run_in_two_sessions(runner, spark, df, order, stage, **kw):
    """Deliver the first files, run; deliver the rest plus replayed copies of
    the first file, run again from the checkpoint."""
    watched, parts = stage(df, order)
    arrive(parts[0], watched, 0)
    runner(spark, watched, df.schema, **kw)
    for i, p in enumerate(parts[1:], start=1):
        arrive(p, watched, i)
    arrive(parts[0], watched, 99)          # the first file arrives again
    out = runner(spark, watched, df.schema, **kw)
    again = runner(spark, watched, df.schema, **kw)   # nothing new: same table
    assert diff_rows([tuple(r) for r in out.collect()], [tuple(r) for r in again.collect()]) == []
    return out


def test_playback_counters_survive_restart_and_replays(spark, small_dir, stage):
    ev = read_table(spark, small_dir, "playback_events")
    out = run_in_two_sessions(jobs.run_playback_counters, spark, ev, "ingest_time", stage)
    want = eng.playback_counters(ev)
    assert diff_rows([tuple(r) for r in out.select(*want.columns).collect()],
                     [tuple(r) for r in want.collect()]) == []


def test_latest_ratings_stream(spark, small_dir, stage):
    r = read_table(spark, small_dir, "ratings")
    out = run_in_two_sessions(jobs.run_latest_ratings, spark, r, "rating_date", stage)
    want = eng.current_ratings(r)
    assert diff_rows([tuple(x) for x in out.select(*want.columns).collect()],
                     [tuple(x) for x in want.collect()]) == []


def test_comment_fanout_never_duplicates(spark, small_dir, stage):
    c = read_table(spark, small_dir, "comments")
    out = run_in_two_sessions(jobs.run_comment_fanout, spark, c, "commentid", stage)
    assert out.count() == c.select("commentid").distinct().count()
    assert out.select("commentid").distinct().count() == out.count()


def test_staged_records_stream_equals_batch_build(spark, small_dir, stage):
    s = read_table(spark, small_dir, "staged_videos")
    keywords = ["replica", "data"]
    out = run_in_two_sessions(partial(jobs.run_staged_records, keywords=keywords), spark, s, "collected_at", stage)
    batch, _ = cat.build_catalog(s, keywords)
    cols = out.columns
    assert diff_rows([tuple(x) for x in out.collect()], [tuple(x) for x in batch.select(*cols).collect()]) == []


def test_engagement_windows_bounds(spark, small_dir, stage):
    ev = read_table(spark, small_dir, "playback_events")
    out = run_in_two_sessions(jobs.run_engagement_windows, spark, ev, "ingest_time", stage)
    full = (eng.counted_events(ev)
            .groupBy("videoid", F.date_trunc("hour", F.col("event_time").cast("timestamp")).alias("window_start"))
            .agg(F.count("*").alias("views"), F.sum("seconds").alias("tpt")))
    upper = {(r["videoid"], r["window_start"]): (r["views"], r["tpt"]) for r in full.collect()}
    for r in out.collect():
        v, t = upper[(r["videoid"], r["window_start"])]
        assert 1 <= r["views"] <= v and 0 <= r["total_play_time"] <= t
