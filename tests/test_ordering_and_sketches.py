"""Distributed numbering with a hot key, and approximate distinct counts
against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clipframe.operators import engagement as eng
from clipframe.operators.catalog import user_upload_feed
from clipframe.operators.ordering import global_row_number, row_number_within
from clipframe.sources.tables import read_table


def test_global_row_number_matches_a_sort(spark):
    rows = [(i % 7, f"k{i:05d}") for i in range(5000)] + [(3, None)]
    df = spark.createDataFrame(rows, "g int, k string").repartition(13)
    got = sorted((r["rn"], r["g"], r["k"]) for r in global_row_number(
        df, [F.col("g").desc(), F.col("k").asc_nulls_first()]).collect())
    want = sorted(rows, key=lambda x: (-x[0], x[1] is not None, x[1] or ""))
    assert [(g, k) for _, g, k in got] == want
    assert [n for n, _, _ in got] == list(range(1, len(rows) + 1))


def test_row_number_within_a_hot_group(spark):
    # Made-up uploads: one uploader holds most rows.
    rows = [("hot", f"v{i:05d}", i % 50) for i in range(3000)] + [("a", "x1", 1), ("a", "x0", 1), (None, "n", 0)]
    df = spark.createDataFrame(rows, "userid string, videoid string, t int").repartition(9)
    got = row_number_within(df, ["userid"], [F.col("t").desc(), F.col("videoid").asc()])
    w = Window.partitionBy("userid").orderBy(F.col("t").desc(), F.col("videoid").asc())
    want = df.withColumn("position", F.row_number().over(w))
    assert sorted(map(tuple, got.select("userid", "videoid", "position").collect()), key=str) == \
        sorted(map(tuple, want.select("userid", "videoid", "position").collect()), key=str)


def test_upload_feed_positions(spark, small_dir):
    v = read_table(spark, small_dir, "videos")
    got = {r["videoid"]: r["position"] for r in user_upload_feed(v).collect()}
    w = Window.partitionBy("userid").orderBy(F.col("added_date").desc_nulls_last(), F.col("videoid").asc())
    want = {r["videoid"]: r["p"] for r in v.filter("userid is not null").select(
        "videoid", F.row_number().over(w).alias("p")).collect()}
    assert got == want


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_approx_unique_viewers_error_bound(spark, data_root, sub):
    ev = read_table(spark, f"{data_root}/{sub}", "playback_events")
    approx = {(r["videoid"], r["day"]): r["viewers"] for r in eng.approx_unique_viewers(ev).collect()}
    known = ev.filter("videoid is not null and userid is not null")
    exact_day = known.groupBy("videoid", F.to_date("event_time").alias("day")).agg(
        F.countDistinct("userid").alias("n"))
    exact_all = known.groupBy("videoid").agg(F.countDistinct("userid").alias("n")).withColumn(
        "day", F.lit(None).cast("date"))
    exact = {(r["videoid"], r["day"]): r["n"] for r in exact_day.unionByName(exact_all.select(
        "videoid", "day", "n")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(2, 0.05 * n), key
