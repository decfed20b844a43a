"""General table operators on rows built here."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from clipframe.functions.ids import name_uuid
from clipframe.operators import columns as col
from clipframe.operators.ordering import global_running_sum


def test_name_uuid(spark):
    got = spark.createDataFrame([("user1",)], "n string").select(name_uuid("n")).first()[0]
    assert got == "24c9e15e-52af-347c-a25b-757e7bee1f9d"


def test_filters(spark):
    df = spark.createDataFrame([("a", 1, {"x": 1.0}), ("b", 2, None), ("c", 3, {"y": 2.0})],
                               "k string, n int, m map<string,float>")
    assert [r.k for r in col.filter_in(df, ["k"], ["a", "c", "a"]).orderBy("k").collect()] == ["a", "c"]
    assert [r.k for r in col.filter_in(df, ["k", "n"], [("a", 1), ("b", 9)]).collect()] == ["a"]
    assert col.filter_in(df, ["k"], []).count() == 0
    assert [r.k for r in col.with_key(df, "m", "y").collect()] == ["c"]


def test_with_static_and_elements(spark):
    df = spark.createDataFrame([("p", 1, "old", ["a"]), ("p", 2, "new", ["b"]), ("q", 1, None, None)],
                               "p string, t int, name string, tags array<string>")
    got = {(r.p, r.t): r.name for r in col.with_static(df, ["p"], ["name"], "t").collect()}
    assert got == {("p", 1): "new", ("p", 2): "new", ("q", 1): None}
    e = df.select(col.set_element("tags", "b").alias("e")).collect()
    assert [r.e for r in e] == [None, "b", None]
    m = spark.createDataFrame([({"comedy": 0.5},), (None,)], "m map<string,float>")
    assert [r[0] for r in m.select(col.element("m", "comedy")).collect()] == [0.5, None]


def test_collection_stats_and_metrics(spark):
    df = spark.createDataFrame([([1.0, 2.0, 6.0],), ([],), (None,)], "v array<float>")
    rows = col.collection_stats(df, "v").collect()
    assert (rows[0].v_count, rows[0].v_min, rows[0].v_max, rows[0].v_sum, rows[0].v_avg) == (3, 1.0, 6.0, 9.0, 3.0)
    assert rows[1].v_count == 0 and rows[1].v_avg is None and rows[2].v_sum is None
    m = col.unpack_metrics(spark.createDataFrame([([5.0, 60.0, 1.0, 2.0, 0.0, 0.0, 0.0, 0.0],)], "e array<float>"), "e",
                           ["views", "seconds", "complete", "unique"]).first()
    assert (m.views, m.seconds, m.complete, m.unique) == (5.0, 60.0, 1.0, 2.0)
    assert col.truncate_vectors(df, "v", 2).first().v == [1.0, 2.0]


def test_fill_defaults_is_repeatable(spark):
    df = spark.createDataFrame([("v1", None), ("v2", "given")], "videoid string, commentid string")
    a = col.fill_defaults(df, ["videoid"], "2024-01-01 00:00:00", timestamps=["added_date"], ids=["commentid"])
    b = col.fill_defaults(df.repartition(3), ["videoid"], "2024-01-01 00:00:00", timestamps=["added_date"],
                          ids=["commentid"])
    ra = {r.videoid: r for r in a.collect()}
    rb = {r.videoid: r for r in b.collect()}
    assert ra["v2"].commentid == "given" and ra["v1"].commentid == rb["v1"].commentid
    assert ra["v1"].added_date.replace(tzinfo=None) == dt.datetime(2024, 1, 1)


def test_merge_if(spark):
    base = spark.createDataFrame([("v", "u", 3)], "videoid string, userid string, rating int")
    changes = spark.createDataFrame([("v", "u", 5), ("w", "u", 4)], "videoid string, userid string, rating int")
    snap, report = col.merge_if(base, changes, ["videoid", "userid"])
    assert sorted(map(tuple, snap.collect())) == [("v", "u", 3), ("w", "u", 4)]
    assert {(r.videoid, r.applied) for r in report.collect()} == {("v", False), ("w", True)}
    snap2, _ = col.merge_if(base, changes, ["videoid", "userid"], F.col("old_rating") < F.col("rating"))
    assert sorted(map(tuple, snap2.collect())) == [("v", "u", 5)]


def test_jsonl_round_trip_and_string_vectors(spark, tmp_path):
    df = spark.createDataFrame([("a", [1.0, 2.0], None)], "id string, vec array<float>, note string")
    col.write_jsonl(df, str(tmp_path / "out"))
    back = col.read_jsonl(spark, str(tmp_path / "out"), df.schema).first()
    assert back.vec == [1.0, 2.0] and back.note is None and back._corrupt_record is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "x.json").write_text('{"id": "b", "vec": "[1.0, 2.0]"}\n')
    bad = col.read_jsonl(spark, str(tmp_path / "bad"), df.schema).first()
    assert bad.vec is None and bad._corrupt_record is not None


def test_running_sum_and_weighted_assignment(spark):
    p = spark.createDataFrame([(f"p{i:03d}", 3 if i % 4 == 0 else 1) for i in range(200)], "pid string, w int")
    sums = {r.pid: r.before for r in global_running_sum(p.repartition(5), [F.col("pid").asc()], "w").collect()}
    acc, want = 0, {}
    for i in range(200):
        want[f"p{i:03d}"] = acc
        acc += 3 if i % 4 == 0 else 1
    assert sums == want
    rows = spark.range(20000).select(F.col("id").cast("string").alias("rid"))
    a = col.assign_weighted(rows, p, "pid", "w", 7, "rid")
    b = col.assign_weighted(rows.repartition(4), p, "pid", "w", 7, "rid")
    assert a.count() == 20000
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = collections.Counter(r.pid for r in a.collect())
    heavy = sum(counts[f"p{i:03d}"] for i in range(0, 200, 4)) / 50
    light = sum(counts[f"p{i:03d}"] for i in range(200) if i % 4) / 150
    assert 2.5 < heavy / light < 3.5
