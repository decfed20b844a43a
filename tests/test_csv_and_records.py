"""CSV dialects, JSON round trips, collector records and sampling."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from clipframe.operators import catalog as cat
from clipframe.operators import documents as doc
from clipframe.operators import sampling as smp
from clipframe.operators import transcripts as tr
from clipframe.sources.tables import read_table
U1 = "0b5f0c4e-1111-4a2b-9c3d-aaaaaaaaaaaa"
U2 = "0B5F0C4E-2222-4A2B-9C3D-BBBBBBBBBBBB"
VEC = "[0.5, -1, 2e-3, 4, 5, 6, 7, 8]"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_json_round_trip(spark, small_dir):
    videos = read_table(spark, small_dir, "videos")
    js = doc.rows_to_json(videos)
    for r in js.limit(50).collect():
        obj = json.loads(r["json"])
        assert set(obj) == set(videos.columns)
    back = doc.rows_from_json(js, videos.schema)
    a = {r["videoid"]: r for r in videos.collect()}
    for r in back.collect():
        o = a[r["videoid"]]
        for c in videos.columns:
            if c == "content_features" and o[c] is not None:
                want = [x if math.isfinite(x) else None for x in o[c]]
                assert r[c] == want
            else:
                assert r[c] == o[c], c


def test_staged_checks_and_merge(spark):
    schema = ("video_id string, source string, source_rank int, title string, description string, "
              "published_at string, collected_at string, enhanced_description string")
    rows = [
        ("x", "search", 2, "T", "d", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", None),
        ("x", "channel", 1, "T", "", "2024-01-01T00:00:00Z", "2024-02-02T00:00:00Z", " better "),
        ("x", "playlist", 1, "T", "d", "2024-01-01T00:00:00Z", "2024-02-02T00:00:00Z", None),
        (" ", "search", 1, "T", "d", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", None),
        ("y", "search", 1, " ", "d", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", None),
        ("z", "search", 1, "T", "d", "2024-01-01", "2024-02-01T00:00:00Z", None),
        ("w", "search", 1, "T", " ", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", "\t"),
    ]
    df = spark.createDataFrame(rows, schema)
    reasons = [r["reason"] for r in cat.valid_staged_records(df).collect()]
    assert reasons == [None, None, None, "missing_id", "missing_title", "bad_published_at", "missing_description"]
    m = {r["video_id"]: r for r in cat.merge_sources(df).collect()}
    assert m["x"]["source"] == "channel" and m["x"]["records"] == 3
    assert " " not in m


def test_transcript_assembly_and_track_choice(spark):
    seg = "array<struct<start:double,duration:double,text:string>>"
    schema = (f"video_id string, source string, source_rank int, collected_at string, "
              f"transcript struct<available:boolean,text:string,segments:{seg}>, "
              f"tracks array<struct<language_code:string,is_generated:boolean>>")
    rows = [
        ("a", "s", 1, "t", (True, "x", [(5.0, 1.0, "two"), (1.0, 2.5, "one"), (5.0, 0.5, "three")]),
         [("de", False), ("en", True), ("en", False), ("en", False)]),
        ("b", "s", 1, "t", (True, "x", []), [("fr", True), ("de", True)]),
        ("c", "s", 1, "t", (False, None, None), None),
    ]
    df = spark.createDataFrame(rows, schema)
    asm = {r["video_id"]: r for r in tr.assemble_transcripts(df).collect()}
    assert set(asm) == {"a"}
    assert asm["a"]["text"] == "one two three" and asm["a"]["end_seconds"] == 6.0 and asm["a"]["segment_count"] == 3
    best = {r["video_id"]: (r["language_code"], r["is_generated"], r["position"])
            for r in tr.best_transcript(df, ["en"]).collect()}
    assert best == {"a": ("en", False, 3), "b": ("fr", True, 1)}
    best_de = {r["video_id"]: r["position"] for r in tr.best_transcript(df, ["fr", "de"]).collect()}
    assert best_de == {"a": 1, "b": 1}


def test_sampling_sizes_and_repeatability(spark, small_dir):
    users = read_table(spark, small_dir, "users")
    n = users.count()
    a = smp.sample_exact(users, "userid", 0.7, 42)
    b = smp.sample_exact(users.repartition(7), "userid", 0.7, 42)
    got = sorted(r[0] for r in a.collect())
    assert len(got) == int(n * 0.7) == len(set(got))
    assert got == sorted(r[0] for r in b.collect())
    assert got != sorted(r[0] for r in smp.sample_exact(users, "userid", 0.7, 7).collect())
    ratings = read_table(spark, small_dir, "ratings").filter(F.col("rating").between(1, 5))
    per = smp.sample_per_key(ratings, "userid", "videoid", 5, 42)
    counts = {r["userid"]: r["n"] for r in per.groupBy("userid").agg(F.count("*").alias("n")).collect()}
    avail = {r["userid"]: r["n"] for r in ratings.select("userid", "videoid").distinct()
             .groupBy("userid").agg(F.count("*").alias("n")).collect()}
    assert counts == {u: min(5, c) for u, c in avail.items()}
    again = smp.sample_per_key(ratings.repartition(5), "userid", "videoid", 5, 42)
    assert sorted(map(tuple, per.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_enrichment_isolates_failing_rows(spark):
    seg = "array<struct<start:double,duration:double,text:string>>"
    schema = (f"video_id string, title string, enhanced_description string, "
              f"transcript struct<available:boolean,text:string,segments:{seg}>")
    rows = [("a", "ok title", None, (True, "one two three", [])),
            ("b", "boom", "", (True, "four five", [])),
            ("c", "done", "already", (True, "six", [])),
            ("d", "none", None, (False, None, None))]
    df = spark.createDataFrame(rows, schema)

    def model(prompts, titles, texts):
        if any(t == "boom" for t in titles):
            raise RuntimeError("model refused")
        return [f"{t}!" for t in titles]

    out = {r["video_id"]: r for r in tr.enrich_descriptions(df, model, "stub", 2, "2024-01-01").collect()}
    assert set(out) == {"a", "b"}
    assert out["a"]["enhanced_description"] == "ok title!" and out["a"]["error"] is None
    assert out["a"]["transcript_words_used"] == 2
    assert out["b"]["enhanced_description"] is None and "model refused" in out["b"]["error"]


def test_exact_sample_size_has_no_rounding_error(spark):
    assert smp.sample_exact(spark.range(90), "id", 0.7, 1).count() == 63
