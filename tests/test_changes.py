"""Snapshot operators against plain-Python replays of the same rows."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from clipframe.operators import changes as chg
from clipframe.sources.tables import read_table

VCOLS = ["name", "description", "category", "content_rating", "language"]


def replay_changes(videos: pd.DataFrame, changes: pd.DataFrame) -> dict:
    """The change log applied one change at a time, as the service would."""
    state = {}
    for r in videos.itertuples(index=False):
        row = {c: getattr(r, c) for c in ["userid", "added_date"] + VCOLS}
        tags = getattr(r, "tags")
        row["tags"] = {t.strip().lower() for t in (tags if tags is not None else []) if t is not None and t.strip()}
        state[r.videoid] = row
    ch = changes.drop_duplicates("change_id").sort_values(["changed_at", "change_id"])
    for c in ch.itertuples(index=False):
        if c.op == "delete":
            state.pop(c.videoid, None)
            continue
        row = state.get(c.videoid)
        if row is None:
            row = {"userid": None, "added_date": None, **{k: None for k in VCOLS}, "tags": set()}
            state[c.videoid] = row
        for col in list(c.written):
            row[col] = getattr(c, col)
        for t in list(c.tags_added):
            t = t.strip().lower() if t is not None else ""
            if t:
                row["tags"].add(t)
        for t in list(c.tags_removed):
            t = t.strip().lower() if t is not None else ""
            row["tags"].discard(t)
    return state


def _norm(v):
    if v is None or (not isinstance(v, (list, tuple, set)) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def check_snapshot(spark, videos_df, changes_df):
    got = {r["videoid"]: r for r in chg.apply_video_changes(videos_df, changes_df).collect()}
    want = replay_changes(videos_df.toPandas(), changes_df.toPandas())
    assert set(got) == set(want)
    for vid, w in want.items():
        g = got[vid]
        for col in ["userid"] + VCOLS:
            assert _norm(g[col]) == _norm(w[col]), (vid, col)
        assert _norm(g["added_date"]) == _norm(w["added_date"]), vid
        assert list(g["tags"]) == sorted(w["tags"]), vid


def test_change_log_edge_cases(spark):
    t0 = dt.datetime(2024, 1, 1)
    videos = spark.createDataFrame([
        ("v1", "u1", t0, "one", "d1", "Demo", "G", "en", [" Replica", "shard"]),
        ("v2", "u2", t0, "two", None, None, None, "en", None),
        ("v3", "u3", t0, "three", "d3", "Talk", "PG", "en", ["a"]),
    ], "videoid string, userid string, added_date timestamp_ntz, name string, description string, "
       "category string, content_rating string, language string, tags array<string>")
    c = "change_id long, videoid string, changed_at timestamp_ntz, op string, written array<string>, " \
        "name string, description string, category string, content_rating string, language string, " \
        "tags_added array<string>, tags_removed array<string>"
    h = dt.timedelta(hours=1)
    changes = spark.createDataFrame([
        # a written NULL clears; unwritten columns stay
        (1, "v1", t0 + h, "upsert", ["description", "name"], "ONE", None, None, None, None, ["x"], []),
        # the same change both adds and removes: removal wins
        (2, "v1", t0 + 2 * h, "upsert", [], None, None, None, None, None, ["y "], ["Y"]),
        (2, "v1", t0 + 2 * h, "upsert", [], None, None, None, None, None, ["y "], ["Y"]),  # replayed copy
        # same changed_at: change_id orders them
        (4, "v2", t0 + h, "upsert", ["category"], None, None, "Second", None, None, [], []),
        (3, "v2", t0 + h, "upsert", ["category"], None, None, "First", None, None, [], []),
        # delete then recreate from nothing
        (5, "v3", t0 + h, "delete", [], None, None, None, None, None, [], []),
        (6, "v3", t0 + 2 * h, "upsert", ["name"], "again", None, None, None, None, ["new"], []),
        # insert of an unknown video, then delete of another unknown one
        (7, "v9", t0 + h, "upsert", ["language"], None, None, None, None, "fr", ["", " "], []),
        (8, "v8", t0 + h, "delete", [], None, None, None, None, None, [], []),
        # remove a base tag, re-add another later
        (9, "v1", t0 + 3 * h, "upsert", [], None, None, None, None, None, [], ["SHARD"]),
        (10, "v1", t0 + 4 * h, "upsert", [], None, None, None, None, None, ["shard"], ["x"]),
    ], c)
    check_snapshot(spark, videos, changes)


def test_change_log_over_the_tables(spark, data_root):
    for sub in ("sf0.01", "odd"):
        d = os.path.join(data_root, sub)
        check_snapshot(spark, read_table(spark, d, "videos"), read_table(spark, d, "video_changes"))


def test_first_vote_only_applies_one_row_per_key(spark):
    t0 = dt.datetime(2024, 3, 1)
    rows = [
        ("v", "u", 3, t0), ("v", "u", 3, t0),            # identical copies: exactly one applied
        ("v", "u", 5, t0 + dt.timedelta(days=1)),        # later vote refused
        ("w", "u", 2, t0), ("w", "u", 4, t0),            # same date: the higher rating wins
        ("w", "z", 9, t0), ("w", "z", None, t0),         # invalid rows take no part
    ]
    df = spark.createDataFrame(rows, "videoid string, userid string, rating int, rating_date timestamp_ntz")
    out = chg.first_vote_only(df).collect()
    assert len(out) == 5
    applied = sorted((r["videoid"], r["userid"], r["rating"]) for r in out if r["applied"])
    assert applied == [("v", "u", 3), ("w", "u", 4)]


def test_delete_ratings_is_idempotent(spark, small_dir):
    r = read_table(spark, small_dir, "ratings")
    first = r.select("videoid").where("videoid is not null").first()[0]
    some = r.where("userid is not null").select("videoid", "userid").limit(3).collect()
    pairs = [(x[0], x[1]) for x in some]
    ranges = [(first, "2024-01-01", "2024-04-01")]
    once = chg.delete_ratings(r, [first], pairs, ranges)
    twice = chg.delete_ratings(once, [first], pairs, ranges)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert chg.delete_ratings(r).count() == r.count()
    pdf = r.toPandas()
    keep = ~(pdf.videoid == first)
    for v, u in pairs:
        keep &= ~((pdf.videoid == v) & (pdf.userid == u))
    assert once.count() == int(keep.sum())


def test_expire_policy(spark):
    t = dt.datetime(2024, 6, 1)
    df = spark.createDataFrame([
        ("a", "login", t), ("b", "login", t - dt.timedelta(days=8)), ("c", "upload", t - dt.timedelta(days=999)),
        ("d", "view", t - dt.timedelta(days=179, hours=23)),
    ], "activity_id string, activity_type string, activity_timestamp timestamp_ntz")
    out = {r["activity_id"]: r for r in chg.expire(df, "activity_timestamp", "activity_type",
                                                   {"login": 7 * 86400, "upload": 0}, "2024-06-01 00:00:00").collect()}
    assert set(out) == {"a", "c", "d"}
    assert out["a"]["seconds_left"] == 7 * 86400 and out["a"]["expiring_soon"]
    assert out["c"]["expires_at"] is None and out["c"]["seconds_left"] is None and not out["c"]["expiring_soon"]
    assert out["d"]["seconds_left"] == 3600


def test_stored_counters_are_added_to(spark, tmp_path):
    """A filled store keeps its counters: later batches add, repeated ones do not."""
    event = lambda i, video: (i, video, "u", dt.datetime(2024, 1, 1), 10, True)
    events = lambda *rows: spark.createDataFrame(
        rows, "event_id long, videoid string, userid string, event_time timestamp, seconds_watched int, completed boolean")
    apply = lambda old, new, batch: {r.videoid: r.views for r in chg.apply_counter_batch(spark, old, new, batch, str(tmp_path)).collect()}
    assert apply(events(event(1, "a"), event(2, "b")), events(event(2, "b"), event(3, "a")), "one") == {"a": 2, "b": 1}
    nothing = events(event(9, "z")).limit(0)
    assert apply(nothing, events(event(3, "a"), event(4, "b")), "two") == {"a": 2, "b": 2}
    assert apply(nothing, events(event(5, "b")), "two") == {"a": 2, "b": 2}
