"""Derived-table build over reference-checked rows."""

from __future__ import annotations

from clipframe.operators import quality as q
from clipframe.sources.tables import read_table


def test_without_orphans_matches_python(spark, odd_dir):
    users = read_table(spark, odd_dir, "users")
    videos = read_table(spark, odd_dir, "videos")
    ratings = read_table(spark, odd_dir, "ratings")
    uids = {r[0] for r in users.select("userid").collect()}
    vids = {r[0] for r in videos.select("videoid").collect()}
    kept = q.without_orphans(ratings, [("userid", users, "userid"), ("videoid", videos, "videoid")])
    want = [tuple(r) for r in ratings.collect()
            if (r["userid"] is None or r["userid"] in uids) and (r["videoid"] is None or r["videoid"] in vids)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
