"""Query tables, counters, documents and recommendations on rows made up for
the tests, and on the small tables."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from clipframe.operators import query_tables, synthesis
from clipframe.operators.changes import apply_video_changes
from clipframe.operators.engagement import current_ratings, rating_totals
from clipframe.plans import changes
from clipframe.session import work_path
from clipframe.sources.tables import Tables
from clipframe.streaming import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    return Tables(spark, os.path.join(data_root, request.param))


def _split(df, path, parts):
    """The rows of ``df`` as ``parts`` files that arrive one after the other."""
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(path)
    return path


def _rows(df):
    return sorted(map(str, df.collect()))


def test_rating_counters_over_many_batches(spark, tables):
    name = os.path.basename(tables.base_dir)
    path = _split(tables.ratings, work_path(spark, "arrivals", f"ratings-{name}"), 4)
    got = jobs.run_rating_counters(spark, path, tables.ratings.schema, max_files=1)
    want = rating_totals(tables.ratings).filter("videoid is not null")
    assert _rows(got.select("videoid", "rating_counter", "rating_total")) == _rows(
        want.select("videoid", "rating_counter", "rating_total"))


def test_query_table_changes_give_the_new_tables(spark, tables):
    found = changes.sync_query_tables(spark, tables.base_dir)
    old, new = tables.videos, apply_video_changes(tables.videos, tables.video_changes)
    once = query_tables.apply_query_table_changes(query_tables.query_tables(old), found)
    columns = query_tables.KEYS + query_tables.VALUES
    if tables.base_dir.endswith("odd"):  # of repeated rows, any one may stay
        columns = query_tables.KEYS
    assert _rows(once.select(columns)) == _rows(query_tables.query_tables(new).select(columns))
    assert _rows(query_tables.apply_query_table_changes(once, found)) == _rows(once)
    assert found.select(query_tables.KEYS).distinct().count() == found.count() > 0


def test_synthetic_ratings_follow_their_distribution(spark, small_dir):
    t = Tables(spark, small_dir)
    got = synthesis.synthetic_ratings(t.users, t.videos, 1).collect()
    assert len({(r.videoid, r.userid) for r in got}) == len(got)
    people = t.users.select("userid").distinct().count()
    mean, spread = people * 17.5 * 0.35, (people * (17.5 * 0.35 * 0.65 + 0.35 ** 2 * 56.25)) ** 0.5
    assert abs(len(got) - mean) < 5 * spread
    for stars, share in zip(range(1, 6), (0.02, 0.03, 0.1, 0.35, 0.5)):
        n = sum(r.rating == stars for r in got)
        assert abs(n - share * len(got)) < 5 * (len(got) * share * (1 - share)) ** 0.5
    again = synthesis.synthetic_ratings(t.users.repartition(5), t.videos.repartition(3), 1)
    assert sorted(map(str, got)) == _rows(again)
    assert sorted(map(str, got)) != _rows(synthesis.synthetic_ratings(t.users, t.videos, 2))
    few = synthesis.synthetic_ratings(t.users, t.videos.limit(3), 1, keep=1.0)
    assert few.count() == 3 * people
    assert synthesis.synthetic_ratings(t.users, t.videos.limit(0), 1).count() == 0
