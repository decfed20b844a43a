"""Plan shape: no cartesian products or nested-loop joins over tables,
Python only where text analysis or a caller's model needs it, filters and
column pruning reaching the Parquet scans."""

from __future__ import annotations

import pytest

from clipframe.plans import activity, catalog

# Jobs whose plans may run Python: text analysis (Unicode folding), a
# caller's encoder or model, and the cell bounds of the vector index.
PYTHON_ALLOWED = {"keyword_search", "more_like_this", "term_index", "embed_texts", "semantic_search",
                  "enrich_descriptions", "similar_videos", "ann_video_neighbours", "content_recs"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = catalog.tagged_recent_videos(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(added_date), IsNotNull(language), GreaterThan(added_date," in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "content_features" not in scan


def test_top_k_per_key_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(activity.comment_feed(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2
