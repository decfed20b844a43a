"""Streaming jobs over the raw tables: each streams its table to the end
(available-now trigger) and returns the final service table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.plans.catalog import KEYWORDS
from clipframe.sources.tables import read_table, table_location
from clipframe.streaming import jobs


def _src(spark: SparkSession, base_dir: str, name: str):
    return table_location(base_dir, name), read_table(spark, base_dir, name).schema


def stream_playback_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_playback_counters(spark, *_src(spark, base_dir, "playback_events"))


STREAM_PLAYBACK_COUNTERS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, videoid, greatest(coalesce(seconds_watched, 0), 0) AS s,
         coalesce(completed, false) AS c
  FROM playback_events WHERE videoid IS NOT NULL
)
SELECT videoid, count(*) AS views, sum(s)::BIGINT AS total_play_time, count(*) FILTER (WHERE c) AS complete_views
FROM ev GROUP BY videoid
"""


def stream_engagement_windows(spark: SparkSession, base_dir: str, delay: str = "2 hours") -> DataFrame:
    return jobs.run_engagement_windows(spark, *_src(spark, base_dir, "playback_events"), delay=delay)


def stream_latest_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_latest_ratings(spark, *_src(spark, base_dir, "ratings"))


STREAM_LATEST_RATINGS_SQL = """
SELECT videoid, userid, max_by(rating, (rating_date, rating)) AS rating, max(rating_date) AS rating_date
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY videoid, userid
"""


def stream_rating_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_rating_counters(spark, *_src(spark, base_dir, "ratings"))


STREAM_RATING_COUNTERS_SQL = """
SELECT videoid, count(*) AS rating_counter, sum(rating)::BIGINT AS rating_total
FROM (SELECT videoid, userid, max_by(rating, (rating_date, rating)) AS rating
      FROM ratings WHERE rating BETWEEN 1 AND 5 AND videoid IS NOT NULL GROUP BY videoid, userid)
GROUP BY videoid
"""


def stream_tag_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_tag_counters(spark, read_table(spark, base_dir, "videos"), *_src(spark, base_dir, "video_changes"))


def stream_failed_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_failed_logins(spark, *_src(spark, base_dir, "user_activity"))


STREAM_FAILED_LOGINS_SQL = """
SELECT lower(trim(email)) AS email, count(DISTINCT activity_id) AS failed_attempts,
       max(activity_timestamp) AS last_failed_at
FROM user_activity WHERE activity_type = 'login_failed' AND email IS NOT NULL GROUP BY 1
"""


def stream_comment_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_comment_fanout(spark, *_src(spark, base_dir, "comments"))


STREAM_COMMENT_FANOUT_SQL = """
SELECT DISTINCT commentid, videoid, userid, comment, sentiment_score,
       make_timestamp((('0x' || substring(commentid, 16, 3) || substring(commentid, 10, 4)
                        || substring(commentid, 1, 8))::BIGINT - 122192928000000000) // 10) AS comment_time
FROM comments
"""


def stream_staged_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_staged_records(spark, *_src(spark, base_dir, "staged_videos"), keywords=KEYWORDS)
