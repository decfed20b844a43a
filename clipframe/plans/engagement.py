"""Engagement jobs: playback and rating metrics over the raw tables.

Each job takes ``(spark, base_dir)``, reads the raw tables below
``base_dir``, and returns a DataFrame; jobs that maintain a service table also
write it to the shared folder (replacing earlier output) and return the
stored rows.  ``*_SQL`` constants state the same results in plain SQL over
the raw tables, for cross-checking on small data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.sql import register_functions
from clipframe.operators import engagement as eng
from clipframe.sources.sinks import save_and_reload
from clipframe.sources.tables import Tables

DEFAULT_TAG = "replica"


def popular_videos_by_tag(spark: SparkSession, base_dir: str, tag: str = DEFAULT_TAG, k: int = 10) -> DataFrame:
    """The ``k`` most popular videos carrying ``tag``: score
    ``log10(views) * rating_total / rating_counter`` from playback and
    current ratings."""
    t = Tables(spark, base_dir)
    return eng.popular_videos_by_tag(t.videos, t.playback_events, t.ratings, tag, k)


POPULAR_VIDEOS_BY_TAG_SQL = """
WITH cand AS (
  SELECT videoid, name FROM videos
  WHERE list_contains(list_transform(tags, lambda x: lower(trim(x))), 'replica')
), ev AS (
  SELECT DISTINCT event_id, videoid FROM playback_events WHERE videoid IS NOT NULL
), st AS (SELECT videoid, count(*) AS views FROM ev GROUP BY videoid),
cur AS (
  SELECT videoid, userid, arg_max(rating, (rating_date, rating)) AS rating
  FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY videoid, userid
), rt AS (SELECT videoid, count(*) AS n, sum(rating) AS s FROM cur GROUP BY videoid),
scored AS (
  SELECT c.videoid, c.name, coalesce(st.views, 0) AS views,
         CASE WHEN coalesce(rt.n, 0) > 0 THEN floor((20 * rt.s + rt.n) // (2 * rt.n)) / 10.0 ELSE 0.0 END AS avg_rating,
         CASE WHEN coalesce(st.views, 0) > 0 AND coalesce(rt.n, 0) > 0
              THEN log10(st.views) * rt.s / rt.n ELSE 0.0 END AS popularity
  FROM cand c LEFT JOIN st USING (videoid) LEFT JOIN rt USING (videoid)
)
SELECT videoid, name, views, avg_rating, popularity,
       row_number() OVER (ORDER BY popularity DESC, videoid) AS rank
FROM scored ORDER BY popularity DESC, videoid LIMIT 10
"""


def playback_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-video views, seconds watched, complete views and distinct
    viewers; writes the playback stats table."""
    t = Tables(spark, base_dir)
    stats = eng.playback_stats(t.playback_events)
    return save_and_reload(spark, stats, "video_playback_stats", keys=["videoid"])


PLAYBACK_STATS_SQL = """
WITH ev AS (
  SELECT event_id, any_value(videoid) AS videoid, any_value(userid) AS userid,
         max(greatest(coalesce(seconds_watched, 0), 0)) AS s, bool_or(coalesce(completed, false)) AS c
  FROM playback_events WHERE videoid IS NOT NULL GROUP BY event_id
)
SELECT videoid, count(*) AS views, sum(s)::BIGINT AS total_play_time,
       count(*) FILTER (WHERE c) AS complete_views, count(DISTINCT userid) AS unique_viewers
FROM ev GROUP BY videoid
"""


def rating_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating counter, total and rounded mean per video from current votes;
    writes the video ratings table."""
    t = Tables(spark, base_dir)
    return save_and_reload(spark, eng.rating_totals(t.ratings), "video_ratings", keys=["videoid"])


CURRENT_RATINGS_CTE = """
cur AS (
  SELECT videoid, userid, max_by(rating, (rating_date, rating)) AS rating,
         max(rating_date) AS rating_date
  FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY videoid, userid
)"""

RATING_TOTALS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT videoid, count(*) AS rating_counter, sum(rating)::BIGINT AS rating_total,
       ((20 * sum(rating) + count(*)) // (2 * count(*))) / 10.0 AS avg_rating
FROM cur GROUP BY videoid
"""


def approx_unique_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct viewers per video-day and per video."""
    return eng.approx_unique_viewers(Tables(spark, base_dir).playback_events)


def engagement_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return eng.engagement_ratios(t.videos, eng.playback_counters(t.playback_events), eng.rating_totals(t.ratings))


ENGAGEMENT_RATIOS_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, videoid, greatest(coalesce(seconds_watched, 0), 0) AS s,
         coalesce(completed, false) AS c
  FROM playback_events WHERE videoid IS NOT NULL
), st AS (
  SELECT videoid, count(*) AS views, sum(s) AS tpt, count(*) FILTER (WHERE c) AS cv FROM ev GROUP BY videoid
), {CURRENT_RATINGS_CTE},
rt AS (SELECT videoid, count(*) AS n, sum(rating) AS s FROM cur GROUP BY videoid)
SELECT v.videoid,
       CASE WHEN rt.n > 0 THEN rt.s::DOUBLE / rt.n END AS mean_rating,
       CASE WHEN st.views > 0 THEN st.tpt::DOUBLE / st.views END AS seconds_per_view,
       CASE WHEN st.views > 0 THEN st.cv * 100.0 / st.views END AS completion_pct
FROM videos v LEFT JOIN st USING (videoid) LEFT JOIN rt USING (videoid)
"""


def above_average_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    return eng.above_average_watch(eng.playback_counters(Tables(spark, base_dir).playback_events))


ABOVE_AVERAGE_WATCH_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, videoid, greatest(coalesce(seconds_watched, 0), 0) AS s
  FROM playback_events WHERE videoid IS NOT NULL
), spv AS (SELECT videoid, sum(s)::DOUBLE / count(*) AS seconds_per_view FROM ev GROUP BY videoid),
m AS (SELECT avg(seconds_per_view) AS mean_seconds_per_view FROM spv)
SELECT videoid, seconds_per_view, mean_seconds_per_view FROM spv, m
WHERE seconds_per_view > mean_seconds_per_view
"""


def hourly_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly metrics per video and day; writes the table partitioned by day."""
    out = eng.hourly_engagement(Tables(spark, base_dir).playback_events)
    return save_and_reload(spark, out, "video_engagement", partition_by=["day"],
                           keys=["day"], order=["videoid", "hour"])


HOURLY_ENGAGEMENT_SQL = """
WITH ev AS (
  SELECT event_id, any_value(videoid) AS videoid, any_value(userid) AS userid, any_value(event_time) AS t,
         max(greatest(coalesce(seconds_watched, 0), 0)) AS s, bool_or(coalesce(completed, false)) AS c
  FROM playback_events WHERE videoid IS NOT NULL GROUP BY event_id
), g AS (
  SELECT videoid, t::DATE AS day, hour(t)::INT AS hour, count(*) AS views, sum(s)::BIGINT AS total_play_time,
         count(*) FILTER (WHERE c) AS complete_views, count(DISTINCT userid) AS unique_viewers
  FROM ev GROUP BY 1, 2, 3
)
SELECT *, [views::FLOAT, total_play_time::FLOAT, complete_views::FLOAT, unique_viewers::FLOAT,
           0::FLOAT, 0::FLOAT, 0::FLOAT, 0::FLOAT] AS engagement_metrics
FROM g
"""


def daily_video_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per video per day; writes the table partitioned by day."""
    out = eng.daily_video_activity(Tables(spark, base_dir).playback_events)
    return save_and_reload(spark, out, "video_activity", partition_by=["day"], keys=["day"], order=["videoid"])


DAILY_VIDEO_ACTIVITY_SQL = """
SELECT event_time::DATE AS day, videoid, count(DISTINCT event_id) AS views
FROM playback_events WHERE videoid IS NOT NULL GROUP BY 1, 2
"""


def high_performers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return eng.high_performers(t.videos, eng.playback_counters(t.playback_events), eng.rating_totals(t.ratings))


HIGH_PERFORMERS_SQL = f"""
WITH st AS (
  SELECT videoid, count(DISTINCT event_id) AS views FROM playback_events WHERE videoid IS NOT NULL GROUP BY videoid
), {CURRENT_RATINGS_CTE},
rt AS (SELECT videoid, sum(rating)::DOUBLE / count(*) AS mean_rating FROM cur GROUP BY videoid)
SELECT v.videoid, v.name, st.views, rt.mean_rating
FROM videos v JOIN st USING (videoid) JOIN rt USING (videoid)
WHERE st.views > 1000 AND rt.mean_rating > 4.0
"""


def weighted_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return eng.weighted_ratings(t.ratings, t.users)


WEIGHTED_RATING_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT c.videoid, count(*) AS rated_rows,
       CASE WHEN count(u.reputation) > 0
            THEN ((2 * sum(c.rating * u.reputation) + count(u.reputation)) // (2 * count(u.reputation))) / 10.0
            ELSE 0.0 END AS weighted_rating
FROM cur c LEFT JOIN users u USING (userid) GROUP BY c.videoid
"""


def sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return eng.sentiment_summary(Tables(spark, base_dir).comments)


SENTIMENT_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT commentid, videoid, sentiment_score AS s FROM comments)
SELECT videoid, count(*) AS comments, count(s) AS scored, count(*) FILTER (WHERE s < 0.3) AS negative,
       avg(s::DOUBLE) AS avg_sentiment
FROM c GROUP BY videoid
"""


def top_videos_per_category(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return eng.top_videos_per_category(t.videos, eng.playback_counters(t.playback_events), n)


TOP_VIDEOS_PER_CATEGORY_SQL = """
WITH st AS (
  SELECT videoid, count(DISTINCT event_id) AS views FROM playback_events WHERE videoid IS NOT NULL GROUP BY videoid
), j AS (
  SELECT v.category, v.videoid, coalesce(st.views, 0) AS views FROM videos v LEFT JOIN st USING (videoid)
  WHERE v.category IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY views DESC, videoid) AS rank FROM j)
SELECT category, rank, videoid, views FROM r WHERE rank <= 5
"""


def popular_head(spark: SparkSession, base_dir: str, share: float = 0.2) -> DataFrame:
    t = Tables(spark, base_dir)
    return eng.popular_head(t.videos, eng.playback_counters(t.playback_events), share)


POPULAR_HEAD_SQL = """
WITH st AS (
  SELECT videoid, count(DISTINCT event_id) AS views FROM playback_events WHERE videoid IS NOT NULL GROUP BY videoid
), j AS (SELECT v.videoid, coalesce(st.views, 0) AS views FROM videos v LEFT JOIN st USING (videoid)),
r AS (SELECT *, row_number() OVER (ORDER BY views DESC, videoid) AS rank FROM j)
SELECT videoid, views, rank FROM r WHERE rank <= greatest(1, floor((SELECT count(*) FROM videos) * 0.2))
"""


def view_counter_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return eng.view_counter_drift(t.videos, t.playback_events)


VIEW_COUNTER_DRIFT_SQL = """
WITH c AS (
  SELECT videoid, count(DISTINCT event_id) AS counted_views FROM playback_events
  WHERE videoid IS NOT NULL GROUP BY videoid
), j AS (
  SELECT coalesce(v.videoid, c.videoid) AS videoid, v.views::BIGINT AS stored_views,
         coalesce(c.counted_views, 0) AS counted_views
  FROM videos v FULL OUTER JOIN c ON v.videoid = c.videoid
)
SELECT videoid, stored_views, counted_views, counted_views - coalesce(stored_views, 0) AS drift
FROM j WHERE counted_views - coalesce(stored_views, 0) <> 0
"""


def fanout_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return eng.fanout_stats(t.videos, t.comments, t.ratings, t.playback_events)


FANOUT_STATS_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
rels AS (
  SELECT 'video_comments' AS relation, videoid AS p, count(DISTINCT commentid) AS n
    FROM comments WHERE videoid IS NOT NULL GROUP BY videoid
  UNION ALL SELECT 'user_ratings', userid, count(*) FROM cur GROUP BY userid
  UNION ALL SELECT 'user_uploads', userid, count(*) FROM videos WHERE userid IS NOT NULL GROUP BY userid
  UNION ALL SELECT 'video_views', videoid, count(DISTINCT event_id) FROM playback_events
    WHERE videoid IS NOT NULL GROUP BY videoid
), names AS (SELECT unnest(['video_comments', 'user_ratings', 'user_uploads', 'video_views']) AS relation)
SELECT names.relation, count(rels.p) AS parents, coalesce(min(rels.n), 0)::BIGINT AS min_children,
       coalesce(max(rels.n), 0)::BIGINT AS max_children, coalesce(avg(rels.n), 0.0)::DOUBLE AS mean_children
FROM names LEFT JOIN rels USING (relation) GROUP BY names.relation
"""


def rated_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return eng.rated_items(t.ratings, t.videos)


TAG_SET_SQL = "list_sort(list_distinct(list_filter(list_transform(coalesce(tags, []), lambda x: lower(trim(x))), lambda x: x <> '')))"

RATED_ITEMS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT c.videoid, c.userid, c.rating, c.rating_date, {TAG_SET_SQL} AS tags, v.category
FROM cur c JOIN videos v USING (videoid)
"""


def incremental_playback_counters(spark: SparkSession, base_dir: str, cutoff: str = "2024-04-01") -> DataFrame:
    """Stored counters over events ingested before ``cutoff``, then the new
    batch applied on top; see ``clipframe.operators.changes``.  Each folder of
    tables has a store of its own, which later runs find as they left it."""
    from clipframe.operators.changes import apply_counter_batch
    from clipframe.session import work_path

    t = Tables(spark, base_dir)
    ev = t.playback_events
    cut = F.lit(cutoff).cast("timestamp")
    name = hashlib.sha256(f"{base_dir} {cutoff}".encode()).hexdigest()[:16]
    return apply_counter_batch(spark, ev.filter(F.col("ingest_time") < cut), ev.filter(F.col("ingest_time") >= cut),
                               batch_id=f"ingest<{cutoff}", root=work_path(spark, "playback_counters", name))


INCREMENTAL_PLAYBACK_COUNTERS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, videoid, greatest(coalesce(seconds_watched, 0), 0) AS s,
         coalesce(completed, false) AS c
  FROM playback_events WHERE videoid IS NOT NULL
)
SELECT videoid, count(*) AS views, sum(s)::BIGINT AS total_play_time, count(*) FILTER (WHERE c) AS complete_views
FROM ev GROUP BY videoid
"""


def sql_video_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every video in SQL with the service's own functions."""
    register_functions(spark)
    t = Tables(spark, base_dir)
    return spark.sql("""
        SELECT v.videoid, avg_rating(r.rating_counter, r.rating_total) AS avg_rating,
               popularity_score(p.views, r.rating_counter, r.rating_total) AS popularity,
               redact_email_domain(u.email) AS uploader_email, sample_uuid(v.videoid) AS surrogate_id
        FROM {videos} v LEFT JOIN {totals} r ON r.videoid = v.videoid LEFT JOIN {stats} p ON p.videoid = v.videoid
        LEFT JOIN {users} u ON u.userid = v.userid""",
                     videos=t.videos, users=t.users, totals=eng.rating_totals(t.ratings), stats=eng.playback_stats(t.playback_events))


SQL_VIDEO_SCORES_SQL = f"""
WITH r AS ({RATING_TOTALS_SQL}), p AS ({PLAYBACK_STATS_SQL}),
s AS (SELECT v.videoid, coalesce(rating_counter, 0) AS n, coalesce(rating_total, 0) AS total, coalesce(views_, 0) AS views,
             u.email, md5(v.videoid) AS h
      FROM videos v LEFT JOIN r USING (videoid) LEFT JOIN (SELECT videoid, views AS views_ FROM p) p USING (videoid)
      LEFT JOIN users u ON u.userid = v.userid)
SELECT videoid, CASE WHEN n > 0 THEN ((20 * total + n) // (2 * n))::DOUBLE / 10 ELSE 0 END::DOUBLE AS avg_rating,
       CASE WHEN n > 0 AND views > 0 THEN log10(views) * total / n ELSE 0 END::DOUBLE AS popularity,
       CASE WHEN instr(email, '@') > 1 THEN left(email, instr(email, '@')) || 'redacted.com' ELSE email END AS uploader_email,
       h[1:8] || '-' || h[9:12] || '-3' || h[14:16] || '-' || translate(h[17:17], '0123456789abcdef', '89ab89ab89ab89ab')
       || h[18:20] || '-' || h[21:32] AS surrogate_id
FROM s
"""
