"""Comment, moderation, activity and masked-export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.operators import activity as act
from clipframe.operators import changes as chg
from clipframe.operators import privacy as prv
from clipframe.sources.sinks import save_and_reload
from clipframe.sources.tables import Tables

# Time of a version-1 id in SQL: 60-bit tick count from its hex fields.
TIMEUUID_SQL = ("make_timestamp((('0x' || substring({c}, 16, 3) || substring({c}, 10, 4) || substring({c}, 1, 8))"
                "::BIGINT - 122192928000000000) // 10)")


def _tu(c: str) -> str:
    return TIMEUUID_SQL.format(c=c)


def comment_feed(spark: SparkSession, base_dir: str, n: int = 10, since=None, until=None) -> DataFrame:
    return act.comment_feed(Tables(spark, base_dir).comments, n, since, until)


COMMENT_FEED_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM comments),
r AS (SELECT *, {_tu('commentid')} AS comment_time,
             row_number() OVER (PARTITION BY videoid ORDER BY {_tu('commentid')} DESC, commentid DESC) AS position
      FROM c)
SELECT videoid, position::INT AS position, commentid, comment_time, userid, comment, sentiment_score
FROM r WHERE position <= 10
"""


def comments_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments keyed by author; writes the table newest first per user."""
    out = act.comments_by_user(Tables(spark, base_dir).comments)
    return save_and_reload(spark, out, "comments_by_user", keys=["userid"],
                           order=["userid", F.col("comment_time").desc()])


COMMENTS_BY_USER_SQL = f"""
SELECT DISTINCT userid, commentid, {_tu('commentid')} AS comment_time, videoid, comment, sentiment_score
FROM comments WHERE userid IS NOT NULL
"""


def current_moderation_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.current_moderation_status(Tables(spark, base_dir).moderation_flags)


CURRENT_MODERATION_STATUS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM moderation_flags)
SELECT contentid, lower(trim(arg_max(status, ({_tu('flagid')}, flagid)))) AS status,
       max({_tu('flagid')}) AS flagged_at, count(*) AS flags, count(reviewer) AS reviewed,
       max(review_date) AS last_review_date
FROM f GROUP BY contentid
"""


def moderation_queue(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    t = Tables(spark, base_dir)
    return act.moderation_queue(t.comments, t.moderation_flags, threshold)


MODERATION_QUEUE_SQL = f"""
WITH c AS (SELECT DISTINCT commentid, sentiment_score FROM comments),
f AS (SELECT DISTINCT * FROM moderation_flags),
l AS (SELECT contentid, arg_max(status, ({_tu('flagid')}, flagid)) AS status,
             arg_max(content_type, ({_tu('flagid')}, flagid)) AS content_type, max({_tu('flagid')}) AS since
      FROM f GROUP BY contentid)
SELECT commentid AS contentid, 'negative_comment' AS reason, 'comment' AS content_type, {_tu('commentid')} AS since
FROM c WHERE sentiment_score < 0.3
UNION ALL
SELECT contentid, 'pending_review', content_type, since FROM l WHERE lower(trim(status)) = 'pending'
"""


def activity_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.activity_timeline(Tables(spark, base_dir).user_activity)


ACTIVITY_TIMELINE_SQL = """
SELECT activity_id, userid, activity_timestamp::DATE AS day, activity_type, activity_timestamp,
       row_number() OVER (PARTITION BY userid, activity_timestamp::DATE
                          ORDER BY activity_type, activity_timestamp DESC, activity_id)::INT AS position
FROM user_activity WHERE userid IS NOT NULL
"""


def failed_login_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed logins per address; writes the login attempts table."""
    out = act.failed_login_counts(Tables(spark, base_dir).user_activity)
    return save_and_reload(spark, out, "login_attempts", keys=["email"])


FAILED_LOGIN_COUNTS_SQL = """
SELECT lower(trim(email)) AS email, count(DISTINCT activity_id) AS failed_attempts,
       max(activity_timestamp) AS last_failed_at
FROM user_activity WHERE activity_type = 'login_failed' AND email IS NOT NULL GROUP BY 1
"""

# Time-to-live policy per activity type, in seconds (0 means never).
ACTIVITY_TTL = {"login": 7 * 86400, "login_failed": 7 * 86400, "search": 30 * 86400, "upload": 0}
EXPIRY_AS_OF = "2024-06-15 00:00:00"


def expire_activity(spark: SparkSession, base_dir: str, policy=None, as_of: str = EXPIRY_AS_OF) -> DataFrame:
    """The activity log under time-to-live policies; writes it without
    expired rows."""
    a = Tables(spark, base_dir).user_activity
    out = chg.expire(a, "activity_timestamp", "activity_type", policy or ACTIVITY_TTL, as_of).select(
        "activity_id", "activity_type", "expires_at", "seconds_left", "expiring_soon")
    return save_and_reload(spark, out, "user_activity_live", keys=["activity_id"])


EXPIRE_ACTIVITY_SQL = f"""
WITH p(t, ttl) AS (VALUES ('login', {7 * 86400}), ('login_failed', {7 * 86400}), ('search', {30 * 86400}),
                          ('upload', 0)),
a AS (SELECT u.*, coalesce(p.ttl, 15552000) AS ttl FROM user_activity u LEFT JOIN p ON u.activity_type = p.t),
e AS (SELECT activity_id, activity_type,
             CASE WHEN ttl > 0 THEN activity_timestamp + to_seconds(ttl) END AS expires_at FROM a)
SELECT activity_id, activity_type, expires_at,
       CASE WHEN expires_at IS NOT NULL
            THEN floor((epoch_us(expires_at) - epoch_us(TIMESTAMP '{EXPIRY_AS_OF}')) / 1000000)::BIGINT END
            AS seconds_left,
       coalesce(floor((epoch_us(expires_at) - epoch_us(TIMESTAMP '{EXPIRY_AS_OF}')) / 1000000) <= 604800, false)
            AS expiring_soon
FROM e WHERE expires_at IS NULL OR expires_at > TIMESTAMP '{EXPIRY_AS_OF}'
"""


def masked_user_export(spark: SparkSession, base_dir: str, unmask: bool = False) -> DataFrame:
    return prv.masked_users(Tables(spark, base_dir).users, unmask)


MASK_INNER_SQL = ("CASE WHEN length(email) <= 2 THEN repeat('*', length(email)) "
                  "ELSE substring(email, 1, 1) || repeat('*', length(email) - 2) || substring(email, length(email), 1)"
                  " END")

MASKED_USER_EXPORT_SQL = f"""
SELECT userid, {MASK_INNER_SQL} AS email,
       CASE WHEN strpos(email, '@') > 1 THEN substring(email, 1, strpos(email, '@')) || 'redacted.com'
            ELSE email END AS email_redacted,
       sha256(email) AS email_hash, firstname, lastname, account_status
FROM users
"""


def masked_payment_export(spark: SparkSession, base_dir: str, unmask: bool = False) -> DataFrame:
    return prv.masked_payments(Tables(spark, base_dir).payment_info, unmask)


MASKED_PAYMENT_EXPORT_SQL = """
SELECT userid, payment_id, CASE WHEN card_number IS NOT NULL THEN '**** **** **** 1234' END AS card_number,
       card_expiry, billing_address
FROM payment_info
"""


def masked_moderation_export(spark: SparkSession, base_dir: str, unmask: bool = False) -> DataFrame:
    return prv.masked_flags(Tables(spark, base_dir).moderation_flags, unmask)


MASKED_MODERATION_EXPORT_SQL = """
SELECT contentid, flagid, content_type, status, repeat('*', length(flagged_reason)) AS flagged_reason,
       reviewer, review_date
FROM moderation_flags
"""


def first_vote_only(spark: SparkSession, base_dir: str) -> DataFrame:
    return chg.first_vote_only(Tables(spark, base_dir).ratings)


FIRST_VOTE_ONLY_SQL = """
SELECT videoid, userid, rating, rating_date,
       row_number() OVER (PARTITION BY videoid, userid ORDER BY rating_date, rating DESC) = 1 AS applied
FROM ratings WHERE rating BETWEEN 1 AND 5
"""


def delete_rating_range(spark: SparkSession, base_dir: str, videos=(), pairs=(), ranges=()) -> DataFrame:
    """Ratings left after deleting whole videos, (videoid, userid) keys and
    [lo, hi) date ranges within a video; with nothing to delete the table
    comes back unchanged, copies included."""
    return chg.delete_ratings(Tables(spark, base_dir).ratings, videos, pairs, ranges)


DELETE_RATING_RANGE_SQL = "SELECT videoid, userid, rating, rating_date FROM ratings"
