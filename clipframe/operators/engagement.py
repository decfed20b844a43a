"""Rating and playback metrics.

Event tables are large and skewed (a hot video draws a tenth of all views, hot
accounts rate heavily), so every metric is a grouped aggregate: Spark computes
partial aggregates before each shuffle, so a hot key never sends its raw rows
to one task.  Copies of an event are removed by grouping on
``(videoid, event_id)`` rather than by a separate distinct, which lets that
first aggregate also pre-combine copies map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipframe.functions.ratings import avg_rating, popularity_score, weighted_rating
from clipframe.functions.text import norm_tag, tag_set
from clipframe.functions.time import utc_day


# --------------------------------------------------------------------------
# Playback events


def counted_events(events: DataFrame) -> DataFrame:
    """One row per event_id with a known video: copies collapse, a NULL or
    negative watch time counts as 0 and a NULL ``completed`` as false.

    Columns: videoid, event_id, userid, event_time, seconds, completed.
    """
    return (
        events.filter(F.col("videoid").isNotNull())
        .groupBy("videoid", "event_id")
        .agg(
            F.max("userid").alias("userid"),
            F.max("event_time").alias("event_time"),
            F.max(F.greatest(F.coalesce(F.col("seconds_watched"), F.lit(0)), F.lit(0))).alias("seconds"),
            F.max(F.coalesce(F.col("completed"), F.lit(False))).alias("completed"),
        )
    )


def playback_stats(events: DataFrame) -> DataFrame:
    """Per video: views, total_play_time, complete_views, unique_viewers.

    Anonymous views (NULL userid) add to views only.
    """
    return counted_events(events).groupBy("videoid").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("seconds").cast("bigint").alias("total_play_time"),
        F.count_if(F.col("completed")).alias("complete_views"),
        F.countDistinct("userid").alias("unique_viewers"),
    )


def playback_counters(events: DataFrame) -> DataFrame:
    """The additive part of ``playback_stats``: views, total_play_time and
    complete_views per video (no distinct viewers, so it merges by sums)."""
    return counted_events(events).groupBy("videoid").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("seconds").cast("bigint").alias("total_play_time"),
        F.count_if(F.col("completed")).alias("complete_views"),
    )


def approx_unique_viewers(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct viewers per (videoid, day) and per videoid over
    all days (day NULL).

    Day rows come from HyperLogLog sketches; the all-days row merges the
    day sketches (sketch union, not a sum of estimates), so the history is
    read once and stored day sketches could be merged again later.
    """
    known = events.filter(F.col("videoid").isNotNull() & F.col("userid").isNotNull())
    daily = known.groupBy("videoid", utc_day("event_time").alias("day")).agg(
        F.hll_sketch_agg("userid", lg_config_k).alias("sketch")
    )
    per_day = daily.select("videoid", "day", F.hll_sketch_estimate("sketch").alias("viewers"))
    overall = daily.groupBy("videoid").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers")
    ).select("videoid", F.lit(None).cast("date").alias("day"), "viewers")
    return per_day.unionByName(overall)


def hourly_engagement(events: DataFrame) -> DataFrame:
    """Per (videoid, day, hour) of event time: views, total_play_time,
    complete_views, unique_viewers and the eight-slot metrics vector
    ``[views, play time, complete views, unique viewers, 0, 0, 0, 0]``."""
    ev = counted_events(events)
    agg = ev.groupBy("videoid", utc_day("event_time").alias("day"), F.hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("seconds").cast("bigint").alias("total_play_time"),
        F.count_if(F.col("completed")).alias("complete_views"),
        F.countDistinct("userid").alias("unique_viewers"),
    )
    slots = [F.col(c).cast("float") for c in ("views", "total_play_time", "complete_views", "unique_viewers")]
    slots += [F.lit(0.0).cast("float")] * 4
    return agg.withColumn("engagement_metrics", F.array(*slots)).select(
        "videoid", "day", F.col("hour").cast("int").alias("hour"), "views", "total_play_time",
        "complete_views", "unique_viewers", "engagement_metrics",
    )


def daily_video_activity(events: DataFrame) -> DataFrame:
    """Views (distinct events) per (day, videoid)."""
    ev = events.filter(F.col("videoid").isNotNull())
    return ev.groupBy(utc_day("event_time").alias("day"), "videoid").agg(
        F.countDistinct("event_id").alias("views")
    )


# --------------------------------------------------------------------------
# Ratings


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("rating").between(1, 5))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each (videoid, userid)'s current vote: the valid row (rating 1 to 5)
    with the latest rating_date, ties by the higher rating.

    A grouped ``max`` over ``(rating_date, rating)``: partial aggregation
    keeps a hot user or video from flooding one task.
    """
    latest = valid_ratings(ratings).groupBy("videoid", "userid").agg(
        F.max(F.struct("rating_date", "rating")).alias("cur")
    )
    return latest.select("videoid", "userid", F.col("cur.rating").alias("rating"),
                         F.col("cur.rating_date").alias("rating_date"))


def rating_totals(ratings: DataFrame) -> DataFrame:
    """rating_counter, rating_total and rounded avg_rating per rated video."""
    cur = current_ratings(ratings)
    totals = cur.groupBy("videoid").agg(
        F.count(F.lit(1)).alias("rating_counter"),
        F.sum("rating").cast("bigint").alias("rating_total"),
    )
    return totals.withColumn("avg_rating", avg_rating("rating_counter", "rating_total"))


def weighted_ratings(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Reputation-weighted mean rating per video (current votes only)."""
    cur = current_ratings(ratings)
    rep = users.select("userid", "reputation")
    joined = cur.join(rep, "userid", "left")
    both = F.col("rating").isNotNull() & F.col("reputation").isNotNull()
    agg = joined.groupBy("videoid").agg(
        F.count(F.lit(1)).alias("rated_rows"),
        F.count_if(both).alias("m"),
        F.sum(F.when(both, F.col("rating") * F.col("reputation"))).alias("s"),
    )
    return agg.select("videoid", "rated_rows",
                      weighted_rating(F.coalesce(F.col("s"), F.lit(0)), "m").alias("weighted_rating"))


def sentiment_summary(comments: DataFrame, negative_below: float = 0.3) -> DataFrame:
    """Per video: distinct comments, scored ones, negative ones and mean
    sentiment (NULL when none is scored)."""
    distinct = comments.groupBy("videoid", "commentid").agg(F.max("sentiment_score").alias("s"))
    return distinct.groupBy("videoid").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count("s").alias("scored"),
        F.count_if(F.col("s") < F.lit(negative_below)).alias("negative"),
        F.avg(F.col("s").cast("double")).alias("avg_sentiment"),
    )


# --------------------------------------------------------------------------
# Metrics that combine catalogue, playback and ratings


def engagement_ratios(videos: DataFrame, stats: DataFrame, totals: DataFrame) -> DataFrame:
    """Unrounded mean rating, seconds per view and completion percentage per
    catalogue video; each NULL when its divisor is 0 or missing."""
    v = videos.select("videoid")
    joined = v.join(stats.select("videoid", "views", "total_play_time", "complete_views"), "videoid", "left")
    joined = joined.join(totals.select("videoid", "rating_counter", "rating_total"), "videoid", "left")
    return joined.select(
        "videoid",
        F.try_divide(F.col("rating_total").cast("double"), F.nullif(F.col("rating_counter"), F.lit(0))).alias("mean_rating"),
        F.try_divide(F.col("total_play_time").cast("double"), F.nullif(F.col("views"), F.lit(0))).alias("seconds_per_view"),
        F.try_divide(F.col("complete_views") * F.lit(100.0), F.nullif(F.col("views"), F.lit(0))).alias("completion_pct"),
    )


def above_average_watch(stats: DataFrame) -> DataFrame:
    """Videos whose seconds per view beat the plain mean over viewed videos.

    The mean is one scalar aggregate, applied as a literal filter."""
    spv = stats.filter(F.col("views") > 0).select(
        "videoid", (F.col("total_play_time").cast("double") / F.col("views")).alias("seconds_per_view")
    )
    mean = spv.agg(F.avg("seconds_per_view")).first()[0]
    if mean is None:
        return spv.withColumn("mean_seconds_per_view", F.lit(None).cast("double")).limit(0)
    return spv.filter(F.col("seconds_per_view") > F.lit(mean)).withColumn(
        "mean_seconds_per_view", F.lit(mean))


def high_performers(videos: DataFrame, stats: DataFrame, totals: DataFrame,
                    min_views: int = 1000, min_mean: float = 4.0) -> DataFrame:
    """Catalogue videos with more than ``min_views`` views and a mean rating
    above ``min_mean``.  Filters run on the per-video aggregates before the
    joins, so only qualifying videos are joined."""
    s = stats.filter(F.col("views") > min_views).select("videoid", "views")
    t = totals.select("videoid", (F.col("rating_total").cast("double") / F.col("rating_counter")).alias("mean_rating"))
    t = t.filter(F.col("mean_rating") > min_mean)
    return videos.select("videoid", "name").join(s, "videoid").join(t, "videoid").select(
        "videoid", "name", "views", "mean_rating")


def ranked(df: DataFrame, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered from 1 (a global top-k:
    Spark plans it as a take-ordered, then numbers at most ``n`` rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, keys: list, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per key in ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most ``n`` rows per key even for a hot key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def popular_videos_by_tag(videos: DataFrame, events: DataFrame, ratings: DataFrame, tag: str,
                          k: int = 10) -> DataFrame:
    """The ``k`` candidates carrying ``tag`` with highest popularity score
    ``log10(views) * rating_total / rating_counter``, ties by videoid.

    The tag filter runs first; events and ratings are semi-joined to the
    candidate videos before aggregation, so only candidate rows are
    aggregated.
    """
    g = tag.strip().lower()
    cands = videos.filter(F.array_contains(F.transform("tags", norm_tag), F.lit(g))).select("videoid", "name")
    ids = cands.select("videoid")
    stats = playback_counters(events.join(ids, "videoid", "left_semi")).select("videoid", "views")
    totals = rating_totals(ratings.join(ids, "videoid", "left_semi")).select(
        "videoid", "rating_counter", "rating_total")
    scored = (
        cands.join(stats, "videoid", "left").join(totals, "videoid", "left")
        .fillna(0, ["views", "rating_counter", "rating_total"])
        .select(
            "videoid", "name", "views",
            avg_rating("rating_counter", "rating_total").alias("avg_rating"),
            popularity_score("views", "rating_counter", "rating_total").alias("popularity"),
        )
    )
    return ranked(scored, [F.col("popularity").desc(), F.col("videoid").asc()], k)


def top_videos_per_category(videos: DataFrame, stats: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most viewed videos of each stored category (exact text)."""
    v = videos.filter(F.col("category").isNotNull()).select("videoid", "category")
    joined = v.join(stats.select("videoid", "views"), "videoid", "left").fillna(0, ["views"])
    top = top_per_group(joined, ["category"], [F.col("views").desc(), F.col("videoid").asc()], n)
    return top.select("category", "rank", "videoid", "views")


def popular_head(videos: DataFrame, stats: DataFrame, share: float = 0.2) -> DataFrame:
    """The first ``max(1, floor(n * share))`` catalogue videos by views
    (0 without events), ties by videoid.

    The head is a share of the whole table, so it is cut from a
    range-partitioned global numbering rather than a single take-ordered
    task; the cut-off count is a scalar aggregate.
    """
    from clipframe.operators.ordering import global_row_number

    joined = videos.select("videoid").join(stats.select("videoid", "views"), "videoid", "left").fillna(0, ["views"])
    n = joined.count()
    m = max(1, int(n * share)) if n else 0
    numbered = global_row_number(joined, [F.col("views").desc(), F.col("videoid").asc()], "rank")
    return numbered.filter(F.col("rank") <= m).select("videoid", "views", F.col("rank").cast("int").alias("rank"))


def view_counter_drift(videos: DataFrame, events: DataFrame) -> DataFrame:
    """Videos whose stored view counter differs from the views recounted
    from playback events."""
    counted = events.filter(F.col("videoid").isNotNull()).groupBy("videoid").agg(
        F.countDistinct("event_id").alias("counted_views"))
    stored = videos.select("videoid", F.col("views").cast("bigint").alias("stored_views"))
    both = stored.join(counted, "videoid", "full_outer")
    drift = F.coalesce(F.col("counted_views"), F.lit(0)) - F.coalesce(F.col("stored_views"), F.lit(0))
    return both.select(
        "videoid", "stored_views", F.coalesce(F.col("counted_views"), F.lit(0)).alias("counted_views"),
        drift.alias("drift"),
    ).filter(F.col("drift") != 0)


def fanout_stats(videos: DataFrame, comments: DataFrame, ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Minimum, maximum and mean children per parent for the one-to-many
    relations (comments per video, current ratings per user, uploads per
    user, views per video), over parents that have children."""

    def rel(name: str, per_parent: DataFrame) -> DataFrame:
        return per_parent.agg(
            F.count(F.lit(1)).alias("parents"),
            F.coalesce(F.min("n"), F.lit(0)).cast("bigint").alias("min_children"),
            F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_children"),
            F.coalesce(F.avg(F.col("n").cast("double")), F.lit(0.0)).alias("mean_children"),
        ).select(F.lit(name).alias("relation"), "*")

    vc = comments.filter(F.col("videoid").isNotNull()).groupBy("videoid").agg(F.countDistinct("commentid").alias("n"))
    ur = current_ratings(ratings).groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    uu = videos.filter(F.col("userid").isNotNull()).groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    vv = events.filter(F.col("videoid").isNotNull()).groupBy("videoid").agg(F.countDistinct("event_id").alias("n"))
    return (
        rel("video_comments", vc).unionByName(rel("user_ratings", ur))
        .unionByName(rel("user_uploads", uu)).unionByName(rel("video_views", vv))
    )


def rated_items(ratings: DataFrame, videos: DataFrame) -> DataFrame:
    """Each current rating of a catalogue video with the video's tag set and
    stored category; ratings of unknown videos drop out."""
    v = videos.select("videoid", tag_set("tags").alias("tags"), "category")
    return current_ratings(ratings).join(v, "videoid").select(
        "videoid", "userid", "rating", "rating_date", "tags", "category")
