"""Invented engagement for a given catalogue, drawn from declared
distributions.

Every draw is a hash of the seed and the row's own keys, so the same seed and
tables give the same rows however they are split or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.operators.ordering import global_row_number

RATING_WEIGHTS = (2, 3, 10, 35, 50)  # of ratings 1 to 5
PER_USER = (5, 30)
COMMENTS = ("Great explanation.", "Could you share the slides?", "This helped a lot.", "The audio is too quiet.")


def below(n: Column | int, *keys) -> Column:
    """An even draw from 0 to ``n - 1``, set by ``keys``."""
    return F.pmod(F.xxhash64(*keys), n if isinstance(n, Column) else F.lit(n))


def chance(*keys) -> Column:
    """An even draw from 0 to below 1, set by ``keys``."""
    return below(1 << 40, *keys) / F.lit(float(1 << 40))


def synthetic_ratings(users: DataFrame, videos: DataFrame, seed: int, keep: float = 0.35, end: str = "2024-07-01",
                      per_user: Sequence[int] = PER_USER, weights: Sequence[float] = RATING_WEIGHTS) -> DataFrame:
    """Each user draws between ``per_user`` distinct videos, and each of them
    is rated with probability ``keep``, within the year before ``end``.

    The videos are drawn as row numbers (Floyd's sampling: every set of n is
    equally likely), so only drawn pairs are ever made.
    """
    ids = videos.select("videoid").dropna().distinct()
    numbered = global_row_number(ids, [F.col("videoid").asc()], "number")
    size = ids.count()
    low, high = per_user
    people = users.select("userid").dropna().distinct()
    wanted = F.least(F.lit(low) + below(high - low + 1, F.lit(seed), F.lit("n"), "userid"), F.lit(size)).cast("long")

    def draw(chosen: Column, last: Column) -> Column:
        pick = below(last, F.lit(seed), F.lit("video"), "userid", last) + 1
        return F.array_append(chosen, F.when(F.array_contains(chosen, pick), last).otherwise(pick))

    steps = F.when(F.col("n") > 0, F.sequence(F.lit(size) - F.col("n") + 1, F.lit(size).cast("long"))).otherwise(
        F.array().cast("array<bigint>"))
    drawn = people.withColumn("n", wanted).select(
        "userid", F.explode(F.aggregate(steps, F.array().cast("array<bigint>"), draw)).alias("number"))
    pairs = drawn.join(numbered, "number").filter(chance(F.lit(seed), F.lit("keep"), "userid", "videoid") < keep)
    total, over, rating = float(sum(weights)), 0.0, F.lit(1)
    for weight in weights[:-1]:
        over += weight
        rating = rating + (F.col("_draw") >= over / total).cast("int")
    seconds = below(365 * 86_400, F.lit(seed), F.lit("date"), "userid", "videoid") + 1
    return pairs.withColumn("_draw", chance(F.lit(seed), F.lit("rating"), "userid", "videoid")).select(
        "videoid", "userid", rating.alias("rating"),
        F.timestamp_seconds(F.unix_timestamp(F.lit(end).cast("timestamp")) - seconds).alias("rating_date"))


def synthetic_comments(ratings: DataFrame, totals: DataFrame, seed: int, keep: float = 0.2) -> DataFrame:
    """Comments by some of the raters.  Videos with more ratings than the
    average weigh three to one."""
    mean = totals.agg(F.avg("rating_counter")).first()[0] or 0.0
    weight = F.when(F.col("rating_counter") > mean, 3.0).otherwise(1.0)
    said = ratings.join(totals.select("videoid", "rating_counter"), "videoid").filter(
        chance(F.lit(seed), F.lit("comment"), "userid", "videoid") < weight * keep)
    text = F.element_at(F.array(*map(F.lit, COMMENTS)), (below(len(COMMENTS), F.lit(seed), F.lit("text"), "userid", "videoid") + 1).cast("int"))
    return said.select("videoid", "userid", text.alias("comment"), F.col("rating_date").alias("comment_time"))


def synthetic_playback(videos: DataFrame, seed: int, shape: float = 1.2, least: int = 10) -> DataFrame:
    """Playback statistics with heavy-tailed (Pareto) views."""
    ids = videos.select("videoid").dropna().distinct()
    views = F.floor(F.lit(float(least)) * F.pow(1 - chance(F.lit(seed), F.lit("views"), "videoid"), F.lit(-1 / shape)))
    watched = F.floor(views * (30 + below(570, F.lit(seed), F.lit("seconds"), "videoid")))
    complete = F.floor(views * (0.1 + 0.8 * chance(F.lit(seed), F.lit("complete"), "videoid")))
    return ids.select("videoid", views.alias("views"), watched.alias("total_play_time"), complete.alias("complete_views"))
