"""Catalogue operators: keyword tagging, categorisation, source merging,
normalisation of collector records, feeds and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.functions.ids import name_uuid
from clipframe.functions.text import is_blank, norm_tag
from clipframe.functions.time import as_instant, utc_day
from clipframe.operators.engagement import ranked

# The tag of videos in which no keyword occurs.
DEFAULT_TAG = "database"

# Title categorisation rules, checked in order; the first rule with any of its
# words as a substring of the lower-cased title wins.
CATEGORY_RULES = [
    ("Tutorial", ["tutorial", "how to", "guide", "learn"]),
    ("Demo", ["demo", "example", "walkthrough"]),
    ("Conference", ["conference", "talk", "keynote", "presentation"]),
]
DEFAULT_CATEGORY = "Education"

# ISO-8601 date-time text: a date, 'T' or a space, a time with optional
# fraction, and an optional 'Z' or offset.  A date alone does not qualify.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def keyword_tags(text: Column, keywords: Sequence[str], default: str = DEFAULT_TAG) -> Column:
    """Sorted distinct keywords found as plain substrings of ``text``
    (already lower-cased), spaces as '_' (so 'data modeling' gives
    'data_modeling'); ``[default]`` when none."""
    kws = F.array(*[F.lit(k) for k in keywords])
    found = F.filter(kws, lambda k: F.contains(text, k))
    tags = F.array_sort(F.array_distinct(F.transform(found, lambda k: F.replace(k, F.lit(" "), F.lit("_")))))
    return F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit(default)))


def extract_tags(videos: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Each video's tags derived from keywords in its name and description."""
    text = F.lower(F.concat(F.coalesce("name", F.lit("")), F.lit(" "), F.coalesce("description", F.lit(""))))
    return videos.select("videoid", keyword_tags(text, keywords).alias("tags"))


def category_of(title: Column) -> Column:
    """Category of a title by the first matching keyword rule."""
    t = F.lower(F.coalesce(title, F.lit("")))
    expr = None
    for category, words in CATEGORY_RULES:
        cond = None
        for w in words:
            c = F.contains(t, F.lit(w))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(DEFAULT_CATEGORY)


def categorize_videos(videos: DataFrame) -> DataFrame:
    return videos.select("videoid", category_of(F.col("name")).alias("category"))


# --------------------------------------------------------------------------
# Collector records


def merge_sources(staged: DataFrame) -> DataFrame:
    """One record per external video id: the lowest source_rank, then the
    earliest collected_at text, then source; ``records`` counts the ids's
    records.  Returns every column of the chosen record plus ``records``.

    A grouped ``min`` over a struct led by the priority fields: partial
    aggregation picks a local winner per task before the shuffle.
    """
    rest = [c for c in staged.columns if c not in ("video_id", "source_rank", "collected_at", "source")]
    keyed = staged.filter(~is_blank("video_id"))
    best = keyed.groupBy("video_id").agg(
        F.min(F.struct("source_rank", "collected_at", "source", *rest)).alias("r"),
        F.count(F.lit(1)).alias("records"),
    )
    return best.select("video_id", "r.*", "records").select("video_id", *[c for c in staged.columns if c != "video_id"], "records")


def staged_check(staged: DataFrame) -> Column:
    """First failing catalogue check of a record, NULL when valid."""
    published = F.col("published_at")
    return (
        F.when(is_blank("video_id"), "missing_id")
        .when(is_blank("title"), "missing_title")
        .when(published.isNull() | ~published.rlike(ISO_DATETIME) | F.try_to_timestamp(published).isNull(),
              "bad_published_at")
        .when(is_blank("description") & is_blank("enhanced_description"), "missing_description")
    )


def valid_staged_records(staged: DataFrame) -> DataFrame:
    """Every record with valid flag and first failing reason."""
    reason = staged_check(staged)
    return staged.select("video_id", "source", "source_rank", "collected_at",
                         reason.isNull().alias("valid"), reason.alias("reason"))


def parse_iso_utc(c: Column) -> Column:
    """ISO date-time text to a UTC timestamp (the session runs in UTC)."""
    return F.when(c.rlike(ISO_DATETIME), F.try_to_timestamp(c))


def stable_video_id(external_id: Column) -> Column:
    """A name-based id derived from the external id, so reruns and retried
    tasks give every video the same id."""
    return name_uuid(F.concat(F.lit("video:"), external_id))


def catalog_rows(chosen: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Normalise chosen, valid collector records into catalogue rows."""
    enhanced_ok = ~is_blank("enhanced_description")
    desc = F.when(enhanced_ok, F.col("enhanced_description")).otherwise(F.col("description"))
    text = F.lower(F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit(""))))
    return chosen.select(
        F.col("video_id").alias("youtube_id"),
        stable_video_id(F.col("video_id")).alias("videoid"),
        F.substring("title", 1, 255).alias("name"),
        F.substring(desc, 1, 2000).alias("description"),
        F.replace(F.col("url"), F.lit("watch?v="), F.lit("embed/")).alias("location"),
        F.lit(1).alias("location_type"),
        F.coalesce("thumbnails.maxres", "thumbnails.high", "thumbnails.medium", "thumbnails.default")
        .alias("preview_image_location"),
        parse_iso_utc(F.col("published_at")).alias("added_date"),
        keyword_tags(text, keywords).alias("tags"),
        category_of(F.col("title")).alias("category"),
        F.lit("G").alias("content_rating"),
        F.lit("en").alias("language"),
    )


def build_catalog(staged: DataFrame, keywords: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Validate, merge sources and normalise collector records.

    Returns ``(catalogue, rejected)``; rejected records keep their reason.
    """
    checked = staged.withColumn("reason", staged_check(staged))
    rejected = checked.filter(F.col("reason").isNotNull())
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    return catalog_rows(merge_sources(valid), keywords), rejected


# --------------------------------------------------------------------------
# Feeds and lookups


def latest_videos(videos: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` latest videos overall, with their UTC day."""
    v = videos.filter(F.col("added_date").isNotNull())
    top = ranked(v, [F.col("added_date").desc(), F.col("videoid").asc()], n, "_r").drop("_r")
    return top.select(utc_day("added_date").alias("day"), "added_date", "videoid", "name",
                      "preview_image_location", "userid", "content_rating", "category")


def videos_by_ids(videos: DataFrame, ids: Sequence[str] | None = None,
                  uploaders: Sequence[str] | None = None) -> DataFrame:
    """Point lookups by id list and/or uploader list (exact text).

    Short lists become ``IN`` filters pushed to the Parquet scan; an empty
    list matches nothing.
    """
    out = videos
    if ids is not None:
        out = out.filter(F.col("videoid").isin(sorted(set(ids)))) if ids else out.limit(0)
    if uploaders is not None:
        out = out.filter(F.col("userid").isin(sorted(set(uploaders)))) if uploaders else out.limit(0)
    return out.select("videoid", "userid", "name", "added_date", "category")


def mention_search(videos: DataFrame, term: str) -> DataFrame:
    """Videos whose name or description contains ``term``, ignoring case."""
    t = F.lit(term.lower())
    in_name = F.coalesce(F.contains(F.lower("name"), t), F.lit(False))
    in_desc = F.coalesce(F.contains(F.lower("description"), t), F.lit(False))
    return videos.select("videoid", in_name.alias("in_name"), in_desc.alias("in_description")).filter(
        F.col("in_name") | F.col("in_description"))


def tagged_recent_videos(videos: DataFrame, tags: Sequence[str], as_of, language: str | None = None,
                         days: int = 30) -> DataFrame:
    """Videos carrying every tag of ``tags``, in ``language`` (when given),
    added strictly within ``days`` days before ``as_of``."""
    want = sorted({t.strip().lower() for t in tags})
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    cond = F.col("added_date") > cutoff
    if want:
        have = F.transform("tags", norm_tag)
        cond = cond & F.forall(F.array(*[F.lit(t) for t in want]), lambda t: F.array_contains(have, t))
    if language is not None:
        cond = cond & (F.col("language") == F.lit(language))
    return videos.filter(cond).select("videoid", "name", "language", "added_date")


def as_timestamp(value) -> Column:
    """A timestamp or date literal; a bare date means midnight UTC."""
    return F.lit(value).cast("timestamp")


def videos_added_between(videos: DataFrame, lo, hi, closed: bool = True) -> DataFrame:
    lo_c, hi_c = as_timestamp(lo), as_timestamp(hi)
    upper = F.col("added_date") <= hi_c if closed else F.col("added_date") < hi_c
    return videos.filter((F.col("added_date") >= lo_c) & upper).select("videoid", "added_date")


def video_dates(videos: DataFrame, as_of, recent_days: int = 30) -> DataFrame:
    """Day, epoch milliseconds, age in days and recency of each video."""
    a = F.col("added_date")
    asof = F.lit(as_of).cast("timestamp")
    return videos.select(
        "videoid",
        utc_day(a).alias("added_day"),
        F.unix_millis(as_instant(a)).alias("added_ms"),
        F.datediff(F.to_date(asof), utc_day(a)).cast("int").alias("age_days"),
        F.when(a.isNotNull(), a > asof - F.make_dt_interval(F.lit(recent_days))).alias("recent"),
    )


def user_upload_feed(videos: DataFrame) -> DataFrame:
    """Each uploader's videos newest first (NULL dates last), numbered.

    A hot uploader holds a large share of the catalogue, so positions come
    from a range-partitioned global numbering instead of one window task.
    """
    from clipframe.operators.ordering import row_number_within

    v = videos.filter(F.col("userid").isNotNull()).select(
        "userid", "videoid", "added_date", "name", "preview_image_location")
    numbered = row_number_within(v, ["userid"], [F.col("added_date").desc_nulls_last(), F.col("videoid").asc()])
    return numbered.select("userid", "position", "videoid", "added_date", "name", "preview_image_location")
