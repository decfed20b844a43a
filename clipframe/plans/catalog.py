"""Catalogue and tag jobs over the raw tables.

Each job takes ``(spark, base_dir)`` and returns a DataFrame; jobs that
maintain a service table write it to the shared folder first.  ``*_SQL``
constants state the same results in plain SQL for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.operators import catalog as cat
from clipframe.operators import tags as tg
from clipframe.plans.engagement import TAG_SET_SQL
from clipframe.plans.vectors import OK_VECTORS_CTE
from clipframe.sources.sinks import save_and_reload
from clipframe.sources.tables import Tables

# Reference instant for recency queries over the sample period.
AS_OF = "2024-07-01 00:00:00"


# Words that many of the catalogue's own tags use.
KEYWORDS = ("replica", "shard", "quorum", "ledger", "tombstone", "gossip", "compaction", "partition", "cluster", "schema",
            "stream", "index", "token", "cache", "latency", "ring", "backup", "kernel")


def extract_tags(spark: SparkSession, base_dir: str, keywords=KEYWORDS) -> DataFrame:
    return cat.extract_tags(Tables(spark, base_dir).videos, keywords)


def tag_counter_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags whose stored counter went wrong, for a repair run."""
    t = Tables(spark, base_dir)
    return tg.tag_counter_drift(t.tag_counter_updates, t.videos)


TAG_COUNTER_DRIFT_SQL = f"""
WITH s AS (SELECT lower(trim(tag)) AS tag, sum(delta)::BIGINT AS stored_count
           FROM (SELECT DISTINCT update_id, tag, delta FROM tag_counter_updates) WHERE trim(tag) <> '' GROUP BY 1),
c AS (SELECT tag, count(*) AS n FROM (SELECT unnest({TAG_SET_SQL}) AS tag FROM videos) GROUP BY tag)
SELECT tag, stored_count, coalesce(n, 0) AS counted_videos, coalesce(n, 0) - coalesce(stored_count, 0) AS drift
FROM s FULL JOIN c USING (tag) WHERE coalesce(n, 0) <> coalesce(stored_count, 0)
"""


def search_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the search box offers for each typed prefix; writes the table."""
    return save_and_reload(spark, tg.search_suggestions(Tables(spark, base_dir).videos), "search_suggestions",
                           keys=["prefix"], order=["prefix", "rank"])


SEARCH_SUGGESTIONS_SQL = r"""
WITH t AS (SELECT unnest(list_distinct(flatten(list_transform(
                    list_filter(list_prepend(name, coalesce(tags, [])), lambda x: x IS NOT NULL),
                    lambda x: regexp_extract_all(lower(x), '[\p{L}\p{M}\p{Nd}_]+'))))) AS term FROM videos),
c AS (SELECT term, count(*) AS videos FROM t GROUP BY term HAVING count(*) * 10 >= (SELECT count(*) FROM videos)),
p AS (SELECT term, videos, unnest(list_transform(range(1, length(term) + 1), lambda n: substring(term, 1, n))) AS prefix FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY videos DESC, term) AS rank FROM p)
SELECT prefix, term, videos, rank::INT AS rank FROM r WHERE rank <= 5
"""


def _keyword_sql(text: str) -> str:
    kws = ", ".join(f"'{k}'" for k in KEYWORDS)
    found = f"list_sort(list_distinct(list_transform(list_filter([{kws}], lambda k: contains({text}, k)), " \
            "lambda k: replace(k, ' ', '_'))))"
    return f"CASE WHEN len({found}) > 0 THEN {found} ELSE ['database'] END"


EXTRACT_TAGS_SQL = f"""
SELECT videoid, {_keyword_sql("lower(coalesce(name, '') || ' ' || coalesce(description, ''))")} AS tags
FROM videos
"""


def categorize_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.categorize_videos(Tables(spark, base_dir).videos)


def _category_sql(title: str) -> str:
    t = f"lower(coalesce({title}, ''))"
    parts = []
    for category, words in cat.CATEGORY_RULES:
        cond = " OR ".join(f"contains({t}, '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{category}'")
    return "CASE " + " ".join(parts) + f" ELSE '{cat.DEFAULT_CATEGORY}' END"


CATEGORIZE_VIDEOS_SQL = f"SELECT videoid, {_category_sql('name')} AS category FROM videos"


def tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos per tag; writes the tag counts table."""
    return save_and_reload(spark, tg.tag_counts(Tables(spark, base_dir).videos), "tag_counts", keys=["tag"])


TAG_COUNTS_SQL = f"""
SELECT tag, count(*) AS count FROM (SELECT unnest({TAG_SET_SQL}) AS tag FROM videos) GROUP BY tag
"""


def related_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return tg.related_tags(Tables(spark, base_dir).videos)


RELATED_TAGS_SQL = f"""
WITH vt AS (SELECT videoid, {TAG_SET_SQL} AS tags FROM videos),
t AS (SELECT videoid, unnest(tags) AS tag FROM vt),
co AS (SELECT a.tag AS a, b.tag AS b, count(*) AS co FROM t a JOIN t b ON a.videoid = b.videoid AND a.tag <> b.tag
       GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY co DESC, b) AS rn FROM co),
rel AS (SELECT a AS tag, list_sort(list(b)) AS related_tags FROM r WHERE rn <= 5 GROUP BY a)
SELECT v.tag, coalesce(rel.related_tags, []::VARCHAR[]) AS related_tags
FROM (SELECT DISTINCT tag FROM t) v LEFT JOIN rel USING (tag)
"""


def tag_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tags table (no encoder configured, so tag_vector is NULL)."""
    out = tg.tag_dimension(Tables(spark, base_dir).videos)
    return save_and_reload(spark, out, "tags", keys=["tag"])


TAG_DIMENSION_SQL = f"""
WITH rel AS ({RELATED_TAGS_SQL})
SELECT tag, related_tags,
       CASE WHEN tag IN ('nosql', 'database') THEN 'Technology'
            WHEN tag IN ('tutorial', 'demo', 'introduction', 'getting_started') THEN 'Tutorial'
            WHEN tag IN ('conference', 'talk', 'workshop') THEN 'Event' ELSE 'General' END AS category,
       NULL::FLOAT[] AS tag_vector
FROM rel
"""


def tags_by_letter(spark: SparkSession, base_dir: str) -> DataFrame:
    return tg.tags_by_letter(Tables(spark, base_dir).videos)


TAGS_BY_LETTER_SQL = f"""
SELECT DISTINCT substring(tag, 1, 1) AS first_letter, tag FROM (SELECT unnest({TAG_SET_SQL}) AS tag FROM videos)
"""


def videos_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue keyed by tag; writes the table clustered by tag."""
    out = tg.videos_by_tag(Tables(spark, base_dir).videos)
    return save_and_reload(spark, out, "videos_by_tag", keys=["tag"], order=["tag", "videoid"])


VIDEOS_BY_TAG_SQL = f"""
SELECT unnest({TAG_SET_SQL}) AS tag, videoid, added_date, userid, name, preview_image_location FROM videos
"""


def suggest_tags(spark: SparkSession, base_dir: str, prefix: str = "s", k: int = 5, threshold: float = 0.1) -> DataFrame:
    return tg.suggest_tags(Tables(spark, base_dir).videos, prefix, k, threshold)


SUGGEST_TAGS_SQL = f"""
WITH c AS (SELECT tag, count(*) AS videos FROM (SELECT unnest({TAG_SET_SQL}) AS tag FROM videos) GROUP BY tag),
f AS (SELECT * FROM c WHERE starts_with(tag, 's') AND videos >= 0.1 * (SELECT count(*) FROM videos))
SELECT tag, videos, row_number() OVER (ORDER BY videos DESC, tag) AS rank FROM f
ORDER BY videos DESC, tag LIMIT 5
"""


def tag_collection_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tg.tag_collection_stats(Tables(spark, base_dir).videos)


TAG_COLLECTION_STATS_SQL = f"""
WITH {OK_VECTORS_CTE}
SELECT v.videoid, len({TAG_SET_SQL})::INT AS tag_count, list_min(ok.v) AS feature_min, list_max(ok.v) AS feature_max,
       list_sum(ok.v) AS feature_sum, list_sum(ok.v) / 16 AS feature_avg
FROM videos v LEFT JOIN ok USING (videoid)
"""


def latest_videos(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The home-page feed; writes the table keyed by day, newest first."""
    out = cat.latest_videos(Tables(spark, base_dir).videos, n)
    return save_and_reload(spark, out, "latest_videos", keys=["day"],
                           order=[F.col("day").desc(), F.col("added_date").desc(), F.col("videoid").asc()])


LATEST_VIDEOS_SQL = """
SELECT added_date::DATE AS day, added_date, videoid, name, preview_image_location, userid, content_rating, category
FROM videos WHERE added_date IS NOT NULL ORDER BY added_date DESC, videoid LIMIT 100
"""


def merge_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    m = cat.merge_sources(Tables(spark, base_dir).staged_videos)
    return m.select("video_id", "source", "source_rank", "collected_at", "records")


MERGE_SOURCES_SQL = """
SELECT video_id, arg_min(source, (source_rank, collected_at, source)) AS source,
       min(source_rank) AS source_rank,
       arg_min(collected_at, (source_rank, collected_at, source)) AS collected_at, count(*) AS records
FROM staged_videos WHERE video_id IS NOT NULL AND trim(video_id) <> '' GROUP BY video_id
"""


def valid_staged_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.valid_staged_records(Tables(spark, base_dir).staged_videos)


VALID_STAGED_RECORDS_SQL = """
WITH c AS (
  SELECT video_id, source, source_rank, collected_at,
         CASE WHEN video_id IS NULL OR trim(video_id) = '' THEN 'missing_id'
              WHEN title IS NULL OR trim(title) = '' THEN 'missing_title'
              WHEN published_at IS NULL
                OR NOT regexp_matches(published_at,
                     '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:?\\d{2})?$')
                OR try_cast(replace(replace(published_at, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NULL
                THEN 'bad_published_at'
              WHEN (description IS NULL OR trim(description) = '')
               AND (enhanced_description IS NULL OR trim(enhanced_description) = '') THEN 'missing_description'
         END AS reason
  FROM staged_videos
)
SELECT video_id, source, source_rank, collected_at, reason IS NULL AS valid, reason FROM c
"""


def build_catalog_from_staged(spark: SparkSession, base_dir: str, keywords=KEYWORDS) -> DataFrame:
    """Validate, merge and normalise collector records; writes the videos
    table keyed by videoid and keeps invalid records aside."""
    catalog, rejected = cat.build_catalog(Tables(spark, base_dir).staged_videos, keywords)
    save_and_reload(spark, rejected.select("video_id", "source", "source_rank", "collected_at", "reason"),
                    "staged_rejects")
    return save_and_reload(spark, catalog, "catalog_videos", keys=["videoid"])


def videos_by_ids(spark: SparkSession, base_dir: str, ids=None, uploaders=None) -> DataFrame:
    """Point lookups by id list and/or uploader list; without lists every
    video qualifies.  Lists become IN filters pushed to the Parquet scan."""
    return cat.videos_by_ids(Tables(spark, base_dir).videos, ids, uploaders)


VIDEOS_BY_IDS_SQL = "SELECT videoid, userid, name, added_date, category FROM videos"


def mention_search(spark: SparkSession, base_dir: str, term: str = "Data") -> DataFrame:
    return cat.mention_search(Tables(spark, base_dir).videos, term)


MENTION_SEARCH_SQL = """
SELECT videoid, coalesce(contains(lower(name), 'data'), false) AS in_name,
       coalesce(contains(lower(description), 'data'), false) AS in_description
FROM videos WHERE coalesce(contains(lower(name), 'data'), false) OR coalesce(contains(lower(description), 'data'), false)
"""


def tagged_recent_videos(spark: SparkSession, base_dir: str, tags=("replica",), language: str | None = "en",
                         days: int = 30, as_of: str = AS_OF) -> DataFrame:
    return cat.tagged_recent_videos(Tables(spark, base_dir).videos, tags, as_of, language, days)


TAGGED_RECENT_VIDEOS_SQL = f"""
SELECT videoid, name, language, added_date FROM videos
WHERE list_contains(list_transform(tags, lambda x: lower(trim(x))), 'replica') AND language = 'en'
  AND added_date > TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY
"""


def videos_added_between(spark: SparkSession, base_dir: str, lo: str = "2023-01-01",
                         hi: str = "2023-06-10", closed: bool = True) -> DataFrame:
    return cat.videos_added_between(Tables(spark, base_dir).videos, lo, hi, closed)


VIDEOS_ADDED_BETWEEN_SQL = """
SELECT videoid, added_date FROM videos
WHERE added_date >= TIMESTAMP '2023-01-01' AND added_date <= TIMESTAMP '2023-06-10'
"""


def video_dates(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    return cat.video_dates(Tables(spark, base_dir).videos, as_of)


VIDEO_DATES_SQL = f"""
SELECT videoid, added_date::DATE AS added_day, floor(epoch_us(added_date) / 1000)::BIGINT AS added_ms,
       (DATE '{AS_OF[:10]}' - added_date::DATE)::INT AS age_days,
       CASE WHEN added_date IS NOT NULL THEN added_date > TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY END AS recent
FROM videos
"""


def user_upload_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads per user newest first; writes the table keyed by uploader."""
    out = cat.user_upload_feed(Tables(spark, base_dir).videos)
    return save_and_reload(spark, out, "user_videos", keys=["userid"], order=["userid", "position"])


USER_UPLOAD_FEED_SQL = """
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY added_date DESC NULLS LAST, videoid)::INT AS position,
       videoid, added_date, name, preview_image_location
FROM videos WHERE userid IS NOT NULL
"""
