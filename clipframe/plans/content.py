"""Collector-record, document and keyword-search jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clipframe.operators import documents as doc
from clipframe.operators import engagement as eng
from clipframe.operators import exports as ex
from clipframe.operators import search as srch
from clipframe.operators import transcripts as tr
from clipframe.plans.engagement import PLAYBACK_STATS_SQL, RATING_TOTALS_SQL
from clipframe.session import table_path
from clipframe.sources.sinks import save_and_reload
from clipframe.sources.tables import Tables, table_location


def _chosen(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.chosen_records(Tables(spark, base_dir).staged_videos)


def transcript_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.transcript_coverage(_chosen(spark, base_dir))


CHOSEN_CTE = """
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY source_rank, collected_at, source) AS rn
    FROM staged_videos WHERE video_id IS NOT NULL AND trim(video_id) <> '') WHERE rn = 1
)"""

TRANSCRIPT_COVERAGE_SQL = f"""
WITH {CHOSEN_CTE}
SELECT count(*) AS total,
       count(*) FILTER (WHERE transcript.available) AS with_transcript,
       count(*) FILTER (WHERE NOT coalesce(transcript.available, false)) AS without_transcript,
       count(*) FILTER (WHERE transcript.available AND transcript.is_generated) AS generated,
       count(*) FILTER (WHERE transcript.available AND NOT transcript.is_generated) AS manual,
       count(*) FILTER (WHERE NOT coalesce(transcript.available, false) AND transcript.error_type = 'disabled')
         AS disabled,
       count(*) FILTER (WHERE NOT coalesce(transcript.available, false) AND transcript.error_type = 'blocked')
         AS blocked,
       count(*) FILTER (WHERE NOT coalesce(transcript.available, false) AND transcript.error_type = 'unknown')
         AS unknown
FROM chosen
"""


def best_transcript(spark: SparkSession, base_dir: str, languages=("en",)) -> DataFrame:
    return tr.best_transcript(_chosen(spark, base_dir), languages)


BEST_TRANSCRIPT_SQL = f"""
WITH {CHOSEN_CTE},
t AS (SELECT video_id, unnest(tracks) AS tr, unnest(range(1, len(tracks) + 1)) AS position
      FROM chosen WHERE len(tracks) > 0),
k AS (SELECT video_id, tr, position,
             CASE WHEN tr.is_generated = false AND tr.language_code = 'en' THEN 0
                  WHEN tr.is_generated = true AND tr.language_code = 'en' THEN 1 ELSE 2 END AS tier FROM t)
SELECT video_id, arg_min(tr.language_code, (tier, position)) AS language_code,
       arg_min(tr.is_generated, (tier, position)) AS is_generated, arg_min(position, (tier, position))::INT AS position
FROM k GROUP BY video_id
"""


def assemble_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.assemble_transcripts(_chosen(spark, base_dir))


ASSEMBLE_TRANSCRIPTS_SQL = f"""
WITH {CHOSEN_CTE},
s AS (SELECT video_id, list_sort(list_transform(transcript.segments, lambda x, i: {{'start': x.start, 'i': i,
        'duration': x.duration, 'text': x.text}})) AS segs
      FROM chosen WHERE transcript.available AND len(transcript.segments) > 0),
o AS (SELECT video_id, list_transform(segs, lambda x: {{'start': x.start, 'duration': x.duration, 'text': x.text}})
        AS segments FROM s)
SELECT video_id, array_to_string(list_transform(segments, lambda x: x.text), ' ') AS text, segments,
       len(segments)::INT AS segment_count, list_max(list_transform(segments, lambda x: x.start + x.duration))
       AS end_seconds
FROM o
"""


def truncate_transcripts(spark: SparkSession, base_dir: str, n: int = 6000) -> DataFrame:
    return tr.truncate_transcripts(Tables(spark, base_dir).staged_videos, n)


def pending_enrichment(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    return tr.pending_enrichment(_chosen(spark, base_dir), limit)


PENDING_ENRICHMENT_SQL = f"""
WITH {CHOSEN_CTE}
SELECT video_id, len(regexp_extract_all(transcript.text, '[^\\s\\x{{a0}}\\x{{3000}}]+'))::INT AS transcript_words
FROM chosen
WHERE transcript.available AND trim(transcript.text) <> ''
  AND (enhanced_description IS NULL OR trim(enhanced_description) = '')
"""


def enrich_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptions for pending records from the built-in extractive
    generator (a caller passes its own model to the operator)."""
    gen = tr.ExtractiveGenerator()
    return tr.enrich_descriptions(_chosen(spark, base_dir), gen, gen.name, generated_at="2024-07-01T00:00:00Z")


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return doc.video_documents(t.videos, eng.playback_stats(t.playback_events), eng.rating_totals(t.ratings))


def load_video_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested video documents (stats and ratings as objects, the vector as
    ``$vector``); written as JSON documents without their null fields."""
    docs = _documents(spark, base_dir)
    (docs.repartition("_id").write.mode("overwrite").option("ignoreNullFields", True)
     .json(table_path(spark, "video_documents")))
    return docs


def find_documents_by_ratio(spark: SparkSession, base_dir: str, tag: str = "tutorial", ratio: float = 0.75,
                            limit: int = 20) -> DataFrame:
    return doc.find_documents_by_ratio(_documents(spark, base_dir), tag, ratio, limit)


FIND_DOCUMENTS_BY_RATIO_SQL = """
WITH ev AS (SELECT DISTINCT event_id, videoid, coalesce(completed, false) AS c FROM playback_events
            WHERE videoid IS NOT NULL),
st AS (SELECT videoid, count(*) AS views, count(*) FILTER (WHERE c) AS cv FROM ev GROUP BY videoid)
SELECT v.videoid AS _id, v.name, st.views, st.cv::DOUBLE / st.views AS completion
FROM videos v JOIN st USING (videoid)
WHERE list_contains(v.tags, 'tutorial') AND st.cv::DOUBLE / st.views >= 0.75
ORDER BY st.views DESC, _id LIMIT 20
"""


DOCUMENT_QUERIES = (
    doc.DocumentQuery("watched", [doc.Condition("stats.views", ">", 1000)], "stats.views"),
    doc.DocumentQuery("well_rated", [doc.Condition("ratings.rating_total", ">", 4.0, over="ratings.rating_counter")], "stats.views"),
    doc.DocumentQuery("tagged", [doc.Condition("tags", "holds", "tutorial")], "added_date", limit=10),
)


def query_documents(spark: SparkSession, base_dir: str, queries=DOCUMENT_QUERIES) -> DataFrame:
    """Answer the caller's queries over the nested video documents."""
    return doc.query_documents(save_and_reload(spark, _documents(spark, base_dir), "queried_documents"), queries)


QUERY_DOCUMENTS_SQL = f"""
WITH d AS (SELECT v.videoid AS _id, v.name, v.added_date, v.tags, p.views AS watched, r.rating_total, r.rating_counter
           FROM videos v LEFT JOIN ({PLAYBACK_STATS_SQL}) p USING (videoid) LEFT JOIN ({RATING_TOTALS_SQL}) r USING (videoid)),
t AS (SELECT row_number() OVER (ORDER BY added_date DESC NULLS LAST, _id) AS position, _id, name FROM d WHERE list_contains(tags, 'tutorial'))
SELECT 'watched' AS query, (row_number() OVER (ORDER BY watched DESC NULLS LAST, _id))::INT AS position, _id, name FROM d WHERE watched > 1000
UNION ALL
SELECT 'well_rated', (row_number() OVER (ORDER BY watched DESC NULLS LAST, _id))::INT, _id, name FROM d WHERE rating_total / rating_counter > 4.0
UNION ALL
SELECT 'tagged', position::INT, _id, name FROM t WHERE position <= 10
"""


def user_upload_documents(spark: SparkSession, base_dir: str, cap: int | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return doc.user_upload_documents(t.users, t.videos, cap)


USER_UPLOAD_DOCUMENTS_SQL = """
SELECT u.userid, u.email,
       coalesce((SELECT list({'videoid': v.videoid, 'name': v.name, 'added_date': v.added_date}
                             ORDER BY v.added_date DESC NULLS LAST, v.videoid)
                 FROM videos v WHERE v.userid = u.userid), []) AS uploads,
       (SELECT count(*) FROM videos v WHERE v.userid = u.userid)::INT AS upload_count
FROM users u
"""


def videos_as_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return doc.rows_to_json(Tables(spark, base_dir).videos)


def term_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyword index; writes it keyed by term."""
    out = srch.term_index(Tables(spark, base_dir).videos)
    return save_and_reload(spark, out, "term_index", keys=["term"], order=["term", "videoid"])


def keyword_search(spark: SparkSession, base_dir: str, query: str = "replica data modeling", k: int = 10) -> DataFrame:
    """BM25 over the keyword index of the catalogue."""
    v = Tables(spark, base_dir).videos
    return srch.bm25_search(v, srch.term_index(v), query, k)


def more_like_this(spark: SparkSession, base_dir: str, m: int = 10, k: int = 5) -> DataFrame:
    """Similar videos for every video, over the keyword index."""
    v = Tables(spark, base_dir).videos
    return srch.more_like_this(v, srch.term_index(v), None, m, k)


def load_document_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, comments, tags and ratings as JSON documents, written with one
    folder per collection."""
    t = Tables(spark, base_dir)
    return save_and_reload(spark, ex.document_collections(t.users, t.comments, t.videos, t.ratings), "collections",
                           partition_by=["collection"])


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the collected videos as documents, skipping those that an
    earlier run over the same table wrote, and list them all."""
    source = hashlib.sha1(table_location(base_dir, "staged_videos").encode()).hexdigest()[:12]
    return ex.export_documents(spark, Tables(spark, base_dir).staged_videos, table_path(spark, f"documents-{source}"))


DOCUMENT_MANIFEST_SQL = f"""
WITH {CHOSEN_CTE}
SELECT video_id, title, published_at, coalesce(transcript.available, false) AS has_transcript, video_id || '.json' AS file
FROM chosen
"""
