"""Vector jobs: exact and approximate similarity search, reduction,
normalisation, preference vectors and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.operators import tags as tg
from clipframe.operators import vectors as vec
from clipframe.session import work_path
from clipframe.sources.tables import Tables

# Default query vector for single-query searches: a fixed direction in the
# 16-wide feature space (the first half positive, the second half negative).
DEFAULT_QUERY = [0.3] * 8 + [-0.2] * 8


def knn_videos(spark: SparkSession, base_dir: str, q=None, metric: str = "cosine", k: int = 10) -> DataFrame:
    return vec.knn(Tables(spark, base_dir).videos, q or DEFAULT_QUERY, k, metric)


_Q_SQL = "[" + ", ".join(str(x) for x in DEFAULT_QUERY) + "]::DOUBLE[]"

OK_VECTORS_CTE = """
ok AS (
  SELECT videoid, category, language, list_transform(content_features, lambda x: x::DOUBLE) AS v FROM videos
  WHERE len(content_features) = 16
    AND len(list_filter(content_features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
)"""


def _cos_sql(a: str, b: str) -> str:
    dot = f"list_sum(list_transform(list_zip({a}, {b}), lambda p: p[1] * p[2]))"
    na = f"sqrt(list_sum(list_transform({a}, lambda x: x * x)))"
    nb = f"sqrt(list_sum(list_transform({b}, lambda x: x * x)))"
    return f"CASE WHEN {na} > 0 AND {nb} > 0 THEN {dot} / ({na} * {nb}) END"


KNN_VIDEOS_SQL = f"""
WITH {OK_VECTORS_CTE},
s AS (SELECT videoid, {_cos_sql('v', _Q_SQL)} AS score FROM ok)
SELECT videoid, score, row_number() OVER (ORDER BY score DESC, videoid)::INT AS rank
FROM s WHERE score IS NOT NULL ORDER BY score DESC, videoid LIMIT 10
"""


def filtered_knn(spark: SparkSession, base_dir: str, q=None, category: str | None = "Tutorial",
                 language: str | None = "en", k: int = 10) -> DataFrame:
    return vec.filtered_knn(Tables(spark, base_dir).videos, q or DEFAULT_QUERY, category, language, k)


FILTERED_KNN_SQL = f"""
WITH {OK_VECTORS_CTE},
s AS (SELECT videoid, {_cos_sql('v', _Q_SQL)} AS score FROM ok WHERE category = 'Tutorial' AND language = 'en')
SELECT videoid, score, row_number() OVER (ORDER BY score DESC, videoid)::INT AS rank
FROM s WHERE score IS NOT NULL ORDER BY score DESC, videoid LIMIT 10
"""


def similar_above(spark: SparkSession, base_dir: str, q=None, threshold: float = 0.7, k: int = 10) -> DataFrame:
    return vec.similar_above(Tables(spark, base_dir).videos, q or DEFAULT_QUERY, threshold, k)


SIMILAR_ABOVE_SQL = f"""
WITH {OK_VECTORS_CTE},
s AS (SELECT videoid, {_cos_sql('v', _Q_SQL)} AS score FROM ok)
SELECT videoid, score, row_number() OVER (ORDER BY score DESC, videoid)::INT AS rank
FROM s WHERE score > 0.7 ORDER BY score DESC, videoid LIMIT 10
"""


def normalize_vectors(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    return vec.normalize_vectors(Tables(spark, base_dir).videos, k)


NORMALIZE_VECTORS_SQL = """
WITH n AS (
  SELECT videoid, content_features AS f,
         CASE WHEN len(content_features) = 16
               AND len(list_filter(content_features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
              THEN sqrt(list_sum(list_transform(content_features, lambda x: x::DOUBLE * x::DOUBLE))) END AS norm
  FROM videos
)
SELECT videoid, CASE WHEN norm > 0 THEN list_transform(f, lambda x: (x::DOUBLE / norm)::FLOAT) END AS vector FROM n
"""


def preference_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return vec.preference_vectors(t.ratings, t.videos)


CURRENT_RATINGS_SQL = """
cur AS (
  SELECT videoid, userid, max_by(rating, (rating_date, rating)) AS rating
  FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY videoid, userid
)"""

PREFERENCE_VECTORS_SQL = f"""
WITH {OK_VECTORS_CTE}, {CURRENT_RATINGS_SQL},
e AS (SELECT c.userid, c.rating, unnest(range(1, 17)) AS i, ok.v FROM cur c JOIN ok USING (videoid)),
s AS (SELECT userid, i, sum(rating * v[i]) / sum(rating) AS x, count(*) AS items FROM e GROUP BY userid, i)
SELECT userid, list(x ORDER BY i) AS vector, any_value(items) AS items FROM s GROUP BY userid
"""


def similar_videos(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Exact five nearest videos of every video, by cosine."""
    return vec.similar_videos(Tables(spark, base_dir).videos, k, exact=True)


SIMILAR_VIDEOS_SQL = f"""
WITH {OK_VECTORS_CTE},
p AS (SELECT a.videoid, b.videoid AS similar_id, {_cos_sql('a.v', 'b.v')} AS score
      FROM ok a JOIN ok b ON a.videoid <> b.videoid),
r AS (SELECT *, row_number() OVER (PARTITION BY videoid ORDER BY score DESC, similar_id) AS rank
      FROM p WHERE score IS NOT NULL)
SELECT videoid, similar_id, score, rank::INT AS rank FROM r WHERE rank <= 5
"""


def ann_video_neighbours(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Approximate ten nearest neighbours of every video: the probed cells
    of the inverted file only, scores exact."""
    out = vec.similar_videos(Tables(spark, base_dir).videos, k, exact=False)
    return out.withColumnRenamed("similar_id", "neighbour_id")


def content_recs(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, base_dir)
    return vec.content_recs(t.ratings, t.videos, k)


CONTENT_RECS_SQL = f"""
WITH {OK_VECTORS_CTE}, {CURRENT_RATINGS_SQL},
e AS (SELECT c.userid, c.rating, unnest(range(1, 17)) AS i, ok.v FROM cur c JOIN ok USING (videoid)),
s AS (SELECT userid, i, sum(rating * v[i]) / sum(rating) AS x FROM e GROUP BY userid, i),
u AS (SELECT userid, list(x ORDER BY i) AS uv FROM s GROUP BY userid),
seen AS (SELECT DISTINCT userid, videoid FROM ratings WHERE rating BETWEEN 1 AND 5),
p AS (SELECT u.userid, ok.videoid, {_cos_sql('u.uv', 'ok.v')} AS score FROM u, ok
      WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.userid = u.userid AND seen.videoid = ok.videoid)),
r AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY score DESC, videoid) AS rank
      FROM p WHERE score IS NOT NULL)
SELECT userid, videoid, score, rank::INT AS rank FROM r WHERE rank <= 10
"""


def reduce_vectors_pca(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Principal-component coordinates; saves the fitted mean and
    components in the shared folder."""
    return vec.reduce_pca(spark, Tables(spark, base_dir).videos, k, model_dir=work_path(spark, "models", "pca"))


def embed_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description, tag-name and preference-text embeddings with the
    built-in hashing encoder (any callable encoder can stand in)."""
    from pyspark.sql import functions as F

    from clipframe.operators.recommend import preference_text

    t = Tables(spark, base_dir)
    enc = vec.HashingEncoder(vec.WIDTH)
    desc = vec.embed(t.videos.select(F.col("videoid").alias("id"), F.col("description").alias("text")),
                     "text", enc).select(F.lit("description").alias("kind"), "id", "embedding")
    tags = vec.embed(tg.video_tags(t.videos).select(F.col("tag").alias("id"), F.col("tag").alias("text")).distinct(),
                     "text", enc).select(F.lit("tag").alias("kind"), "id", "embedding")
    prefs = vec.embed(preference_text(t.ratings, t.videos, t.users).select(F.col("userid").alias("id"), "text"),
                      "text", enc).select(F.lit("preference").alias("kind"), "id", "embedding")
    return desc.unionByName(tags).unionByName(prefs)


def semantic_search(spark: SparkSession, base_dir: str, text: str = "data modeling for replicas",
                    k: int = 10) -> DataFrame:
    return vec.semantic_search(Tables(spark, base_dir).videos, text, vec.HashingEncoder(vec.WIDTH), k)
