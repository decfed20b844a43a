"""Vector search, reduction and embeddings over ``array<float>`` features.

Single-query searches are a scan plus a top-k (Spark's take-ordered).  Searches
for many queries at once (every video's neighbours, every user's
recommendations) use an inverted file (Jegou et al., 2011): KMeans cells over
unit vectors, each query visits its most promising cells first, and the exact
variant then visits every other cell whose score upper bound can still beat
the query's current k-th score, so results are exact without comparing all
pairs.  The approximate variant stops after the probed cells.

Upper bounds for a cell with centroid ``c`` and radius ``r``:
``q.x <= q.c + |q| r``, and ``q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2`` with
``|q - x| >= |q - c| - r``.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.functions import vectors as vf
from clipframe.operators.engagement import current_ratings, ranked, top_per_group
from clipframe.session import ensure_checkpoint_dir

WIDTH = 16
# Many-query searches: most items and queries of one task, and how many tasks
# to make of smaller inputs.
ITEM_PART = 1_048_576
QUERY_PART = 32_768
PARTS = 24


def ok_vectors(videos: DataFrame, col: str = "content_features", width: int = WIDTH) -> DataFrame:
    """Videos whose vector validates 'ok', with its norm."""
    ok = videos.filter(vf.vector_status(col, width) == "ok")
    return ok.select("videoid", F.col(col).alias("vec"), vf.norm(col, width).alias("norm"))


# --------------------------------------------------------------------------
# Single-query search


def score_against(videos: DataFrame, q: Sequence[float], metric: str = "cosine", col: str = "content_features",
                  width: int = WIDTH) -> DataFrame:
    """(videoid, score) of every 'ok' video against query ``q``; cosine rows
    with a zero norm are dropped."""
    ok = ok_vectors(videos, col, width)
    if metric == "cosine":
        s = vf.cosine_const("vec", q, F.col("norm"))
    elif metric == "dot":
        s = vf.dot_const("vec", q)
    elif metric == "euclidean":
        s = vf.euclidean_const("vec", q)
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return ok.select("videoid", s.alias("score")).filter(F.col("score").isNotNull())


def knn(videos: DataFrame, q: Sequence[float], k: int = 10, metric: str = "cosine") -> DataFrame:
    """Exact top ``k`` by cosine or dot (highest) or euclidean (smallest)."""
    scored = score_against(videos, q, metric)
    primary = F.col("score").asc() if metric == "euclidean" else F.col("score").desc()
    return ranked(scored, [primary, F.col("videoid").asc()], k)


def filtered_knn(videos: DataFrame, q: Sequence[float], category: str | None = None,
                 language: str | None = None, k: int = 10) -> DataFrame:
    """Filter on exact category and language first, then rank by cosine."""
    v = videos
    if category is not None:
        v = v.filter(F.col("category") == F.lit(category))
    if language is not None:
        v = v.filter(F.col("language") == F.lit(language))
    return knn(v, q, k, "cosine")


def similar_above(videos: DataFrame, q: Sequence[float], threshold: float = 0.7, k: int = 10) -> DataFrame:
    scored = score_against(videos, q, "cosine").filter(F.col("score") > threshold)
    return ranked(scored, [F.col("score").desc(), F.col("videoid").asc()], k)


def normalize_vectors(videos: DataFrame, k: int | None = None, width: int = WIDTH) -> DataFrame:
    """First ``k`` elements scaled to unit length (float); NULL when the
    vector is not 'ok' or its norm is 0."""
    m = width if k is None or k >= width else k
    ok = vf.vector_status("content_features", width) == "ok"
    n = vf.norm(F.slice("content_features", 1, m), m)
    unit = F.array(*[(F.get("content_features", i).cast("double") / n).cast("float") for i in range(m)])
    return videos.select("videoid", F.when(ok & (n > 0), unit).alias("vector"))


# --------------------------------------------------------------------------
# Preference vectors


def preference_vectors(ratings: DataFrame, videos: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per user: ``sum(r * v) / sum(r)`` over current ratings of 'ok'
    videos, element-wise in double, and the number of such ratings."""
    cur = current_ratings(ratings)
    ok = ok_vectors(videos).select("videoid", "vec")
    j = cur.join(ok, "videoid")
    sums = [F.sum(F.col("rating") * F.get("vec", i).cast("double")).alias(f"s{i}") for i in range(width)]
    agg = j.groupBy("userid").agg(F.sum("rating").alias("w"), F.count(F.lit(1)).alias("items"), *sums)
    return agg.select("userid", F.array(*[F.col(f"s{i}") / F.col("w") for i in range(width)]).alias("vector"), "items")


# --------------------------------------------------------------------------
# Many-query search with an inverted file


def _unit(df: DataFrame, id_col: str, vec_col: str, width: int) -> DataFrame:
    n = vf.norm(vec_col, width)
    unit = F.array(*[F.get(vec_col, i).cast("double") / n for i in range(width)])
    return df.select(F.col(id_col).alias("id"), F.when(n > 0, unit).alias("u")).filter(F.col("u").isNotNull())


class CellIndex:
    """KMeans cells over item vectors: centroids, radii, sizes and each
    item's cell.  ``items`` has (id, u) with whole-number ids."""

    def __init__(self, items: DataFrame, width: int, cells: int | None = None, seed: int = 7,
                 max_cells: int = 4096, train_rows: int = 50_000):
        from pyspark.ml.clustering import KMeans
        from pyspark.ml.functions import array_to_vector

        self.width = width
        ensure_checkpoint_dir(items.sparkSession)
        feats = items.select("id", "u").checkpoint().withColumn("features", array_to_vector("u"))
        self.count = n = feats.count()
        self.centroids, self.radii, self.sizes, self.longest = np.zeros((0, width)), np.zeros(0), np.zeros(0), 0.0
        self.items = feats.select("id", "u", F.lit(0).alias("cell"))
        if not n:
            return
        c = max(1, min(cells or min(max_cells, int(round(math.sqrt(n)))), n))
        # The centroids only steer which cells are visited first; every
        # bound holds for any centroids, so they are trained on a bounded
        # sample (a fixed seed keeps reruns identical).
        train = feats if n <= train_rows else feats.sample(False, min(1.0, 2.0 * train_rows / n), seed)
        model = KMeans(k=c, seed=seed, maxIter=10, initSteps=2).fit(train)
        self.centroids = np.array([np.asarray(x, dtype=float) for x in model.clusterCenters()])
        self.items = model.transform(feats).select("id", "u", F.col("prediction").alias("cell")).checkpoint()
        cent = items.sparkSession.createDataFrame(
            [(i, [float(x) for x in row]) for i, row in enumerate(self.centroids)], "cell int, cu array<double>")
        square = lambda f: sum((f(i) ** 2 for i in range(1, width)), f(0) ** 2)
        with_d = self.items.join(F.broadcast(cent), "cell").select(
            "cell", F.sqrt(square(lambda i: F.get("u", i) - F.get("cu", i))).alias("d"),
            F.sqrt(square(lambda i: F.get("u", i))).alias("length"))
        found = {r["cell"]: r for r in with_d.groupBy("cell").agg(
            F.max("d").alias("r"), F.count("*").alias("n"), F.max("length").alias("length")).collect()}
        self.radii = np.array([found[i]["r"] if i in found else 0.0 for i in range(len(self.centroids))])
        self.sizes = np.array([found[i]["n"] if i in found else 0 for i in range(len(self.centroids))])
        self.longest = max(r["length"] for r in found.values())

    def search(self, queries: DataFrame, k: int, probes: int, exact: bool = True,
               exclude: DataFrame | None = None) -> DataFrame:
        """(qid, id, score, rank): each query's ``k`` items of largest inner
        product, ties by id, without the (qid, id) pairs of ``exclude``.

        Queries and items are each packed once into blocks of bounded size.  One
        task multiplies a block of each as matrices and returns only its best, so
        neither scored pairs nor copies of the vectors are ever stored.
        """
        queries = queries.select("qid", "u")
        n = queries.count()
        across = max(1, math.ceil(self.count / ITEM_PART))
        down = max(1, math.ceil(n / QUERY_PART), min(math.ceil(PARTS / across), math.ceil(n / 2048)))
        asked = queries.withColumn("id", F.lit(None).cast("long"))
        if exclude is not None:
            asked = asked.unionByName(exclude.select("qid", "id"), allowMissingColumns=True)
        width = self.width

        def of_queries(t: pa.Table) -> list[np.ndarray]:
            asks = t.column("id").is_null()
            q, out = t.filter(asks), t.filter(pc.invert(asks))
            return [q.column("qid").to_numpy(), _matrix(q, width), out.column("qid").to_numpy(), out.column("id").to_numpy()]

        def of_items(t: pa.Table) -> list[np.ndarray]:
            return [t.column("id").to_numpy(), _matrix(t, width), t.column("cell").to_numpy()]

        asks = _blocks(asked, "qid", down, of_queries, ["qid", "q", "out_qid", "out_id"])
        offers = _blocks(self.items.withColumn("id", F.col("id").cast("long")), "id", across, of_items, ["id", "x", "cell"])
        cells = queries.sparkSession.sparkContext.broadcast((self.centroids, self.radii, self.sizes, self.longest))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    read = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                    for qid, item, score in best_products(
                            read("qid", np.int64), read("q", float).reshape(-1, width), read("id", np.int64),
                            read("x", float).reshape(-1, width), read("cell", np.int32),
                            (read("out_qid", np.int64), read("out_id", np.int64)), *cells.value, k, probes, exact):
                        yield pa.RecordBatch.from_arrays([pa.array(qid), pa.array(item), pa.array(score)], ["qid", "id", "score"])

        # A plain Cartesian product reads the blocks where they are stored, without a shuffle.
        found = asks.crossJoin(offers.hint("shuffle_replicate_nl")).mapInArrow(run, "qid long, id long, score double")
        return top_per_group(found, ["qid"], [F.col("score").desc(), F.col("id").asc()], k)


def _matrix(t: pa.Table, width: int) -> np.ndarray:
    return t.column("u").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(df: DataFrame, key: str, parts: int, arrays: Callable[[pa.Table], list[np.ndarray]],
            names: list[str]) -> DataFrame:
    """The rows dealt into ``parts`` blocks by ``key``, each stored as one row of
    ``arrays`` in binary form."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays(pa.Table.from_batches(held))],
                                             names)

    dealt = df.repartitionById(parts, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
    return dealt.mapInArrow(pack, ", ".join(f"{name} binary" for name in names)).checkpoint()


def best_products(qids: np.ndarray, queries: np.ndarray, ids: np.ndarray, items: np.ndarray, cell: np.ndarray,
                  exclude: tuple[np.ndarray, np.ndarray], centroids: np.ndarray, radii: np.ndarray, sizes: np.ndarray,
                  longest: float, k: int, probes: int, exact: bool,
                  rows: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, item ids and inner products of each query's best ``k`` items.

    Each query visits its ``probes`` most promising cells, and more until they
    hold ``k`` items; if ``exact``, then every other cell whose bound reaches
    its k-th product.  Products are screened in single precision, with room
    for its rounding, and those that may win are computed in double.
    """
    if not len(qids) or not len(ids):
        return
    order = np.lexsort((ids, cell))
    ids, items, cell = ids[order], items[order], cell[order]
    present, starts = np.unique(cell, return_index=True)
    ends = np.append(starts[1:], len(cell))
    small = items.astype(np.float32)
    # Queries that favour the same cell go together, as they need and skip the same cells.
    favour = np.concatenate([np.argmax(queries[i:i + rows] @ centroids.T, axis=1) for i in range(0, len(qids), rows)])
    together = np.argsort(favour, kind="stable")
    qids, queries = qids[together], queries[together]
    # Excluded pairs by query row and item position, in order of position.
    by_q, by_id = np.argsort(qids), np.argsort(ids)
    out_q, out_i = (np.minimum(np.searchsorted(a, v, sorter=s), len(a) - 1) for a, v, s in (
        (qids, exclude[0], by_q), (ids, exclude[1], by_id)))
    out_q, out_i = by_q[out_q], by_id[out_i]
    known = (qids[out_q] == exclude[0]) & (ids[out_i] == exclude[1])
    out_q, out_i = out_q[known], out_i[known]

    for first in range(0, len(qids), rows):
        q = queries[first:first + rows]
        q_small, length = q.astype(np.float32), np.sqrt((q * q).sum(1))
        slack = (items.shape[1] + 4) * 2.0 ** -22 * length * longest
        best, which = np.full((len(q), k), -np.inf), np.full((len(q), k), np.iinfo(np.int64).max)
        mine = (out_q >= first) & (out_q < first + len(q))
        skip_q, skip_i = out_q[mine] - first, out_i[mine]
        by_item = np.argsort(skip_i, kind="stable")
        skip_q, skip_i = skip_q[by_item], skip_i[by_item]

        products = centroids @ q.T
        distance = np.sqrt(np.maximum((centroids ** 2).sum(1)[:, None] + length ** 2 - 2 * products, 0))
        gap = np.maximum(distance - radii[:, None], 0)
        bound = np.minimum(products + radii[:, None] * length, (length ** 2 + longest ** 2 - gap ** 2) / 2) + slack
        ranked_cells = np.argsort(np.ascontiguousarray(-bound.T), axis=1)
        before = np.cumsum(sizes[ranked_cells], axis=1) - sizes[ranked_cells]
        near = np.zeros(ranked_cells.shape, bool)
        np.put_along_axis(near, ranked_cells, (np.arange(len(sizes)) < probes) | (before < k), axis=1)
        near = np.ascontiguousarray(near.T)

        def visit(at: np.ndarray, lo: int, hi: int) -> None:
            """Put the best of the items from ``lo`` to ``hi`` among those of the queries ``at``."""
            s = q_small[at] @ small[lo:hi].T
            i, j = np.searchsorted(skip_i, (lo, hi))
            if i < j:
                place = np.full(len(q), -1)
                place[at] = np.arange(len(at))
                r = place[skip_q[i:j]]
                s[r[r >= 0], skip_i[i:j][r >= 0] - lo] = -np.inf
            floor = np.maximum(best[at, -1] - slack[at], -3e38).astype(np.float32)
            some = np.flatnonzero(s.max(axis=1) >= floor)
            if not len(some):
                return
            if len(some) < len(at):
                at, s, floor = at[some], s[some], floor[some]
            hit = s >= floor[:, None]
            if hi - lo > k and np.count_nonzero(hit) > 2 * k * len(at):
                kth = np.partition(s, hi - lo - k, axis=1)[:, hi - lo - k]
                hit = s >= np.maximum(floor, kth - slack[at].astype(np.float32))[:, None]
            # Much faster than a search of both axes at once.
            r, c = np.divmod(np.flatnonzero(hit), hi - lo)
            r, c = at[r], c + lo
            terms = q[r] * items[c]
            score = terms[:, 0].copy()
            for d in range(1, items.shape[1]):
                score += terms[:, d]
            touched = np.unique(r)
            every = np.concatenate([r, np.repeat(touched, k)])
            score = np.concatenate([score, best[touched].ravel()])
            item = np.concatenate([ids[c], which[touched].ravel()])
            order = np.lexsort((item, -score, every))
            every = every[order]
            start = np.searchsorted(every, touched)
            top = order[start[:, None] + np.arange(k)]
            best[touched], which[touched] = score[top], item[top]

        # The most promising cells come first, so that more of the others can be skipped.
        by_promise = np.argsort(-bound[present].mean(1))
        visits = list(zip(present[by_promise], starts[by_promise], ends[by_promise]))
        for c, lo, hi in visits:
            at = np.flatnonzero(near[c])
            if len(at):
                visit(at, lo, hi)
        if exact:
            for c, lo, hi in visits:
                at = np.flatnonzero((bound[c] >= best[:, -1]) & ~near[c])
                if len(at):
                    visit(at, lo, hi)
        r, c = np.nonzero(best > -np.inf)
        yield qids[first + r], which[r, c], best[r, c]


def top_products(queries: DataFrame, items: DataFrame, k: int, width: int = WIDTH, exact: bool = True,
                 exclude: DataFrame | None = None, probes: int | None = None, cells: int | None = None) -> DataFrame:
    """For each query, the ``k`` items with the highest inner product (ties by
    item id).

    ``queries`` has (qid, u) and ``items`` (id, u), with whole-number ids and
    vectors of ``width`` doubles.  ``exclude`` lists (qid, id) pairs never
    returned.  Returns (qid, id, score, rank).
    """
    index = CellIndex(items, width, cells)
    # An exact search needs only a first k-th score from the probed cells.
    p = probes or (4 if exact else max(2, math.ceil(len(index.centroids) / 8)))
    return index.search(queries, k, p, exact, exclude)


def _with_direction(df: DataFrame, directions: DataFrame) -> DataFrame:
    d = directions.select("h", F.col("u").alias("du"), "did")
    return df.join(d, "h").filter(F.col("u") == F.col("du")).drop("du")


def _directions(videos: DataFrame, width: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Usable unit vectors (id, u, h); every video ``vid`` of a distinct vector
    ``did``, numbered ``m`` by id; and the distinct vectors (did, h, u),
    numbered in order of their smallest video id."""
    from clipframe.operators.ordering import global_row_number, row_number_within

    ensure_checkpoint_dir(videos.sparkSession)
    ok = _unit(ok_vectors(videos), "videoid", "vec", width).withColumn("h", F.xxhash64("u")).checkpoint()
    distinct = ok.groupBy("h", "u").agg(F.min("id").alias("first"))
    directions = global_row_number(distinct, [F.col("first").asc()], "did").select("did", "h", "u").checkpoint()
    vids = _with_direction(ok, directions).select("did", F.col("id").alias("vid"))
    return ok, row_number_within(vids, ["did"], [F.col("vid").asc()], "m").checkpoint(), directions


def similar_videos(videos: DataFrame, k: int = 5, seeds: DataFrame | None = None, exact: bool = True,
                   width: int = WIDTH, probes: int | None = None) -> DataFrame:
    """For each seed video with a usable vector, the ``k`` most similar
    other videos by cosine (ties by id).

    Copies of one vector are searched once: the index holds distinct unit
    vectors, each standing for its ``k + 1`` smallest video ids (no query's
    top ``k`` can need more of them, counting the query itself).  So even a
    vector shared by a third of all videos is one index entry, and the fan
    back out to videos is linear in the number of copies.  Vectors are
    matched through a 64-bit hash plus an equality check on the vector.
    """
    ok, members, directions = _directions(videos, width)
    queries = ok
    if seeds is not None:
        queries = queries.join(seeds.select(F.col("videoid").alias("id")).distinct(), "id", "left_semi")
    query_dirs = _with_direction(queries, directions).select(F.col("id").alias("qid"), F.col("did").alias("qdid")).checkpoint()
    order = [F.col("score").desc(), F.col("vid").asc()]
    # Best k + 1 directions per query direction, expanded to their kept ids.
    items = directions.select(F.col("did").alias("id"), "u")
    dir_queries = items.withColumnRenamed("id", "qid")
    if seeds is not None:
        dir_queries = dir_queries.join(query_dirs.select(F.col("qdid").alias("qid")).distinct(), "qid", "left_semi")
    by_dir = top_products(dir_queries, items, k + 1, width, exact=exact, probes=probes)
    expanded = by_dir.select(F.col("qid").alias("qdid"), F.col("id").alias("did"), "score").join(
        members.filter(F.col("m") <= k + 1), "did")
    best = top_per_group(expanded, ["qdid"], order, k + 1, "_r").groupBy("qdid").agg(
        F.sort_array(F.collect_list(F.struct("_r", "vid", "score"))).alias("best"))
    # Every video of a direction takes its list without itself.
    others = F.slice(F.filter("best", lambda b: b["vid"] != F.col("qid")), 1, k)
    top = query_dirs.join(best, "qdid").select("qid", F.posexplode(others).alias("at", "b"))
    return top.select(F.col("qid").alias("videoid"), F.col("b.vid").alias("similar_id"), F.col("b.score").alias("score"),
                      (F.col("at") + 1).cast("int").alias("rank"))


def content_recs(ratings: DataFrame, videos: DataFrame, k: int = 10, width: int = WIDTH) -> DataFrame:
    """Per user, the ``k`` unseen 'ok' videos nearest the user's preference
    vector by cosine (ties by id); every video the user validly rated is
    excluded.

    Copies of one vector are searched once; a vector leaves a user's search
    only when the user has rated all its videos.
    """
    _, members, directions = _directions(videos, width)
    prefs = _unit(preference_vectors(ratings, videos, width), "userid", "vector", width)
    users = prefs.withColumn("qid", F.monotonically_increasing_id()).checkpoint()
    names = users.select("qid", F.col("id").alias("userid"))
    rated = ratings.filter(F.col("rating").between(1, 5)).select("userid", F.col("videoid").alias("vid")).distinct()
    seen = rated.join(names, "userid").join(members.select("vid", "did"), "vid").select("qid", "did", "vid").checkpoint()
    counts = seen.groupBy("qid", "did").agg(F.count("*").alias("seen"))
    spent = counts.join(members.groupBy("did").agg(F.count("*").alias("n")), "did").filter(F.col("seen") >= F.col("n"))
    by_dir = top_products(users, directions.select(F.col("did").alias("id"), "u"), k, width,
                          exclude=spent.select("qid", F.col("did").alias("id")))
    # The first k unseen videos of a vector are among its first k + seen.
    found = by_dir.select("qid", F.col("id").alias("did"), "score").join(counts, ["qid", "did"], "left")
    cand = found.join(members, "did").filter(F.col("m") <= k + F.coalesce("seen", F.lit(0)))
    unseen = cand.select("qid", "did", "vid", "score").join(seen, ["qid", "did", "vid"], "left_anti")
    top = top_per_group(unseen, ["qid"], [F.col("score").desc(), F.col("vid").asc()], k)
    return top.join(names, "qid").select("userid", F.col("vid").alias("videoid"), "score",
                                         F.col("rank").cast("int").alias("rank"))


# --------------------------------------------------------------------------
# Reduction


def reduce_pca(spark: SparkSession, videos: DataFrame, k: int = 8, width: int = WIDTH,
               model_dir: str | None = None) -> DataFrame:
    """Coordinates of centred 'ok' vectors on the top ``k`` principal
    components, and each component's share of total variance.

    The mean and the d x d covariance are aggregated by Spark (MLlib PCA);
    only the small model reaches the driver.  The fitted mean and
    components are saved below ``model_dir`` for reuse on new rows.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector, vector_to_array

    ok = ok_vectors(videos).select("videoid", "vec")
    if k >= width:
        return ok.select("videoid", F.transform("vec", lambda x: x.cast("double")).alias("reduced"),
                         F.lit(None).cast("array<double>").alias("explained"))
    mean_row = ok.agg(*[F.avg(F.get("vec", i).cast("double")).alias(f"m{i}") for i in range(width)]).first()
    mean = [float(mean_row[f"m{i}"]) for i in range(width)]
    centred = ok.select("videoid", array_to_vector(
        F.array(*[F.get("vec", i).cast("double") - F.lit(mean[i]) for i in range(width)])).alias("features"))
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(centred)
    explained = [float(x) for x in model.explainedVariance.toArray()]
    if model_dir:
        model.write().overwrite().save(posixpath.join(model_dir, "pca"))
        spark.createDataFrame([(mean,)], "mean array<double>").write.mode("overwrite").parquet(
            posixpath.join(model_dir, "mean"))
    out = model.transform(centred).select("videoid", vector_to_array("pcs").alias("reduced"))
    return out.withColumn("explained", F.array(*[F.lit(x) for x in explained]))


# --------------------------------------------------------------------------
# Embeddings


class HashingEncoder:
    """A deterministic text encoder by feature hashing: each lower-cased
    word adds a signed unit to one of ``dim`` buckets; the result is scaled
    to unit length.  It needs no model files, so jobs and tests can run the
    embedding path anywhere; it carries no semantics beyond shared words."""

    def __init__(self, dim: int = WIDTH):
        self.dim = dim

    def __call__(self, texts: pd.Series) -> list:
        import re

        import xxhash

        out = []
        for t in texts:
            words = re.findall(r"\w+", t.lower()) if isinstance(t, str) else []
            if not words:
                out.append(None)
                continue
            v = np.zeros(self.dim)
            for w in words:
                h = xxhash.xxh64_intdigest(w)
                v[h % self.dim] += 1.0 if (h >> 63) == 0 else -1.0
            n = np.linalg.norm(v)
            out.append((v / n).astype(np.float32).tolist() if n > 0 else v.astype(np.float32).tolist())
        return out


def embed(df: DataFrame, text_col: str, encoder: Callable | None, dim: int = WIDTH,
          out_col: str = "embedding") -> DataFrame:
    """Add ``out_col``: the encoder applied to ``text_col`` in Arrow batches
    (a pandas UDF, one encoder per Python worker).  Blank text, or no
    encoder, gives NULL."""
    if encoder is None:
        return df.withColumn(out_col, F.lit(None).cast("array<float>"))

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(texts: pd.Series) -> pd.Series:
        blank = texts.isna() | (texts.astype(str).str.strip() == "")
        vecs = encoder(texts.where(~blank, None))
        return pd.Series([None if b else v for b, v in zip(blank, vecs)])

    return df.withColumn(out_col, encode(F.col(text_col)))


def semantic_search(videos: DataFrame, query_text: str, encoder: Callable, k: int = 10,
                    text_col: str = "description", dim: int = WIDTH) -> DataFrame:
    """Embed the query text with ``encoder``, embed the videos' text with
    the same encoder, and rank videos by cosine."""
    qv = encoder(pd.Series([query_text]))[0]
    if qv is None:
        return videos.sparkSession.createDataFrame([], "videoid string, score double, rank int")
    emb = embed(videos.select("videoid", text_col), text_col, encoder, dim, "vec").filter(F.col("vec").isNotNull())
    scored = emb.select("videoid", vf.cosine_const("vec", qv).alias("score")).filter(F.col("score").isNotNull())
    return ranked(scored, [F.col("score").desc(), F.col("videoid").asc()], k)
