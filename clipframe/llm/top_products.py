"""Exact top-k search by inner product over vectors sorted by length.

Candidates are cut into blocks in descending order of length.  A block's
longest vector bounds every product with the block (Cauchy-Schwarz), so once a
query has k results, short vectors need no look.  Within a block, vectors are
rotated onto the axes of largest variation; the product over the first axes and
the lengths of the rests bound the whole product, and only candidates that can
still win are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipframe.llm.frames import stored

SCALE = 256
BLOCK = 4096
AXES = 16
_LIMIT = float(1 << 62)
_SLACK = 1e-9  # of the lengths' product: more than rounding can add


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, the whole-number components ``x`` = floor(scale * component)
    and their ``length``.  Vectors that are null, or hold a null or non-finite
    component, are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column(1)
            size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.concatenate([[0], np.cumsum(size)])
            odd = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
            good = np.asarray(lists.is_valid()) & (odd[ends[1:]] == odd[ends[:-1]])
            x = np.clip(np.floor(scale * np.where(np.isfinite(flat), flat, 0)), -_LIMIT, _LIMIT)
            square = np.concatenate([[0], np.cumsum(x * x)]) if len(x) and np.abs(x).max() < 1e6 else None
            length = np.sqrt(square[ends[1:]] - square[ends[:-1]]) if square is not None else np.array(
                [np.linalg.norm(x[i:j]) for i, j in zip(ends[:-1], ends[1:])])
            out = pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(x.astype(np.int64))),
                                              pa.array(length, pa.float64())], ["vec_id", "x", "length"])
            yield out.filter(pa.array(good))

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x")).mapInArrow(
        run, "vec_id long, x array<long>, length double")


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    size = lists.value_lengths().to_numpy()
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


def main_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all ``vectors``, largest first, from the
    sums of products of components that each task adds up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            x = _matrix(b.column(0), width).astype(np.float64)
            x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "sum"])

    got = vectors.select("x").mapInArrow(run, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at").toArrow()
    if not width or not got.num_rows:
        return np.eye(width)
    return np.linalg.eigh(got.column("sum").to_numpy().reshape(width, width))[1][:, ::-1].copy()


def blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Rows of up to ``rows`` vectors of similar length: the longest
    (``top``), the ids, and the components as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), rows):
                part = b.slice(i, rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([max(part.column(2).to_pylist())], pa.float64()), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([_matrix(part.column(1), width).tobytes()])], ["top", "ids", "x"])

    ordered = vectors.repartitionByRange(F.col("length").desc(), "vec_id").sortWithinPartitions(F.col("length").desc(), "vec_id")
    return ordered.select("vec_id", "x", "length").mapInArrow(run, "top double, ids array<long>, x binary")


def best_of_block(queries: np.ndarray, own: np.ndarray, least: np.ndarray, ids: np.ndarray, x: np.ndarray, axes: np.ndarray,
                  k: int, first: int = AXES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query that may have results here: its number, and the ids and
    scores of up to ``k`` candidates that score ``least`` or more."""
    q, c = queries @ axes, x @ axes
    rest = lambda m: np.sqrt(np.maximum((m[:, first:] ** 2).sum(1), 0))
    length, longest = np.linalg.norm(queries.astype(np.float64), axis=1), np.linalg.norm(x.astype(np.float64), axis=1)
    slack = _SLACK * np.outer(length, longest) + 1e-6
    bound = q[:, :first] @ c[:, :first].T + np.outer(rest(q), rest(c)) + slack
    for i in range(len(queries)):
        at = np.flatnonzero((bound[i] >= least[i]) & (ids != own[i]))
        if len(at) > 4 * k:  # the best by bound give a floor for the rest
            top = at[np.argpartition(-bound[i, at], k)[:k]]
            at = at[bound[i, at] >= (x[top] @ queries[i]).min()]
        score = x[at] @ queries[i]
        order = np.lexsort((ids[at], -score))[:k]
        order = order[score[order] >= least[i]]
        if len(order):
            yield i, ids[at[order]], score[order]


def search(pairs: DataFrame, axes: np.ndarray, k: int) -> DataFrame:
    """Results of ``pairs`` of a query block (``own``, ``q``, ``least``) and a
    candidate block (``ids``, ``x``)."""
    width = len(axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in range(len(b)):
                own, least, ids = (b.column(i).slice(r, 1).flatten().to_numpy(zero_copy_only=False) for i in (0, 2, 3))
                q, x = (np.frombuffer(b.column(i)[r].as_buffer(), np.int64).reshape(-1, width) for i in (1, 4))
                found = list(best_of_block(q, own, least, ids, x, axes, k))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([np.full(len(v), own[i]) for i, v, _ in found])), pa.array(np.concatenate([v for _, v, _ in found])),
                         pa.array(np.concatenate([s for _, _, s in found]))], ["query_id", "vec_id", "score"])

    return pairs.select("own", "q", "least", "ids", "x").mapInArrow(run, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """For each of ``vectors(vec_id, embedding)`` that ``is_query`` marks, the
    ``k`` others with the largest inner product: ``query_id``, ``rank``,
    ``vec_id`` and ``score``.

    Equal scores go to the smaller id.  Vectors of different widths are filled
    up with zeros.  Rows with the query's own id are no candidates for it, and
    a repeated query id asks once, with its smallest vector; a null id is the
    last among equal scores and no query.  Scores must fit 64 bits.
    """
    scaled = stored(scaled_vectors(vectors), "vectors") if scale == SCALE else stored(scaled_vectors(vectors, scale), "vectors")
    width = scaled.agg(F.max(F.size("x"))).first()[0] or 0
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not width:
        return none
    axes = main_axes(scaled, width)
    candidates = stored(blocks(scaled.withColumn("vec_id", F.coalesce("vec_id", F.lit((1 << 63) - 1))), width, block), "candidates")
    asked = scaled.where(is_query & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min(F.struct("x", "length")).alias("v"))
    asked = blocks(asked.select("vec_id", "v.x", "v.length"), width, block // 4)
    asked = stored(asked.select(F.monotonically_increasing_id().alias("part"), F.col("ids").alias("own"), F.col("x").alias("q"), "top"), "queries")

    # The longest vectors give every query a first k-th score; this is one block.
    longest = candidates.orderBy(F.col("top").desc(), F.element_at("ids", 1)).limit(1)
    lowest = F.transform("own", lambda _: F.lit(-float(1 << 63)))
    start = stored(search(asked.withColumn("least", lowest).join(F.broadcast(longest.withColumnRenamed("top", "longest"))), axes, k), "first")
    kth = start.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n")).where(F.col("n") >= k)
    floors = asked.select("part", F.posexplode("own").alias("at", "query_id")).join(kth, "query_id", "left").groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("at", F.coalesce(F.col("kth").cast("double"), F.lit(-float(1 << 63))).alias("kth")))).alias("kth"))
    floors = floors.select("part", F.transform("kth", lambda x: x["kth"]).alias("least"))
    # A block is worth a look if its longest vector can reach the lowest floor.
    asked = asked.join(floors, "part").withColumn("floor", F.array_min("least"))
    groups = max(1, candidates.count() // 8)
    spread = candidates.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    pairs = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(
        spread.withColumnRenamed("top", "longest"), "group").where(F.col("top") * F.col("longest") * (1 + _SLACK) + 1 >= F.col("floor"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = search(pairs, axes, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.nullif("vec_id", F.lit((1 << 63) - 1)).alias("vec_id"), "score")
