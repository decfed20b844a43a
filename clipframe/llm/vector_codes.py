"""Compressed vectors: short codes from codebooks of whole-number entries.

Each vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  Vectors are held in chunks.  Within a
chunk, every part's pieces are sorted along a Hilbert curve and cut into blocks
of neighbours, stored flat with each block's least and greatest components and
its sums.  A round first compares entries with the blocks' boxes: an entry whose
least distance to a box exceeds another's greatest cannot be nearest to anything
in it.  A block that has a single entry left adds its stored sums as they are;
the others compare their pieces with the few entries on their list.  All
distances are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.llm.frames import stored

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
CHUNK = 8192  # vectors sorted together
BLOCK = 64  # pieces with a box of their own
_REACH = 1 << 26  # whole components below this have distances that fit 64 bits


def usable(vector: Column, scale: int) -> Column:
    """Vectors without null, non-finite or immensely large components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < _REACH)), F.lit(False))


def hilbert_order(points: np.ndarray, bits: int = 8) -> np.ndarray:
    """The order of whole-number points along a Hilbert curve through their
    bounding box (Skilling's transform; at most 64 bits of position)."""
    points = points[:, :64]
    width = points.shape[1]
    bits = max(1, min(bits, 64 // width))
    low = points.min(0)
    x = ((points - low) * ((1 << bits) - 1) // max(int((points.max(0) - low).max()), 1)).T.astype(np.uint32)
    for k in range(bits - 1, 0, -1):
        below = np.uint32((1 << k) - 1)
        for i in range(width):
            high = (x[i] >> np.uint32(k) & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, width):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> np.uint32(k) & 1, np.uint32((1 << k) - 1), np.uint32(0))
    x ^= turn
    key = np.zeros(len(points), np.uint64)
    for k in range(bits - 1, -1, -1):
        for i in range(width):
            key = key << np.uint64(1) | (x[i] >> np.uint32(k) & 1)
    return np.argsort(key, kind="stable")


def chunks(vectors: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """Rows of up to ``CHUNK`` vectors: ``ids`` and ``labels``, and for all parts
    in turn the ``order`` of its pieces, the pieces in that order (the last one
    repeated to fill the last block), and each block's ``low``, ``high`` and ``sums``."""
    labels = T.ArrayType(vectors.schema["label"].dataType)
    schema = T.StructType([T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("labels", labels)]
                          + [T.StructField(c, T.BinaryType()) for c in ("order", "pieces", "low", "high", "sums")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), CHUNK):
                b = whole.slice(at, CHUNK)
                n = len(b)
                x = np.floor(scale * b.column(2).flatten().to_numpy().reshape(n, parts, width // parts)).astype(np.int32)
                out = [[], [], [], [], []]
                starts = np.arange(0, n, BLOCK)
                for p in range(parts):
                    order = hilbert_order(x[:, p].astype(np.int64))
                    piece = x[order, p]
                    full = np.concatenate([piece, np.repeat(piece[-1:], -n % BLOCK, 0)])
                    found = (order.astype(np.int32), full, np.minimum.reduceat(piece, starts), np.maximum.reduceat(piece, starts),
                             np.add.reduceat(piece.astype(np.int64), starts))
                    for column, values in zip(out, found):
                        column.append(values.tobytes())
                one = lambda c: pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), b.column(c))
                yield pa.RecordBatch.from_arrays([one(0), one(1), *(pa.array([b"".join(c)], pa.binary()) for c in out)], schema.names)

    return vectors.select("vec_id", "label", "x").mapInArrow(run, schema)


class Chunk:
    """One row of ``chunks``, read in place."""

    def __init__(self, b: pa.RecordBatch, row: int, width: int, parts: int) -> None:
        self.ids, self.labels = (b.column(i).slice(row, 1).flatten() for i in (0, 1))
        self.n = len(self.ids)
        read = lambda i, kind, *shape: np.frombuffer(b.column(i)[row].as_buffer(), kind).reshape(parts, *shape)
        self.order = read(2, np.int32, self.n)
        self.pieces = read(3, np.int32, -1, BLOCK, width // parts)
        self.low, self.high, self.sums = read(4, np.int32, -1, width // parts), read(5, np.int32, -1, width // parts), read(6, np.int64, -1, width // parts)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """By block and entry: whether the entry may be nearest to a piece in the
    block's box.  An entry that can tie with the nearest stays."""
    below, above = low[:, None].astype(np.int64) - entries, entries - high[:, None].astype(np.int64)
    near = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    far = (np.maximum(-below, -above) ** 2).sum(2)  # the box's far side along each axis
    return near <= far.min(1, keepdims=True)


def nearest(pieces: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all pieces of blocks with their lists of entries: the nearest one
    (the first of equals) and its squared distance."""
    best, error = np.zeros(pieces.shape[:2], np.int64), np.zeros(pieces.shape[:2], np.int64)
    size = listed.sum(1)
    first = np.argsort(~listed, axis=1, kind="stable")
    done = 0
    while done < size.max(initial=0):  # blocks with lists of similar length go together
        most = max(1, 2 * done)
        at = np.flatnonzero((size > done) & (size <= most))
        if len(at):
            some = first[at, :most]
            apart = np.zeros((len(at), pieces.shape[1], some.shape[1]), np.int64)
            for k in range(pieces.shape[2]):
                apart += (pieces[at, :, k, None].astype(np.int64) - entries[some, k][:, None]) ** 2
            pick = apart.argmin(2)
            best[at] = np.take_along_axis(some, pick, 1)
            error[at] = np.take_along_axis(apart, pick[..., None], 2)[..., 0]
        done = most
    return best, error


def entry_sums(table: DataFrame, codebooks: np.ndarray, width: int) -> np.ndarray:
    """By part and entry: how many pieces are nearest to it, and their sums.  The
    driver gets one row for each number of the codebooks."""
    parts, entries, size = codebooks.shape
    shared = table.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, size + 1), np.int64)
        for b in batches:
            for row in range(len(b)):
                c = Chunk(b, row, width, parts)
                for p in range(parts):
                    listed = shortlists(c.low[p], c.high[p], shared.value[p])
                    alone = listed.sum(1) == 1
                    only = listed[alone].argmax(1)
                    np.add.at(total[p, :, 1:], only, c.sums[p][alone])
                    inside = np.minimum(BLOCK, c.n - BLOCK * np.arange(len(listed)))
                    np.add.at(total[p, :, 0], only, inside[alone])
                    rest = np.flatnonzero(~alone)
                    best, _ = nearest(c.pieces[p][rest], listed[rest], shared.value[p])
                    real = np.arange(BLOCK) < inside[rest, None]
                    best, piece = best[real], c.pieces[p][rest][real]
                    total[p, :, 0] += np.bincount(best, minlength=entries)
                    for k in range(size):  # sums of a chunk are whole numbers that doubles hold exactly
                        total[p, :, k + 1] += np.bincount(best, piece[:, k], entries).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "n"])

    got = table.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(parts * entries * (size + 1), np.int64)
    total[got.column("at").to_numpy()] = got.column("n").to_numpy()
    return total.reshape(parts, entries, size + 1)


def codes(table: DataFrame, codebooks: np.ndarray, width: int) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector."""
    parts = len(codebooks)
    shared = table.sparkSession.sparkContext.broadcast(codebooks)
    schema = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("label", table.schema["labels"].dataType.elementType),
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(len(b)):
                c = Chunk(b, row, width, parts)
                code, error = np.zeros((c.n, parts), np.uint8), np.zeros(c.n, np.int64)
                for p in range(parts):
                    best, apart = nearest(c.pieces[p], shortlists(c.low[p], c.high[p], shared.value[p]), shared.value[p])
                    code[c.order[p], p] = best.ravel()[:c.n]
                    error[c.order[p]] += apart.ravel()[:c.n]
                text = code.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [c.ids, c.labels, pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]), pa.array(error)], schema.names)

    return table.mapInArrow(run, schema)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors(vec_id, embedding, label)`` and their codebooks, an
    array by part, entry (up to 256) and position.

    Components become whole numbers, floor(``scale`` * component).  The vectors
    with the smallest ids are the first entries; each round moves every entry to
    the mean, rounded down, of the pieces nearest to it.  ``code`` has two hex
    digits for each part and ``error`` is the squared distance to what the code
    stands for.

    Left out are vectors that are null, hold a null or non-finite component or
    one of 2**26 / ``scale`` or more, or have another width than the first one
    (by id) that ``parts`` divides.  Rows that repeat an id get a code each; a
    null id comes last.  Without vectors the codebooks are empty.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("x"))
    rows = rows.where(usable(F.col("x"), scale) & (F.size("x") > 0) & (F.size("x") % parts == 0))
    order = [F.col("vec_id").asc_nulls_last(), "x"]
    width = rows.orderBy(*order).select(F.size("x")).first()
    width = width[0] if width else parts
    rows = rows.where(F.size("x") == width)
    first = rows.orderBy(*order).limit(entries).select("x").toArrow().column(0).combine_chunks()
    codebooks = np.floor(scale * first.flatten().to_numpy().reshape(len(first), parts, -1 if len(first) else width // parts)).astype(np.int64)
    codebooks = np.ascontiguousarray(codebooks.transpose(1, 0, 2))
    table = stored(chunks(rows, width, parts, scale), "vector-chunks")
    for _ in range(rounds if len(first) else 0):
        total = entry_sums(table, codebooks, width)
        used = total[..., :1]
        codebooks = np.where(used > 0, total[..., 1:] // np.maximum(used, 1), codebooks)
    return codes(table, codebooks, width), codebooks
