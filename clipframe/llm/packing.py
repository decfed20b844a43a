"""Packing documents into training sequences of a fixed size."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm import frames
from clipframe.llm.cutting_stock import plan_sequences
from clipframe.llm.encoder import encoder_for
from clipframe.llm.running import hashed, running_total
from clipframe.llm.tokens import END_ID, with_end

SEQUENCE = 1024


def document_pieces(docs: DataFrame, definition: str, size: int = SEQUENCE, end_id: int = END_ID,
                    text: str = "text") -> DataFrame:
    """Encode ``docs(doc_id, text)`` and cut every document into pieces of
    ``size`` ids and a rest: ``doc_id``, ``start`` and ``length`` in the
    document, ``ids_crc32`` of the piece, and the document's ``doc_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for b in batches:
            for at, ids, ends in encoder.encode(b.column(1)):
                ids, ends = with_end(ids, ends, end_id)
                ids = ids.astype("<i4", copy=False)
                n = np.diff(ends)
                pieces = -(-n // size)
                of = np.repeat(np.arange(len(n)), pieces)
                start = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, n[of] - start)
                first = ends[of] + start
                sums = [zlib.crc32(ids[i:i + k]) for i, k in zip(first.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(at + of)), pa.array(start), pa.array(length), pa.array(sums, pa.int64()), pa.array(n[of])],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, a stored table whose
    ``length`` is 1 to ``size``.

    Only the histogram of lengths, at most ``size`` rows, reaches the
    driver, where patterns are planned.  Pieces are ranked within their length,
    and the rank tells the sequence and the place in it.
    """
    short = pieces.where(F.col("length") < size)
    demand = {r[0]: r[1] for r in short.groupBy("length").count().collect()}
    rows, base = [], 0
    rank = dict.fromkeys(demand, 0)
    for pattern, times in plan_sequences(demand, size):
        offset = 0
        for length, n in pattern:
            rows.append((length, rank[length], rank[length] + n * times, n, base, offset))
            rank[length] += n * times
            offset += n * length
        base += times
    whole = pieces.where(F.col("length") == size).select(
        *pieces.columns, (F.lit(base) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if not rows:
        return whole
    # A few thousand rows at most: patterns and their lengths, not pieces.
    plan = pieces.sparkSession.createDataFrame(rows, "_length long, _from long, _to long, _each long, _base long, _offset long")
    ranked = running_total(short, ["length"], hashed("doc_id", "start", "ids_crc32"), [F.col("doc_id"), F.col("start"), F.col("ids_crc32")],
                           F.lit(1), "_rank", sum(demand.values()))
    at = F.col("_rank") - F.col("_from")
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return placed.select(
        *pieces.columns, (F.col("_base") + F.floor(at / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + at % F.col("_each") * F.col("length")).alias("offset")).unionByName(whole)


def pack_documents(docs: DataFrame, definition: str, size: int = SEQUENCE, text: str = "text") -> DataFrame:
    """Every piece of ``docs(doc_id, text)`` with its sequence and its place
    there.  A null text counts as empty and has the end id alone; rows that
    repeat are packed once each."""
    return pack_pieces(frames.stored(document_pieces(docs, definition, size, text=text), "pieces"), size)
