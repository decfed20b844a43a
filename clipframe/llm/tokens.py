"""Token ids of documents as Parquet files made for selective reads.

The ids are a list column with dictionary encoding; ids of documents and
positions are delta-encoded.  Small row groups and pages with column indexes
let a reader fetch a range of documents, or the sizes alone, without touching
the other ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipframe.llm.encoder import encoder_for

END_ID = 0

# Row groups of 32 MB and pages of 256 KB; version 2 files delta-encode the
# integers whose values do not repeat.
FILE_LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "PARQUET_2_0",
}


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of several documents with ``end_id`` after each."""
    return np.insert(ids, ends[1:], end_id).astype(np.int32), ends + np.arange(len(ends))


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID, text: str = "text") -> None:
    """Encode ``docs(doc_id, text)`` and write the ids in ascending doc_id order.

    Each file holds a range of documents: ``part`` (its rank among the files),
    ``doc_id``, ``before`` (ids of earlier documents in the file),
    ``n_tokens`` and ``ids``.  A null text counts as empty, a null doc_id comes
    first, and rows that repeat a doc_id stand together, ordered by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = encoder_for(shared.value), 0, TaskContext.get().partitionId()
        for b in batches:
            for at, ids, ends in encoder.encode(b.column(1)):
                ids, ends = with_end(ids, ends, end_id)
                n = np.diff(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), part, np.int32)), b.column(0).slice(at, len(n)), pa.array(before + ends[:-1]),
                     pa.array(n), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    ["part", "doc_id", "before", "n_tokens", "ids"])
                before += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), F.coalesce("text", F.lit("")))
    (ordered.mapInArrow(run, "part int, doc_id long, before long, n_tokens long, ids array<int>")
     .write.options(**FILE_LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids``.  Columns that are not selected are not read."""
    files = spark.read.parquet(path)
    # One row for each file, so the window and the broadcast are small.
    sums = files.groupBy("part").agg(F.sum("n_tokens").alias("_all"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("part", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_offset"))
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("_offset") + F.col("before")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32`` in place of ``ids``: the CRC-32 of the ids
    as little-endian unsigned 32-bit integers."""
    keep = [c for c in tokens.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column(b.num_columns - 1)
            flat, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(flat[i:j]) for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(sums, pa.int64())], [*keep, "ids_crc32"])

    schema = ", ".join(f"{c} {tokens.schema[c].dataType.simpleString()}" for c in keep)
    return tokens.select(*keep, "ids").mapInArrow(run, f"{schema}, ids_crc32 long")
