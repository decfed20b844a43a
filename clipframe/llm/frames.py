"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own in the cluster's shared folder and
    read it back.

    This cuts the lineage: later steps neither repeat the work nor lose it
    with an executor, and the optimizer sees the table's size.  The folder is
    new for each call; the tables go with the shared folder's own clean-up.
    """
    spark = df.sparkSession
    path = work_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``.
    A null id is in fold 0."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % folds, F.lit(0))


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    new: Sequence[T.StructField],
    make: Callable[[], Callable[[pa.Array], Iterable[pa.Array]]],
) -> DataFrame:
    """Columns ``keep`` of ``df`` with new columns computed from its texts.

    ``make`` runs once per task and returns the function from a column of
    texts to the arrays of the new columns.
    """
    schema = T.StructType([df.schema[c] for c in keep] + list(new))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for b in batches:
            yield pa.RecordBatch.from_arrays([*(b.column(i) for i in range(1, b.num_columns)), *each(b.column(0))], names)

    return df.select(F.col(text).cast("string").alias("_text"), *(F.col(c) for c in keep)).mapInArrow(run, schema)


def use_small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Let Spark hand texts to Python workers in batches of up to ``rows`` rows.

    Whole documents are long rows: in batches of Spark's usual size they take
    hundreds of megabytes in each executor, in the workers and outside the heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of up to ``rows`` rows, so that arrays many times
    the size of their input stay small."""
    for b in batches:
        for at in range(0, b.num_rows, rows):
            yield b.slice(at, rows)


def keep_where(df: DataFrame, text: str, make: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """The rows of ``df`` for whose text the function that ``make`` returns is
    true; all columns stay as they are."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for b in batches:
            yield b.filter(each(b.column(at)))

    return df.mapInArrow(run, df.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, at_most: int, text: str = "text") -> DataFrame:
    """Texts with their label (0 or 1): all labelled documents if there are up
    to ``at_most``, else a sample of about that many, chosen by the hash of
    their id.  Rows without id or label take no part; an id with two labels
    counts with the higher one."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    total = known.count()
    if total > at_most:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * at_most / total))
    return docs.select("doc_id", F.col(text).cast("string").alias("text")).join(known, "doc_id")
