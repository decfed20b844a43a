"""Writing tables.

Writes replace the whole output (``overwrite``), so a rerun or a retried job
never duplicates rows.  Rows are clustered by the table's key and sorted
within each file the way the service reads them (newest first for feeds), and
time-bucketed tables are partitioned by day so readers prune whole days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from clipframe.session import table_path


def write_table(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    order: Sequence[Column | str] = (),
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> str:
    """Write ``df`` to ``path``, replacing what was there; returns the path.

    ``keys`` hash-cluster rows so that each key lands in one file;
    ``order`` sorts within files (clustering order); ``partition_by`` names
    directory partitions such as ``day``.
    """
    out = df
    if keys:
        out = out.repartition(*keys)
    if order:
        out = out.sortWithinPartitions(*order)
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def save_and_reload(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    keys: Sequence[str] = (),
    order: Sequence[Column | str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as table ``name`` in the shared folder and read it back.

    Reading back cuts the lineage: later steps start from the stored table
    instead of recomputing the plan.
    """
    path = write_table(df, table_path(spark, name), keys, order, partition_by)
    back = spark.read.parquet(path)
    return back.select(*df.columns)
