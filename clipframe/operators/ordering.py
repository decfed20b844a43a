"""Distributed row numbering.

``row_number()`` over a window without partitioning, or over a window whose
key is hot, sorts everything in one task.  ``global_row_number`` instead sorts
with range partitioning (Spark samples the sort key, so even one hot key is
spread over many partitions), pins the sorted rows with a reliable checkpoint,
and adds each partition's offset, taken from a per-partition count table
whose size is the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipframe.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rn") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over the
    whole DataFrame.  ``order`` must be a total order for a stable result."""
    ensure_checkpoint_dir(df.sparkSession)
    with_ids = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    pinned = with_ids.checkpoint(eager=True)
    per_part = pinned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = pinned.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(1)
    )
    return numbered.drop("_pid", "_mid", "_first", "_off")


def row_number_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """1-based position of each row within its key group, in ``order``,
    without sorting a hot group in one task: rows are numbered globally in
    ``(keys, order)`` and each group's first number is subtracted."""
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    numbered = global_row_number(df, key_order + list(order), "_g")
    first = numbered.groupBy(*keys).agg(F.min("_g").alias("_g0"))
    joined = numbered.join(first, [numbered[k].eqNullSafe(first[k]) for k in keys])
    for k in keys:
        joined = joined.drop(first[k])
    return joined.withColumn(name, (F.col("_g") - F.col("_g0") + F.lit(1)).cast("int")).drop("_g", "_g0")


def global_running_sum(df: DataFrame, order: list[Column], value: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each row in
    ``order`` (exclusive prefix sum), computed like ``global_row_number``:
    per-partition totals give each partition's offset, and a window inside
    each partition (one task's rows) adds the local running sum."""
    ensure_checkpoint_dir(df.sparkSession)
    with_ids = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    pinned = with_ids.checkpoint(eager=True)
    per_part = pinned.groupBy("_pid").agg(F.sum(value).alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    return (pinned.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.coalesce(F.sum(value).over(local), F.lit(0)))
            .drop("_pid", "_mid", "_off"))
