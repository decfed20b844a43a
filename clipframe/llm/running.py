"""Running totals within groups of any size, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_BUCKET = 4096


def running_total(df: DataFrame, group: Sequence[str], spread: Column, order: Sequence[Column], value: Column,
                  name: str, rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that
    come before each row.

    Rows are ordered by ``spread``, an evenly spread number from 0 to below 1,
    then by ``order``.  ``rows`` (of the whole table) sets how finely a group
    is cut into buckets: a window runs within each bucket, and the buckets'
    sums are added up on their own, so a group with most of the rows is shared
    out over many tasks.  ``group`` columns must not be null.  ``df`` is read
    twice, so pass a stored table.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    keys = [*group, "_bucket"]
    placed = df.withColumn("_spread", spread).withColumn("_bucket", F.floor(F.col("_spread") * buckets))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    inner = Window.partitionBy(*keys).orderBy("_spread", *order)
    placed = placed.withColumn("_value", value)
    sums = placed.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    sums = sums.select(*keys, F.coalesce(F.sum("_sum").over(before(Window.partitionBy(*group).orderBy("_bucket"))), F.lit(0)).alias("_offset"))
    return (placed.withColumn("_inner", F.coalesce(F.sum("_value").over(before(inner)), F.lit(0)))
            .join(sums, keys).withColumn(name, F.col("_offset") + F.col("_inner"))
            .drop("_bucket", "_spread", "_value", "_inner", "_offset"))


def hashed(*columns: Column | str) -> Column:
    """An evenly spread number from 0 to below 1, set by the columns' values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))
