"""Repeatable sampling driven by a hash of (seed, key).

Choices depend only on the seed and the key, never on partitioning or
arrival order, so reruns and retried tasks pick the same rows.  MD5 of the
seed and key gives a uniform order; sorting by it is a uniform random
permutation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.operators.engagement import top_per_group
from clipframe.operators.ordering import global_row_number


def seeded_hash(seed: int, *cols: str) -> Column:
    return F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def sample_exact(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ``floor(n * fraction)`` distinct keys, uniformly without
    replacement.  The cut is a global rank on the hash, computed by
    range-partitioned numbering, so no task holds all keys."""
    keys = df.select(key).distinct()
    n = keys.count()
    m = int(n * Decimal(str(fraction)))  # 70 % of 90 is 63; in doubles it is 62
    numbered = global_row_number(keys.withColumn("_h", seeded_hash(seed, key)),
                                 [F.col("_h").asc(), F.col(key).asc()], "_rn")
    return numbered.filter(F.col("_rn") <= m).select(key)


def sample_per_key(df: DataFrame, key: str, item: str, n: int, seed: int) -> DataFrame:
    """Up to ``n`` distinct items per key, uniformly without replacement: the
    first ``n`` by hash order (a per-key group limit, so a hot key forwards
    at most ``n`` rows per task)."""
    pairs = df.select(key, item).distinct().withColumn("_h", seeded_hash(seed, key, item))
    top = top_per_group(pairs, [key], [F.col("_h").asc(), F.col(item).asc()], n, "_r")
    return top.select(key, item)
