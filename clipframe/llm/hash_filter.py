"""A filter of fixed size for the keys of a table of any size.

It lets through every key of the table and few others, and is small enough to
send to all tasks.  Rows that cannot find a partner are dropped with it before
a join, which then stays exact: the larger the table, the more rows reach it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # of 64 bits: 8 MB


def key_filter(df: DataFrame, key: Column) -> np.ndarray:
    """The filter of ``key``, a column of well-mixed 64-bit hashes."""
    bits = df.select(key.alias("key")).select(
        F.shiftrightunsigned("key", 6).bitwiseAND(F.lit(WORDS - 1)).alias("word"),
        F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
    got = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(WORDS, np.uint64)
    words[got.column("word").to_numpy()] = got.column("bits").to_numpy().view(np.uint64)
    return words


def may_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (words[(keys >> np.uint64(6) & np.uint64(WORDS - 1)).astype(np.int64)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)
