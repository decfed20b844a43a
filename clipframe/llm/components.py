"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of
    ``edges(a, b)``.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to the smallest one, then its smaller neighbours.  The number of
    rounds grows with the logarithm of the graph, and no node's neighbours are
    gathered in one place.
    """
    def step(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        side = both if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = side.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        found = side.join(least, "a")
        if large:
            found = found.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            found = found.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select("a", F.col("m").alias("b")))
        return found.where("a != b").distinct()

    edges = edges.select("a", "b").where("a != b").distinct()
    seen = None
    while True:
        edges = stored(step(step(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == seen:
            break
        seen = now
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
