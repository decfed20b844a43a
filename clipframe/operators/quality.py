"""Data-quality checks the storage does not enforce: foreign keys, primary
keys, copies that drifted, and vector validity.

Checks aggregate before they join: child values are counted per distinct
value first, so a hot value (one account with millions of events) becomes a
single row before it meets the parent keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.functions.vectors import norm, vector_status
from clipframe.operators.engagement import top_per_group

# Foreign keys between the service tables:
# (child table, child column, parent table, parent column, child filter).
REFERENCES = [
    ("videos", "userid", "users", "userid", None),
    ("ratings", "userid", "users", "userid", None),
    ("comments", "userid", "users", "userid", None),
    ("playback_events", "userid", "users", "userid", None),
    ("payment_info", "userid", "users", "userid", None),
    ("user_activity", "userid", "users", "userid", None),
    ("ratings", "videoid", "videos", "videoid", None),
    ("comments", "videoid", "videos", "videoid", None),
    ("playback_events", "videoid", "videos", "videoid", None),
    ("user_activity", "videoid", "videos", "videoid", None),
    ("moderation_flags", "contentid", "videos", "videoid", "content_type = 'video'"),
]


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
            where: str | None = None) -> DataFrame:
    """Distinct orphan values of ``child.column`` with their row counts
    (NULL is never an orphan; matching is exact)."""
    c = child.filter(where) if where else child
    counts = c.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_column).alias("value")).distinct()
    return counts.join(keys, "value", "left_anti")


def orphan_report(tables: dict[str, DataFrame], references=REFERENCES, examples: int = 5) -> DataFrame:
    """One row per reference: orphan rows, distinct orphan values and the
    ``examples`` smallest orphan values."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for child_t, col, parent_t, parent_c, where in references:
        o = orphans(tables[child_t], col, tables[parent_t], parent_c, where)
        parts.append(o.select(F.lit(child_t).alias("child_table"), F.lit(col).alias("child_column"), "value", "rows"))
    allo = parts[0]
    for p in parts[1:]:
        allo = allo.unionByName(p)
    sums = allo.groupBy("child_table", "child_column").agg(
        F.sum("rows").cast("bigint").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys"))
    ex = top_per_group(allo, ["child_table", "child_column"], [F.col("value").asc()], examples, "_r")
    ex = ex.groupBy("child_table", "child_column").agg(F.array_sort(F.collect_list("value")).alias("examples"))
    refs = spark.createDataFrame([(r[0], r[1]) for r in references], "child_table string, child_column string")
    out = refs.join(sums, ["child_table", "child_column"], "left").join(ex, ["child_table", "child_column"], "left")
    return out.select(
        "child_table", "child_column",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"),
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
    )


def without_orphans(child: DataFrame, checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Child rows that pass every reference check (NULL references pass)."""
    out = child
    for column, parent, parent_column in checks:
        keys = parent.select(F.col(parent_column).alias(column)).distinct()
        out = out.filter(F.col(column).isNull()).unionByName(out.join(keys, column, "left_semi"))
    return out


# Primary keys the storage would enforce.
PRIMARY_KEYS = {
    "users": ["userid"],
    "videos": ["videoid"],
    "ratings": ["videoid", "userid"],
    "comments": ["commentid"],
    "playback_events": ["event_id"],
    "moderation_flags": ["contentid", "flagid"],
    "payment_info": ["userid", "payment_id"],
    "user_activity": ["activity_id"],
    "video_changes": ["change_id"],
}


def key_violations_of(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null key parts, keys held by several rows, and such keys whose rows
    differ.  Rows are first grouped on every column (NULL equals NULL, NaN
    equals NaN), so a key's distinct row versions are counted without
    comparing rows pairwise."""
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    nulls = df.filter(any_null).select(F.lit(1).alias("null_keys"), F.lit(0).alias("duplicate_keys"),
                                       F.lit(0).alias("conflicting_keys"))
    complete = df.filter(~any_null)
    versions = complete.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*keys).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    dup = per_key.filter(F.col("rows") > 1).select(
        F.lit(0).alias("null_keys"), F.lit(1).alias("duplicate_keys"),
        (F.col("versions") > 1).cast("int").alias("conflicting_keys"))
    both = nulls.unionByName(dup)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("null_keys", "duplicate_keys", "conflicting_keys")]).select(
        F.lit(name).alias("table_name"), "null_keys", "duplicate_keys", "conflicting_keys")


def key_violations(tables: dict[str, DataFrame], primary_keys=PRIMARY_KEYS) -> DataFrame:
    parts = [key_violations_of(n, tables[n], k) for n, k in primary_keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vector_report(videos: DataFrame, width: int = 16) -> DataFrame:
    """Per video: status and norm, in one pass."""
    status = vector_status("content_features", width)
    return videos.select(
        "videoid", status.alias("status"),
        F.when(status == "ok", norm("content_features", width)).alias("norm"))


def status_counts(report: DataFrame) -> DataFrame:
    return report.groupBy("status").agg(F.count(F.lit(1)).alias("videos"))


COMPARED_COLUMNS = ["added_date", "name", "tags", "userid", "category", "language", "views"]


def reconcile(base: DataFrame, copy: DataFrame, key: str = "videoid",
              columns: Sequence[str] = COMPARED_COLUMNS) -> DataFrame:
    """Compare a table with its copy: 'missing' (only in base), 'extra'
    (only in copy), 'changed' with the differing columns, or 'equal'.
    A full outer join on the key with null-safe column comparisons."""
    b = base.select(key, *[F.col(c).alias(f"b_{c}") for c in columns]).withColumn("_b", F.lit(True))
    c = copy.select(key, *[F.col(x).alias(f"c_{x}") for x in columns]).withColumn("_c", F.lit(True))
    j = b.join(c, key, "full_outer")
    diffs = F.array(*[F.when(~F.col(f"b_{x}").eqNullSafe(F.col(f"c_{x}")), F.lit(x)) for x in columns])
    changed = F.array_sort(F.filter(diffs, lambda x: x.isNotNull()))
    status = (F.when(F.col("_c").isNull(), "missing").when(F.col("_b").isNull(), "extra")
              .when(F.size(changed) > 0, "changed").otherwise("equal"))
    return j.select(key, status.alias("status"),
                    F.when(status == "changed", changed).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"))


def base_for_reconcile(videos: DataFrame) -> DataFrame:
    """The catalogue columns as the CSV copy stores them."""
    return videos.select("videoid", "added_date", "name", F.array_sort(F.array_distinct("tags")).alias("tags"),
                         "userid", "category", "language", "views")
