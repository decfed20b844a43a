"""Nested documents: videos with their stats and ratings nested as objects,
users with their uploads nested as a list, and JSON text round trips."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.operators.engagement import top_per_group
from clipframe.operators.ordering import global_row_number

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def nest_one(df: DataFrame, other: DataFrame, on: str, nest_as: str, fields: list[str]) -> DataFrame:
    """Left lookup nested as one object; no match leaves it NULL (absent
    when written without null fields)."""
    o = other.select(on, F.struct(*fields).alias(nest_as))
    return df.join(o, on, "left")


def video_documents(videos: DataFrame, stats: DataFrame, totals: DataFrame) -> DataFrame:
    """One document per video: its columns, ``_id``, ``$vector`` and the
    nested ``stats`` and ``ratings`` objects."""
    docs = videos.withColumn("_id", F.col("videoid")).withColumn("$vector", F.col("content_features"))
    docs = nest_one(docs, stats, "videoid", "stats", ["views", "total_play_time", "complete_views", "unique_viewers"])
    return nest_one(docs, totals, "videoid", "ratings", ["rating_counter", "rating_total"])


def find_documents_by_ratio(docs: DataFrame, tag: str = "tutorial", ratio: float = 0.75,
                            limit: int = 20) -> DataFrame:
    """Documents carrying ``tag`` exactly with
    ``stats.complete_views / stats.views >= ratio``, most viewed first."""
    completion = F.try_divide(F.col("stats.complete_views").cast("double"), F.col("stats.views").cast("double"))
    hits = docs.filter(F.array_contains("tags", tag) & (completion >= ratio)).select(
        "_id", "name", F.col("stats.views").cast("bigint").alias("views"), completion.alias("completion"))
    return hits.orderBy(F.col("views").desc(), F.col("_id").asc()).limit(limit)


class Condition(NamedTuple):
    """``path`` compared with ``value``; with ``over``, ``path`` divided by that
    path.  ``holds`` asks whether the array at ``path`` has ``value`` in it."""

    path: str
    compare: str
    value: Any
    over: str | None = None


class DocumentQuery(NamedTuple):
    """Documents that meet all ``where``, by the value at ``sort``, largest first."""

    name: str
    where: Sequence[Condition]
    sort: str
    limit: int | None = None


COMPARISONS = {"=": operator.eq, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}


def at_path(docs: DataFrame, path: str) -> tuple[Column, T.DataType]:
    """The value at a dotted path through objects, maps and variants, and its
    type; NULL where no document has the path.  Only the fields on the path are read."""
    col, kind, names = None, docs.schema, path.split(".")
    for i, name in enumerate(names):
        if isinstance(kind, T.StructType):
            if name not in kind.names:
                return F.lit(None), T.NullType()
            col, kind = F.col(f"`{name}`") if col is None else col.getField(name), kind[name].dataType
        elif isinstance(kind, T.MapType):
            col, kind = F.try_element_at(col, F.lit(name)), kind.valueType
        elif isinstance(kind, T.VariantType):
            return F.try_variant_get(col, "$" + "".join(f"['{n}']" for n in names[i:]), "string"), T.StringType()
        else:
            return F.lit(None), T.NullType()
    return col, kind


def meets(docs: DataFrame, condition: Condition) -> Column:
    """``condition`` as a Column.  A missing path, a zero divisor or a value of
    another kind never matches."""
    col, kind = at_path(docs, condition.path)
    value = F.lit(condition.value)
    if condition.compare == "holds":
        return F.array_contains(col, value) if isinstance(kind, T.ArrayType) else F.lit(False)
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType, T.NullType)):
        return F.lit(False)
    if condition.over is not None:
        below, of = at_path(docs, condition.over)
        if not isinstance(of, (T.NumericType, T.StringType)):
            return F.lit(False)
        col = F.try_divide(col.try_cast("double"), below.try_cast("double"))
    elif isinstance(condition.value, (int, float)) and not isinstance(condition.value, bool):
        col = col if isinstance(kind, T.NumericType) else col.cast("string").try_cast("double")
    elif isinstance(condition.value, str) and not isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        col = col.cast("string")
    return F.coalesce(COMPARISONS[condition.compare](col, value), F.lit(False))


def find_documents(docs: DataFrame, where: Column, sort: Sequence[Column], limit: int | None = None) -> DataFrame:
    """Documents for which ``where``, any condition on their fields, is true:
    the first ``limit`` in ``sort`` order, with their ``position`` from 1."""
    found = docs.where(where)
    if limit is not None:
        found = found.orderBy(*sort).limit(limit)
    return global_row_number(found, list(sort), "position").withColumn("position", F.col("position").cast("int"))


def query_documents(docs: DataFrame, queries: Sequence[DocumentQuery]) -> DataFrame:
    """``query``, ``position``, ``_id`` and ``name`` of what each query finds.
    Documents without the sorted value come last, equal ones by ``_id``."""
    found = []
    for q in queries:
        by = at_path(docs, q.sort)[0]
        where = reduce(operator.and_, (meets(docs, c) for c in q.where), F.lit(True))
        rows = docs.where(where).select("_id", "name", by.alias("by"))
        found.append(find_documents(rows, F.lit(True), [F.col("by").desc_nulls_last(), F.col("_id").asc()], q.limit)
                     .select(F.lit(q.name).alias("query"), "position", "_id", "name"))
    return reduce(DataFrame.unionByName, found)


def user_upload_documents(users: DataFrame, videos: DataFrame, cap: int | None = None) -> DataFrame:
    """One document per user nesting its uploads newest first (NULL dates
    last, then videoid); ``upload_count`` is the full count even when
    ``cap`` keeps only the first uploads."""
    v = videos.filter(F.col("userid").isNotNull()).select("userid", "videoid", "name", "added_date")
    counts = v.groupBy("userid").agg(F.count(F.lit(1)).cast("int").alias("upload_count"))
    if cap is not None:
        v = top_per_group(v, ["userid"], [F.col("added_date").desc_nulls_last(), F.col("videoid").asc()], cap, "_r")
    # Sort key: descending date with NULL last, then id ascending.
    key = F.struct(F.col("added_date").isNull().alias("nd"), (-F.unix_micros(F.col("added_date").cast("timestamp")))
                   .alias("neg"), F.col("videoid").alias("vid"))
    nested = v.groupBy("userid").agg(F.array_sort(F.collect_list(F.struct(
        key.alias("k"), F.struct("videoid", "name", "added_date").alias("u")))).alias("items"))
    nested = nested.select("userid", F.transform("items", lambda x: x["u"]).alias("uploads"))
    empty = F.array().cast("array<struct<videoid:string,name:string,added_date:timestamp_ntz>>")
    return users.select("userid", "email").join(nested, "userid", "left").join(counts, "userid", "left").select(
        "userid", "email", F.coalesce("uploads", empty).alias("uploads"),
        F.coalesce("upload_count", F.lit(0)).cast("int").alias("upload_count"))


def rows_to_json(df: DataFrame, key: str = "videoid") -> DataFrame:
    """(key, json): each row as one JSON object with every column, NULL as
    JSON null, UTC timestamps as 'yyyy-MM-dd HH:mm:ss.SSSSSS' and
    non-finite floats as null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType.simpleString()
        if t in ("float", "double"):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        elif t in ("array<float>", "array<double>"):
            c = F.transform(c, lambda x: F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x))
        elif t.startswith("timestamp"):
            c = F.date_format(c, JSON_TIMESTAMP_FORMAT)
        cols.append(c.alias(f.name))
    return df.select(key, F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def rows_from_json(df: DataFrame, schema, json_col: str = "json") -> DataFrame:
    """Parse JSON objects back into typed rows of ``schema``."""
    parsed = df.select(F.from_json(F.col(json_col), schema, {"timestampFormat": JSON_TIMESTAMP_FORMAT,
                                                             "timestampNTZFormat": JSON_TIMESTAMP_FORMAT}).alias("r"))
    return parsed.select("r.*")
