"""Loading related tables from CSV files by column type.

One reader takes a column spec: records may hold line breaks, quotes and commas
inside quoted cells, sets and vectors are JSON arrays and maps JSON objects.
Each record is typed or set aside with the reasons.  Files are read whole, one
task each, because a line break need not end a record; large exports should
come as many files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.sources.csv_lines import UUID_RE, parse_set, parse_vector


class TableSpec(NamedTuple):
    """``columns`` by name: ``uuid``, ``vector(n)``, or any SQL type.  Values of
    ``counters`` are added up over all loads; the other tables keep the last
    record of each key."""

    keys: tuple[str, ...]
    columns: Mapping[str, str]
    counters: tuple[str, ...] = ()


def typed_cell(cell: Column, kind: str) -> Column:
    """The value of a CSV cell, or NULL if it does not fit ``kind``."""
    if kind == "uuid":
        return F.when(cell.rlike(UUID_RE), F.lower(cell))
    if kind.startswith("vector("):
        vector = parse_vector(cell)
        finite = F.forall(vector, lambda x: ~F.isnan(x) & (F.abs(x.cast("float")) != F.lit(float("inf"))))
        return F.when((F.size(vector) == int(kind[7:-1])) & finite, vector.cast("array<float>"))
    if kind == "array<string>":
        return parse_set(cell)
    if kind.startswith(("array<", "map<")):
        return F.from_json(cell, kind)
    if kind in ("int", "bigint"):
        return F.when(cell.rlike(r"^\s*[+-]?[0-9]+\s*$"), cell.try_cast(kind))
    return cell.try_cast(kind)


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Every record below ``path``: its typed columns, ``_reasons`` (empty when it
    fits), ``_record`` (the cells as they came) and ``_place`` (its order).

    A record fails when a cell is neither NULL nor of its column's type, a key
    is NULL, or the number of cells is wrong.  Empty cells and ``null`` in any
    case are NULL.  Columns are matched by position, so files must have all of them.
    """
    names = list(spec.columns)
    schema = ", ".join(f"`{c}` string" for c in [*names, "_broken"])
    raw = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
           .option("columnNameOfCorruptRecord", "_broken").option("maxCharsPerColumn", -1).csv(path))
    raw = raw.select(*names, "_broken", F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row")).alias("_place"))
    cells = {c: F.when((F.col(c) != "") & (F.lower(c) != "null"), F.col(c)) for c in names}
    typed = {c: typed_cell(cells[c], kind) for c, kind in spec.columns.items()}
    checks = [F.when(F.col("_broken").isNotNull(), F.lit("cell count"))]
    checks += [F.when(cells[c].isNotNull() & typed[c].isNull(), F.lit(f"{c} is no {kind}")) for c, kind in spec.columns.items()]
    checks += [F.when(cells[c].isNull(), F.lit(f"{c} is missing")) for c in spec.keys]
    return raw.select(*(v.alias(c) for c, v in typed.items()), F.array_compact(F.array(*checks)).alias("_reasons"),
                      F.struct(*(F.col(c) for c in names)).alias("_record"), "_place")


def load_table(spark: SparkSession, source: str, target: str, spec: TableSpec, load: str) -> DataFrame:
    """Load the CSV files of ``source`` into the table folder ``target``; returns
    one row with ``rows_read``, ``rows_failed`` and ``rows_stored``.

    ``target/rejects`` gets the failed records with their reasons.  A counter
    table stores what each ``load`` adds in a partition of its own, so repeating a load
    replaces its own rows and nothing is counted twice.
    """
    part = lambda name: posixpath.join(target, name)
    read_csv_table(spark, source, spec).write.mode("overwrite").parquet(part("read"))
    read = spark.read.parquet(part("read"))
    failed = F.size("_reasons") > 0
    read.where(failed).select("_reasons", "_record", "_place").write.mode("overwrite").parquet(part("rejects"))
    rest = [c for c in spec.columns if c not in spec.keys]
    last = read.where(~failed).groupBy(*spec.keys).agg(F.max_by(F.struct(*rest), "_place").alias("_last"))
    rows = last.select(*spec.keys, "_last.*").select(*spec.columns)
    path = posixpath.join(part("rows"), f"load={load}") if spec.counters else part("rows")
    rows.write.mode("overwrite").parquet(path)
    counts = read.agg(F.count("*").alias("rows_read"), F.count_if(failed).alias("rows_failed"))
    stored = spark.read.schema(rows.schema).parquet(path).agg(F.count("*").alias("rows_stored"))
    return counts.select(F.lit(1).alias("_one"), "*").join(stored.select(F.lit(1).alias("_one"), "*"), "_one").drop("_one")


def stored_table(spark: SparkSession, target: str, spec: TableSpec) -> DataFrame:
    """The rows of a loaded table.  Counters are summed over all loads; of other
    numbers beside them, such as distinct viewers, the largest is a lower bound."""
    rows = spark.read.parquet(posixpath.join(target, "rows"))
    if not spec.counters:
        return rows
    rest = [c for c in spec.columns if c not in spec.keys]
    return rows.groupBy(*spec.keys).agg(*((F.sum if c in spec.counters else F.max)(c).alias(c) for c in rest))


def load_dataset(spark: SparkSession, source: str, target: str, specs: Mapping[str, TableSpec], load: str) -> DataFrame:
    """Load every table of ``specs`` from its folder below ``source`` into the one
    below ``target``, and report ``rows_read``, ``rows_failed`` and ``rows_stored`` by ``table_name``."""
    reports = [load_table(spark, posixpath.join(source, name), posixpath.join(target, name), spec, load)
               .select(F.lit(name).alias("table_name"), "rows_read", "rows_failed", "rows_stored") for name, spec in specs.items()]
    return reduce(DataFrame.unionByName, reports)


_VIDEO = {"videoid": "uuid"}

# The service's tables as its CSV exports have them.
SERVICE_TABLES = {
    "users": TableSpec(("userid",), {
        "userid": "uuid", "created_date": "timestamp_ntz", "email": "string", "firstname": "string", "lastname": "string",
        "account_status": "string", "last_login_date": "timestamp_ntz", "reputation": "int"}),
    "videos": TableSpec(("videoid",), {
        **_VIDEO, "userid": "uuid", "added_date": "timestamp_ntz", "name": "string", "description": "string", "location": "string",
        "location_type": "int", "preview_image_location": "string", "tags": "array<string>", "content_features": "vector(16)",
        "content_rating": "string", "category": "string", "language": "string", "views": "int", "youtube_id": "string"}),
    "comments": TableSpec(("commentid",), {
        "commentid": "uuid", **_VIDEO, "userid": "uuid", "comment": "string", "sentiment_score": "float"}),
    "video_ratings_by_user": TableSpec(("videoid", "userid"), {
        **_VIDEO, "userid": "uuid", "rating": "int", "rating_date": "timestamp_ntz"}),
    "latest_videos": TableSpec(("videoid",), {
        "day": "date", "added_date": "timestamp_ntz", **_VIDEO, "name": "string", "preview_image_location": "string",
        "userid": "uuid", "content_rating": "string", "category": "string"}),
    "tag_counts": TableSpec(("tag",), {"tag": "string", "count": "bigint"}, ("count",)),
    "comments_by_user": TableSpec(("commentid",), {
        "userid": "uuid", "commentid": "uuid", "comment_time": "timestamp", **_VIDEO, "comment": "string", "sentiment_score": "float"}),
    "user_preferences": TableSpec(("userid",), {
        "userid": "uuid", "tag_preferences": "map<string,float>", "category_preferences": "map<string,float>"}),
    "tags": TableSpec(("tag",), {
        "tag": "string", "related_tags": "array<string>", "category": "string", "tag_vector": "array<float>"}),
    "video_ratings": TableSpec(("videoid",), {**_VIDEO, "rating_counter": "bigint", "rating_total": "bigint"}, ("rating_counter", "rating_total")),
    "video_playback_stats": TableSpec(("videoid",), {
        **_VIDEO, "views": "bigint", "total_play_time": "bigint", "complete_views": "bigint", "unique_viewers": "bigint"},
        ("views", "total_play_time", "complete_views")),
}
