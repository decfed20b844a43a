"""General table operators over the service's keyed tables: filters by
lists and map keys, static per-partition columns, collection statistics,
element access, metric-vector slots, defaults for omitted columns,
conditional merges, JSON lines and weighted parent assignment.

All are built-in expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.functions.ids import name_uuid


def filter_in(df: DataFrame, cols: Sequence[str], values: Sequence) -> DataFrame:
    """``col IN (...)`` for one column, or tuple ``IN`` for several; an empty
    list matches nothing.  The literals stay a filter the Parquet scan can
    use; for a key table of any size use a ``left_semi`` join instead."""
    cols = list(cols)
    if not values:
        return df.limit(0)
    if len(cols) == 1:
        return df.filter(F.col(cols[0]).isin([v[0] if isinstance(v, tuple) else v for v in values]))
    cond = None
    for v in values:
        c = None
        for name, x in zip(cols, v):
            e = F.col(name) == F.lit(x)
            c = e if c is None else (c & e)
        cond = c if cond is None else (cond | c)
    return df.filter(cond)


def with_key(df: DataFrame, map_col: str, key: str) -> DataFrame:
    """Rows whose map column contains ``key`` (``CONTAINS KEY``)."""
    return df.filter(F.coalesce(F.map_contains_key(map_col, F.lit(key)), F.lit(False)))


def with_static(df: DataFrame, partition_key: Sequence[str], cols: Sequence[str], order: str) -> DataFrame:
    """Give every row of a partition the same values for ``cols``: those of
    the partition's row with the greatest ``order`` (a grouped max joined
    back, not a window over a possibly hot partition)."""
    keys = list(partition_key)
    latest = df.groupBy(*keys).agg(F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_s"))
    latest = latest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in cols])
    return df.drop(*cols).join(latest, keys, "left").select(df.columns)


def collection_stats(df: DataFrame, col: str) -> DataFrame:
    """Size, min, max, sum and mean of an array column (as double), or, for
    a map column, its size and its keys and values."""
    dtype = df.schema[col].dataType.simpleString()
    c = F.col(col)
    if dtype.startswith("map"):
        return df.withColumns({f"{col}_count": F.size(c), f"{col}_keys": F.map_keys(c),
                               f"{col}_values": F.map_values(c)})
    as_double = F.transform(c, lambda x: x.cast("double"))
    total = F.aggregate(as_double, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return df.withColumns({
        f"{col}_count": F.size(c), f"{col}_min": F.array_min(as_double), f"{col}_max": F.array_max(as_double),
        f"{col}_sum": F.when(c.isNotNull(), total),
        f"{col}_avg": F.when(F.size(c) > 0, total / F.size(c)),
    })


def element(col: str, key) -> Column:
    """One map value by key, or, for a set column, the element itself when
    present (``tags['x']``); NULL when absent."""
    return F.when(F.col(col).isNotNull(), F.expr(f"try_element_at({col}, {_sql_literal(key)})"))


def set_element(col: str, value: str) -> Column:
    return F.when(F.array_contains(col, F.lit(value)), F.lit(value))


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(v)


def unpack_metrics(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Metric-vector slots as named columns (slot i to ``names[i]``)."""
    return df.withColumns({n: F.get(col, i) for i, n in enumerate(names)})


def fill_defaults(df: DataFrame, key_cols: Sequence[str], as_of, timestamps: Sequence[str] = (),
                  dates: Sequence[str] = (), ids: Sequence[str] = ()) -> DataFrame:
    """Defaults for omitted columns: timestamps and dates take ``as_of``;
    ids are derived from the row key (name-based), so a retried write
    produces the same id."""
    asof = F.lit(as_of).cast("timestamp")
    key = F.concat_ws("\u0001", *[F.col(k).cast("string") for k in key_cols])
    out = {}
    for c in timestamps:
        out[c] = F.coalesce(F.col(c), asof.cast(df.schema[c].dataType)) if c in df.columns else asof
    for c in dates:
        out[c] = F.coalesce(F.col(c), F.to_date(asof)) if c in df.columns else F.to_date(asof)
    for c in ids:
        derived = name_uuid(F.concat(F.lit(c + ":"), key))
        out[c] = F.coalesce(F.col(c), derived) if c in df.columns else derived
    return df.withColumns(out)


def truncate_vectors(df: DataFrame, col: str, k: int) -> DataFrame:
    """The first ``k`` components of a vector column."""
    return df.withColumn(col, F.slice(col, 1, k))


def merge_if(base: DataFrame, changes: DataFrame, keys: Sequence[str], condition: Column | None = None
             ) -> tuple[DataFrame, DataFrame]:
    """Conditional writes against the prior snapshot.

    Without ``condition``: ``IF NOT EXISTS`` (a change applies only to keys
    absent from ``base``).  With it: ``IF condition``, evaluated on the
    joined row, whose base columns carry the ``old_`` prefix.  Returns the
    new snapshot and the changes with an ``applied`` flag."""
    keys = list(keys)
    old = base.select(*keys, *[F.col(c).alias(f"old_{c}") for c in base.columns if c not in keys]).withColumn(
        "_exists", F.lit(True))
    joined = changes.join(old, keys, "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    applied = ~exists if condition is None else (exists & F.coalesce(condition, F.lit(False)))
    flagged = joined.withColumn("applied", applied)
    report = flagged.select(*changes.columns, "applied")
    winners = flagged.filter("applied").select(*changes.columns)
    snapshot = base.join(winners.select(*keys), keys, "left_anti").unionByName(
        winners.select(base.columns), allowMissingColumns=False)
    return snapshot, report


def read_jsonl(spark, path: str, schema) -> DataFrame:
    """JSON lines with a declared schema; a vector given as a string is
    rejected (it does not parse as an array, so the field is NULL and the
    raw line lands in ``_corrupt_record``)."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    return spark.read.schema(full).option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", "_corrupt_record").json(path)


def write_jsonl(df: DataFrame, path: str) -> str:
    """One JSON object per line, arrays as native JSON arrays."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def assign_weighted(rows: DataFrame, parents: DataFrame, parent_key: str, weight: str, seed: int,
                    row_key: str) -> DataFrame:
    """Give each row a parent, drawn with replacement in proportion to an
    integer weight.  Each parent owns the slot range starting at the sum of
    the weights before it (a distributed prefix sum); each row picks slot
    ``hash(seed, row key) mod total`` and joins on it, so the choice does
    not depend on partitioning."""
    from clipframe.operators.ordering import global_running_sum

    p = parents.select(parent_key, F.col(weight).cast("long").alias("_w")).filter(F.col("_w") > 0)
    total_w = p.agg(F.sum("_w")).first()[0] or 0
    if total_w == 0:
        return rows.withColumn(parent_key, F.lit(None).cast("string"))
    starts = global_running_sum(p, [F.col(parent_key).asc()], "_w", "_start")
    slots = starts.select(parent_key, F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_w") - 1))
                          .alias("_slot"))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col(row_key)), F.lit(total_w))
    return rows.withColumn("_slot", pick).join(slots, "_slot").drop("_slot")
