"""Comparing a Spark result with rows from DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FLOAT_TOL = 1e-6


def canon(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return abs(a - b) <= FLOAT_TOL * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(left: list, right: list, limit: int = 5) -> list[str]:
    """Differences between two row lists, ignoring order."""
    lc = sorted((tuple(canon(x) for x in r) for r in left), key=_sort_key)
    rc = sorted((tuple(canon(x) for x in r) for r in right), key=_sort_key)
    out = []
    if len(lc) != len(rc):
        out.append(f"row counts differ: {len(lc)} != {len(rc)}")
    for a, b in zip(lc, rc):
        if not close(a, b):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
