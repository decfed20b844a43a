"""Every job with a ``NAME_SQL`` constant beside it must return the same rows
as that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import clipframe.plans
from tests.frames import diff_rows, duck, spark_rows, sql_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(clipframe.plans.__path__):
        mod = importlib.import_module(f"clipframe.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, tables_dir, con, job, sql):
    cols, got = spark_rows(job(spark, tables_dir))
    want_cols, want = sql_rows(con, sql)
    assert cols == want_cols
    assert diff_rows(got, want) == []
