"""CSV lines that are hard to split, logs that cannot be read, and users who
rated most videos."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from clipframe.session import work_path
from clipframe.sources.tables import read_if_written

ID = "00000000-0000-4000-8000-000000000001"


def cells(name="n", videoid=ID, views="7"):
    return [videoid, "2024-01-01T00:00:00Z", name, "", "", "u", "c", "en", views]


def test_only_a_missing_table_reads_as_none(spark):
    path = work_path(spark, "tables", "unreadable")
    assert read_if_written(spark, path) is None
    spark.range(3).write.parquet(path)
    local = path.removeprefix("file:")
    for name in os.listdir(local):
        if name.startswith("part-"):
            with open(os.path.join(local, name), "wb") as f:
                f.write(b"not parquet")  # damaged on purpose
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_written(spark, path).collect()
