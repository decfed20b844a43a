"""Loading CSV files by column spec, with rows made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from clipframe.sources.csv_dataset import TableSpec, load_table, read_csv_table, stored_table

IDS = [f"{i:08d}-0000-4000-8000-00000000000a" for i in range(9)]
ITEMS = TableSpec(("id",), {"id": "uuid", "added": "timestamp_ntz", "text": "string", "tags": "array<string>", "spot": "vector(2)",
                            "likes": "map<string,float>", "n": "int"})
COUNTS = TableSpec(("id",), {"id": "uuid", "views": "bigint", "viewers": "bigint"}, ("views",))


def write(path, header, rows, name="a.csv"):
    path.mkdir(exist_ok=True)
    with open(path / name, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])
    return str(path)


def test_records_are_typed_or_set_aside(spark, tmp_path):
    text = 'two\nlines, a "quote", a \\ and\r\nmore'
    rows = [
        [IDS[0].upper(), "2024-01-02 03:04:05.000006", text, '["b", "a,b"]', "[1, 2.5]", '{"x": 0.5}', "7"],
        [IDS[1], "null", "", "", "NULL", "", ""],
        [IDS[2], "2024-02-30", "x", "", "", "", "1"],
        [IDS[3], "", "x", "", "[1]", "", "1.5"],
        [IDS[4], "", "x", "", "[1, NaN]", "{broken", "1"],
        ["", "", "no key", "", "", "", ""],
        ["abc", "", "no uuid", "", "", "", ""],
        [IDS[5], "", "too few"],
        [IDS[6]] + [""] * 7,
    ]
    got = read_csv_table(spark, write(tmp_path / "items", list(ITEMS.columns), rows), ITEMS).collect()
    assert [r._reasons for r in got] == [
        [], [], ["added is no timestamp_ntz"], ["spot is no vector(2)", "n is no int"],
        ["spot is no vector(2)", "likes is no map<string,float>"], ["id is missing"], ["id is no uuid"], ["cell count"], ["cell count"]]
    first, second = got[0], got[1]
    assert tuple(first)[:7] == (IDS[0], dt.datetime(2024, 1, 2, 3, 4, 5, 6), text, ["b", "a,b"], [1.0, 2.5], {"x": 0.5}, 7)
    assert tuple(second)[:7] == (IDS[1],) + (None,) * 6


def test_later_records_replace_earlier_ones(spark, tmp_path):
    row = lambda i, text: [IDS[i], "", text, "", "", "", ""]
    source = write(tmp_path / "items", list(ITEMS.columns), [row(0, "old"), row(1, "only"), row(0, "newer"), ["bad", *row(0, "x")[1:]]])
    write(tmp_path / "items", list(ITEMS.columns), [row(0, "newest")], "b.csv")
    report = load_table(spark, source, str(tmp_path / "out"), ITEMS, "one").first()
    assert report.asDict() == {"rows_read": 5, "rows_failed": 1, "rows_stored": 2}
    assert {r.id: r.text for r in stored_table(spark, str(tmp_path / "out"), ITEMS).collect()} == {IDS[0]: "newest", IDS[1]: "only"}
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()
    assert [(r._reasons, r._record.id) for r in rejects] == [(["id is no uuid"], "bad")]


@pytest.mark.parametrize("again", [1, 2])
def test_counters_add_up_and_repeated_loads_do_not(spark, tmp_path, again):
    target = str(tmp_path / "out")
    for load, views in (("one", 5), ("two", 3)):
        source = write(tmp_path / load, list(COUNTS.columns), [[IDS[0], views, 2], [IDS[views], 1, 1]])
        for _ in range(again):
            load_table(spark, source, target, COUNTS, load)
    found = {r.id: (r.views, r.viewers) for r in stored_table(spark, target, COUNTS).collect()}
    assert found == {IDS[0]: (8, 2), IDS[5]: (1, 1), IDS[3]: (1, 1)}
