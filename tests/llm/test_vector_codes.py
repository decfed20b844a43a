"""Vector codes against plain assignment of every piece to every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clipframe.llm import vector_codes


def plain_codes(x, parts, entries, rounds):
    x = np.floor(256 * x.astype(np.float64)).astype(np.int64).reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    apart = lambda: np.stack([((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
    for _ in range(rounds):
        best = apart().argmin(2)
        for p in range(parts):
            for e in set(best[:, p].tolist()):
                books[p, e] = np.floor_divide(x[best[:, p] == e, p].sum(0), (best[:, p] == e).sum())
    return [bytes(c).hex() for c in apart().argmin(2).astype(np.uint8)], apart().min(2).sum(1).tolist(), books


@pytest.mark.parametrize("n,width,parts,entries", [(700, 8, 4, 20), (300, 6, 2, 64), (5, 4, 4, 64), (200, 3, 3, 1)])
def test_codes_equal_plain_assignment(spark, monkeypatch, n, width, parts, entries):
    monkeypatch.setattr(vector_codes, "CHUNK", 150)
    r = np.random.default_rng(n)
    x = (r.normal(size=(n, width)) * 0.02).astype(np.float32)  # coarse, so that many distances tie
    x[n // 2:] = x[:n - n // 2]
    x[0] = 900
    rows = [(i, v.tolist(), i % 3 or None, "kept") for i, v in enumerate(x)]
    rows += [(n, None, 1, ""), (n + 1, [1.0, None] * (width // 2), 1, ""), (n + 2, [math.nan] * width, 1, ""), (n + 3, [math.inf] * width, 1, ""),
             (n + 4, [3e38] * width, 1, ""), (n + 5, [], 1, ""), (n + 6, [0.5] * 2 * width, 1, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, ids string").repartition(3)
    found, books = vector_codes.compress_vectors(vectors, parts=parts, entries=entries)
    codes, errors, want = plain_codes(x, parts, entries, 2)
    assert np.array_equal(books, want)
    assert sorted(map(tuple, found.collect())) == sorted(
        ((i, i % 3 or None, c, e) for i, (c, e) in enumerate(zip(codes, errors))))


def test_repeated_ids_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.1, 0.2], 1), (1, [0.1, 0.2], 1), (None, [0.3, 0.2], None)], "vec_id long, embedding array<float>, label int")
    found, books = vector_codes.compress_vectors(vectors, parts=2)
    assert books.shape == (2, 3, 1) and sorted(found.select("vec_id").toPandas()["vec_id"].fillna(-1)) == [-1, 1, 1]
    found, books = vector_codes.compress_vectors(vectors.limit(0), parts=2)
    assert found.count() == 0 and books.size == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.array([(i, j) for i in range(16) for j in range(16)])
    walk = grid[vector_codes.hilbert_order(grid, bits=4)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
