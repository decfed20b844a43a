"""Vector and keyword search checked against brute force in NumPy/Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from clipframe.operators import vectors as vec
from clipframe.sources.tables import read_table


@pytest.fixture(scope="module")
def videos(spark, small_dir):
    return read_table(spark, small_dir, "videos")


def ok_matrix(videos_df):
    rows = [(r["videoid"], r["vec"]) for r in vec.ok_vectors(videos_df).where("norm > 0").collect()]
    ids = [r[0] for r in rows]
    m = np.array([np.asarray(r[1], dtype=float) for r in rows])
    return ids, m / np.linalg.norm(m, axis=1, keepdims=True)


def exact_neighbours(ids, unit, k):
    sims = unit @ unit.T
    out = {}
    for i, q in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-sims[i, j], ids[j]))
        out[q] = (order[:k], sims[i])
    return out


def test_approximate_neighbours_recall(spark, videos):
    ids, unit = ok_matrix(videos)
    k = 10
    exact = exact_neighbours(ids, unit, k)
    got = {}
    for r in vec.similar_videos(videos, k, exact=False).collect():
        got.setdefault(r["videoid"], []).append(r["similar_id"])
    recalls = []
    index = {v: i for i, v in enumerate(ids)}
    for q, (order, sims) in exact.items():
        kth = sims[order[-1]]
        allowed = {ids[j] for j in range(len(ids)) if j != index[q] and sims[j] >= kth - 1e-12}
        want = {ids[j] for j in order}
        hit = len([x for x in got.get(q, []) if x in allowed])
        recalls.append(min(hit, len(want)) / len(want))
        assert len(got.get(q, [])) == k
    assert sum(recalls) / len(recalls) >= 0.9


def test_approximate_search_finds_k_in_a_small_catalogue(spark, videos):
    few = videos.join(vec.ok_vectors(videos).where("norm > 0").select("videoid").orderBy("videoid").limit(25), "videoid").checkpoint()
    found = Counter(r["videoid"] for r in vec.similar_videos(few, 10, exact=False).collect())
    assert len(found) == 25 and set(found.values()) == {10}


def test_exact_neighbours_with_duplicates_and_zero_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    rows = [(f"v{i:03d}", [float(x) for x in base[i]]) for i in range(40)]
    rows += [(f"c{i:03d}", [float(x) for x in base[0] * (i + 1)]) for i in range(6)]  # scaled copies
    rows += [("zero", [0.0] * 16), ("short", [1.0] * 8), ("nan", [float("nan")] + [0.0] * 15)]
    df = spark.createDataFrame(rows, "videoid string, content_features array<float>")
    got = {}
    for r in vec.similar_videos(df, 5, exact=True).collect():
        got.setdefault(r["videoid"], []).append((r["rank"], r["similar_id"], r["score"]))
    ids, unit = ok_matrix(df)
    exact = exact_neighbours(ids, unit, 5)
    assert set(got) == set(ids)
    for q, (order, sims) in exact.items():
        mine = [x[1] for x in sorted(got[q])]
        want = [ids[j] for j in order]
        # Scores equal to within float error may swap places.
        assert [round(sims[ids.index(x)], 9) for x in mine] == [round(sims[j], 9) for j in order], q
        assert set(mine) == set(want) or len(set(round(sims[j], 9) for j in order)) < len(order)


def test_knn_metrics_match_numpy(spark, videos):
    q = [0.3] * 8 + [-0.2] * 8
    rows = vec.ok_vectors(videos).collect()
    m = np.array([np.asarray(r["vec"], dtype=float) for r in rows])
    ids = [r["videoid"] for r in rows]
    qa = np.asarray(q)
    for metric, score, best in [("dot", m @ qa, -1), ("euclidean", np.linalg.norm(m - qa, axis=1), 1)]:
        got = vec.knn(videos, q, 10, metric).collect()
        order = sorted(range(len(ids)), key=lambda i: (best * score[i], ids[i]))[:10]
        assert [r["videoid"] for r in got] == [ids[i] for i in order]
        assert [r["score"] for r in got] == pytest.approx([score[i] for i in order], rel=1e-9)


def test_pca_matches_numpy_up_to_sign(spark, videos, tmp_path):
    out = vec.reduce_pca(spark, videos, 4, model_dir=str(tmp_path / "pca")).orderBy("videoid").collect()
    rows = vec.ok_vectors(videos).orderBy("videoid").collect()
    x = np.array([np.asarray(r["vec"], dtype=float) for r in rows])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1][:4]
    proj = xc @ vecs[:, order]
    got = np.array([r["reduced"] for r in out])
    for j in range(4):
        sign = 1.0 if np.dot(got[:, j], proj[:, j]) >= 0 else -1.0
        assert np.allclose(sign * got[:, j], proj[:, j], atol=1e-6)
    share = vals[order] / vals.sum()
    assert np.allclose(out[0]["explained"], share, atol=1e-9)
    assert (tmp_path / "pca" / "mean").exists()


def test_full_width_pca_passes_vectors_through(spark, videos):
    out = vec.reduce_pca(spark, videos, 16).first()
    assert out["explained"] is None and len(out["reduced"]) == 16


def test_embeddings_blank_and_missing_encoder(spark):
    df = spark.createDataFrame([("a", "data modeling"), ("b", "  "), ("c", None)], "id string, text string")
    got = {r["id"]: r["embedding"] for r in vec.embed(df, "text", vec.HashingEncoder(16)).collect()}
    assert got["b"] is None and got["c"] is None
    assert len(got["a"]) == 16 and abs(math.sqrt(sum(x * x for x in got["a"])) - 1) < 1e-5
    none = vec.embed(df, "text", None).collect()
    assert all(r["embedding"] is None for r in none)


# --------------------------------------------------------------------------
# Keyword search


def test_semantic_search_uses_the_same_encoder(spark, videos):
    enc = vec.HashingEncoder(16)
    got = vec.semantic_search(videos, "replica data", enc, 5).collect()
    assert len(got) == 5 and got[0]["score"] >= got[-1]["score"]


@pytest.mark.parametrize("exact", [True, False])
def test_products_are_screened_inside_the_tasks(exact):
    rng = np.random.default_rng(5)
    x, q = rng.normal(size=(3000, 8)) * rng.uniform(0.2, 3, (3000, 1)), rng.normal(size=(70, 8))
    x[100:1100] = x[7]  # a thousand copies
    ids, qids = rng.permutation(3000), np.arange(70) * 3
    out = np.repeat(qids, 40), rng.integers(0, 3000, 70 * 40)
    centres = x[:30]
    cell = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
    radii = np.array([max([np.linalg.norm(v - centres[c]) for v in x[cell == c]], default=0) for c in range(30)])
    parts = list(vec.best_products(qids, q, ids, x, cell, out, centres, radii, np.bincount(cell, minlength=30),
                                   np.linalg.norm(x, axis=1).max(), 5, 2 if exact else 30, exact, rows=32))
    got = {}
    for a, b, s in parts:
        for i, j, p in zip(a.tolist(), b.tolist(), s.tolist()):
            got.setdefault(i, []).append((j, p))
    barred = set(zip(*(v.tolist() for v in out)))
    for i, v in zip(qids.tolist(), q):
        score = v[0] * x[:, 0]
        for d in range(1, 8):
            score = score + v[d] * x[:, d]
        want = sorted(((int(j), float(s)) for j, s in zip(ids, score) if (i, int(j)) not in barred), key=lambda p: (-p[1], p[0]))
        assert got[i] == want[:5]


def test_recommendations_from_copies_the_user_has_partly_seen(spark):
    # Made-up votes: the user has rated some copies of the nearest vector, and all of the next.
    from pyspark.sql import functions as F

    east, north = [1.0] + [0.0] * 15, [1.0, 0.5] + [0.0] * 14
    rows = [(f"e{i:02d}", east) for i in range(20)] + [("n1", north), ("n2", north), ("w", [-1.0] + [0.0] * 15)]
    videos = spark.createDataFrame(rows, "videoid string, content_features array<float>")
    ratings = spark.createDataFrame([(v, "u", 5) for v in [f"e{i:02d}" for i in range(0, 18)] + ["n1", "n2"]],
                                    "videoid string, userid string, rating int").withColumn("rating_date", F.current_timestamp())
    got = vec.content_recs(ratings, videos, 3).orderBy("rank").collect()
    assert [r["videoid"] for r in got] == ["e18", "e19", "w"]


def test_approximate_search_returns_as_many_rows_as_asked_from_several_parts(spark, videos, monkeypatch):
    monkeypatch.setattr(vec, "ITEM_PART", 50)
    monkeypatch.setattr(vec, "QUERY_PART", 40)
    ids, unit = ok_matrix(videos)
    found = Counter(r["videoid"] for r in vec.similar_videos(videos, 10, exact=False).collect())
    assert set(found) == set(ids) and set(found.values()) == {10}
    exact = exact_neighbours(ids, unit, 5)
    for r in vec.similar_videos(videos, 5, exact=True).collect():
        order, sims = exact[r["videoid"]]
        assert r["score"] == pytest.approx(sims[order[r["rank"] - 1]], abs=1e-9)


@pytest.mark.parametrize("excluding", [False, True])
def test_many_query_search_stores_no_copies_of_vectors(spark, monkeypatch, excluding):
    monkeypatch.setattr(vec, "ITEM_PART", 100)
    monkeypatch.setattr(vec, "QUERY_PART", 50)
    x = np.random.default_rng(8).normal(size=(400, 4))
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, u array<double>")
    barred = {(q, i) for q in range(120) for i in range(q % 7, 400, 7)} if excluding else set()
    exclude = spark.createDataFrame(sorted(barred), "qid long, id long") if excluding else None
    top = vec.top_products(items.filter("id < 120").withColumnRenamed("id", "qid"), items, 3, 4, exclude=exclude)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan
    got = {(r["qid"], r["rank"]): r["id"] for r in top.collect()}
    for q in range(120):
        want = sorted((i for i in range(400) if (q, i) not in barred), key=lambda i: -(x[q] @ x[i]))[:3]
        assert [got[q, r] for r in (1, 2, 3)] == want
