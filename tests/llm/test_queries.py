"""The corpus queries over small tables: folds, thresholds and columns."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
import pytest

from clipframe.llm import frames, queries

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def fold_of(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize("query, label, folds, held_out, threshold", [
    (queries.quality_scores, "quality", 4, 2, 0.7), (queries.toxicity_scores, "toxic", 5, 0, 0.5)])
def test_classifiers_hold_out_their_fold(spark, tables, tmp_path, query, label, folds, held_out, threshold):
    found = {r.doc_id: r for r in query(spark, tables).collect()}
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert len(found) == docs.select("doc_id").distinct().count()
    for i, r in found.items():
        assert r.held_out == (fold_of(i, folds) == held_out)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold)

    # Labels of the held-out fold turned round: no score may change.
    labels = spark.read.parquet(f"{tables}/labels.parquet").toPandas()
    turned = labels.doc_id.map(lambda i: fold_of(i, folds) == held_out)
    labels.loc[turned, label] = 1 - labels.loc[turned, label]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels).write.parquet(str(tmp_path / "labels.parquet"))
    again = {r.doc_id: r.score for r in query(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r.score for i, r in found.items()}, abs=1e-6)


def test_languages_hold_out_their_fold(spark, tables):
    known = {r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("lang").distinct().collect()}
    for r in queries.document_languages(spark, tables).collect():
        assert r.held_out == (fold_of(r.doc_id, 4) == 2)
        assert r.lang_pred in known | {"und"} and 0 <= r.score <= 1


def test_workers_get_small_batches(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"])

    before = spark.conf.get(BATCH)
    try:
        frames.use_small_batches(spark, 100)
        found = [r.n for r in spark.range(0, 1050, 1, 2).mapInArrow(sizes, "n long").collect()]
    finally:
        spark.conf.set(BATCH, before)
    assert sum(found) == 1050 and max(found) == 100
