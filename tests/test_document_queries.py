"""A caller's own conditions over nested documents, made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from clipframe.functions.sql import register_functions
from clipframe.operators.documents import Condition, DocumentQuery, find_documents, query_documents


def documents(spark):
    rows = [("a", "one", {"x": {"y": 3}}, ["t"], 4, 2, '{"deep": {"er": 5}}'), ("b", "two", {"x": {"y": 1}}, ["t", "u"], 4, 0, '{"deep": 1}'),
            ("c", "three", None, None, None, 1, None), ("d", "four", {"x": {"y": 3}}, [], 1, 1, '{"deep": {"er": "text"}}')]
    docs = spark.createDataFrame(rows, "_id string, name string, m map<string,struct<y:int>>, tags array<string>, n int, of int, extra string")
    return docs.withColumn("extra", F.parse_json("extra"))


def found(docs, *where, sort="n", limit=None):
    rows = query_documents(docs, [DocumentQuery("q", where, sort, limit)]).collect()
    return [r._id for r in sorted(rows, key=lambda r: r.position)]


def test_conditions_on_any_path(spark):
    docs = documents(spark)
    assert found(docs, Condition("m.x.y", "=", 3)) == ["a", "d"]
    assert found(docs, Condition("n", ">=", 2, over="of")) == ["a"]  # a zero divisor never matches
    assert found(docs, Condition("tags", "holds", "t"), Condition("name", ">", "p")) == ["b"]
    assert found(docs, Condition("extra.deep.er", ">", 4)) == ["a"]
    assert found(docs, Condition("no.such.path", "<", 4)) == found(docs, Condition("n.deeper", "=", 4)) == found(docs, Condition("tags", "=", "t")) == []
    assert found(docs, Condition("name", "=", 4)) == []
    assert found(docs, sort="n") == ["a", "b", "d", "c"] and found(docs, sort="missing", limit=2) == ["a", "b"]


def test_conditions_as_columns(spark):
    rows = find_documents(documents(spark), F.size("tags") == 1, [F.col("_id").desc()]).collect()
    assert [(r._id, r.position) for r in rows] == [("a", 1)]


def test_sql_functions(spark):
    register_functions(spark)
    row = spark.sql("""SELECT avg_rating(4, 13), avg_rating(0, 3), avg_rating(NULL, NULL), popularity_score(100, 2, 9), popularity_score(0, 2, 9),
                       redact_email_domain('a@b@c'), redact_email_domain('@b'), redact_email_domain(NULL), sample_uuid('video1'), sample_uuid(NULL)""").first()
    assert tuple(row) == (3.3, 0.0, 0.0, 9.0, 0.0, "a@redacted.com", "@b", None, "b7a304ea-5fca-3b1e-b086-8218f75ea816", None)
