"""Column builders on rows built here, including edge cases."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from clipframe.functions import masks, ratings, text, vectors


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("counter,total,want", [
    (5, 23, 4.6), (3, 14, 4.7), (8, 39, 4.9), (12, 58, 4.8), (4, 13, 3.3), (0, 0, 0.0), (2, 5, 2.5), (3, 10, 3.3),
])
def test_avg_rating_rounds_half_up(spark, counter, total, want):
    assert one(spark, ratings.avg_rating("n", "t"), [(counter, total)], "n long, t long") == [want]


@pytest.mark.parametrize("views,counter,total,want", [
    (120, 5, 23, 9.5642), (85, 3, 14, 9.0040), (210, 8, 39, 11.3208), (320, 12, 58, 12.1082),
    (150, 4, 13, 7.0723), (0, 4, 13, 0.0), (10, 0, 0, 0.0),
])
def test_popularity_score(spark, views, counter, total, want):
    got = one(spark, ratings.popularity_score("v", "n", "t"), [(views, counter, total)], "v long, n long, t long")
    assert got[0] == pytest.approx(want, abs=5e-5)


def test_weighted_rating_divides_by_rows_with_both_values(spark):
    rows = [(5, 10), (4, 5), (3, None)]
    df = spark.createDataFrame(rows, "r int, rep int")
    both = F.col("r").isNotNull() & F.col("rep").isNotNull()
    agg = df.agg(F.sum(F.when(both, F.col("r") * F.col("rep"))).alias("s"), F.count_if(both).alias("m"))
    assert agg.select(ratings.weighted_rating("s", "m")).first()[0] == 3.5
    assert spark.createDataFrame([(None, 0)], "s long, m long").select(
        ratings.weighted_rating("s", "m")).first()[0] == 0.0


def test_round_half_up_two_places(spark):
    # 0.285 is not exact in binary; the integer form still rounds it up.
    assert one(spark, ratings.round_half_up("a", "b", 2), [(57, 200)], "a long, b long") == [0.29]
    assert one(spark, ratings.round_half_up("a", "b", 2), [(1, 3)], "a long, b long") == [0.33]


@pytest.mark.parametrize("value,want", [
    ("alice@example.com", "a***************m"), ("ab", "**"), ("a", "*"), ("", ""), (None, None),
    ("é@ü", "é*ü"), ("日本語のメール", "日*****ル"),
])
def test_mask_inner(spark, value, want):
    assert one(spark, masks.mask_inner("e"), [(value,)], "e string") == [want]


@pytest.mark.parametrize("value,want", [
    ("bob@example.com", "bob@redacted.com"), ("@nobody.com", "@nobody.com"), ("plain", "plain"),
    ("a@b@c", "a@redacted.com"), (None, None),
])
def test_redact_email_domain(spark, value, want):
    assert one(spark, masks.redact_email_domain("e"), [(value,)], "e string") == [want]


def test_mask_hash_and_replace(spark):
    got = spark.createDataFrame([("Zoë@x.org",), (None,)], "e string").select(
        masks.mask_hash("e"), masks.mask_replace("e", "****"), masks.mask_all("e")).collect()
    assert got[0][0] == hashlib.sha256("Zoë@x.org".encode()).hexdigest()
    assert got[0][1] == "****" and got[0][2] == "*" * 9
    assert got[1][0] is None and got[1][1] is None and got[1][2] is None


def test_tag_set_trims_unicode_space_and_case(spark):
    rows = [(["  Replica", "replica ", "\tSHARD", "", " ", None, "ß"],), (None,), ([],)]
    got = one(spark, text.tag_set("t"), rows, "t array<string>")
    assert got == [["replica", "shard", "ß"], [], []]


def test_words_and_truncation(spark):
    s = "one　two\tthree\n\nfour  five"
    got = spark.createDataFrame([(s,)], "s string").select(
        text.word_count("s"), text.truncate_words("s", 3, "|cut"), text.truncate_words("s", 5, "|cut")).first()
    assert got[0] == 5
    assert got[1] == "one two three|cut"
    assert got[2] == s


def test_clean_text(spark):
    got = one(spark, text.clean_text("s"), [('  a\r\nb\t"c"   d  ',)], "s string")
    assert got == ["a b 'c' d"]


@pytest.mark.parametrize("vec,want", [
    (None, "null"), ([], "empty"), ([1.0] * 8, "wrong_width"), ([1.0] * 17, "wrong_width"),
    ([0.0] * 15 + [float("nan")], "not_finite"), ([0.0] * 15 + [float("inf")], "not_finite"),
    ([0.0] * 15 + [None], "not_finite"), ([0.0] * 16, "ok"), ([1e-38] * 16, "ok"), ([1e38] * 16, "ok"),
])
def test_vector_status(spark, vec, want):
    assert one(spark, vectors.vector_status("v", 16), [(vec,)], "v array<float>") == [want]


def test_norm_of_huge_floats_does_not_overflow(spark):
    got = one(spark, vectors.norm("v", 16), [([1e38] * 16,)], "v array<float>")[0]
    assert got == pytest.approx(4e38, rel=1e-6) and math.isfinite(got)


def test_cosine_const_zero_vector_is_null(spark):
    got = one(spark, vectors.cosine_const("v", [1.0] + [0.0] * 15), [([0.0] * 16,), ([2.0] + [0.0] * 15,)],
              "v array<float>")
    assert got[0] is None and got[1] == pytest.approx(1.0)
