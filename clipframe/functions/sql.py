"""The service's functions for SQL users.

``register_functions`` makes them callable by name in every query of a
session.  They are SQL expressions themselves, so Spark inlines and compiles
them like built-in ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Name and parameters, result type, and body.  NULL numbers count as 0.
FUNCTIONS = {
    "avg_rating(rating_counter BIGINT, rating_total BIGINT)": ("DOUBLE", """
        CASE WHEN rating_counter > 0 THEN
            CAST((20 * coalesce(rating_total, 0) + rating_counter) DIV (2 * rating_counter) AS DOUBLE) / 10
        ELSE 0D END"""),
    "popularity_score(views BIGINT, rating_counter BIGINT, rating_total BIGINT)": ("DOUBLE", """
        CASE WHEN views > 0 AND rating_counter > 0 THEN
            log10(CAST(views AS DOUBLE)) * CAST(coalesce(rating_total, 0) AS DOUBLE) / CAST(rating_counter AS DOUBLE)
        ELSE 0D END"""),
    "redact_email_domain(email STRING)": ("STRING", """
        CASE WHEN instr(email, '@') > 1 THEN concat(substr(email, 1, instr(email, '@')), 'redacted.com') ELSE email END"""),
    "sample_uuid(name STRING)": ("STRING", """
        concat(substr(md5(name), 1, 8), '-', substr(md5(name), 9, 4), '-3', substr(md5(name), 14, 3), '-',
               translate(substr(md5(name), 17, 1), '0123456789abcdef', '89ab89ab89ab89ab'), substr(md5(name), 18, 3), '-',
               substr(md5(name), 21, 12))"""),
}


def register_functions(spark: SparkSession) -> None:
    """Define ``avg_rating``, ``popularity_score``, ``redact_email_domain`` and
    ``sample_uuid`` for the session, replacing earlier definitions."""
    for signature, (result, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {result} RETURN {body}")
