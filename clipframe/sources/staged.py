"""Staged collector records: one JSON object per file.

Read with a declared nested schema (no inference pass over the files);
files Spark treats as hidden (names starting with '_' or '.', such as the
``_manifest.json`` a collector writes) are skipped, and files that do not
parse land in a corrupt-record column that the reader filters out and
reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.functions.text import is_blank

SEGMENT = T.StructType([
    T.StructField("start", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

TRANSCRIPT = T.StructType([
    T.StructField("available", T.BooleanType()),
    T.StructField("language", T.StringType()),
    T.StructField("language_code", T.StringType()),
    T.StructField("is_generated", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("segments", T.ArrayType(SEGMENT)),
    T.StructField("error", T.StringType()),
    T.StructField("error_type", T.StringType()),
])

STAGED_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("thumbnail", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("collected_at", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("transcript", TRANSCRIPT),
    T.StructField("enhanced_description", T.StringType()),
    T.StructField("enhancement_metadata", T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("generated_at", T.StringType()),
        T.StructField("transcript_words_used", T.IntegerType()),
    ])),
])


def read_staged_json(spark: SparkSession, path: str, schema: T.StructType = STAGED_SCHEMA
                     ) -> tuple[DataFrame, DataFrame]:
    """(usable records, rejected files with reason) from a folder of
    one-object JSON files.  Usable records have a non-blank video_id, title
    and published_at, and a non-blank description or enhanced_description."""
    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    raw = (spark.read.schema(full).option("multiLine", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record").json(path)
           .withColumn("file", F.col("_metadata.file_path")))
    reason = (F.when(F.col("_corrupt_record").isNotNull(), "corrupt")
              .when(is_blank("video_id"), "missing_id")
              .when(is_blank("title"), "missing_title")
              .when(is_blank("published_at"), "missing_published_at")
              .when(is_blank("description") & is_blank("enhanced_description"), "missing_description"))
    checked = raw.withColumn("reason", reason)
    good = checked.filter(F.col("reason").isNull()).drop("reason", "_corrupt_record")
    bad = checked.filter(F.col("reason").isNotNull()).select("file", "video_id", "reason")
    return good, bad
