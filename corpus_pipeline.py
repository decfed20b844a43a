"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept.  ``run`` applies them to the table ``documents``, and writes
every stage's result as Parquet in the cluster's shared folder before the next
one reads it, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.llm import frames
from clipframe.llm.jaccard_join import keep_one_of_each
from clipframe.llm.mixing import mixed_copies
from clipframe.llm.packing import pack_documents
from clipframe.llm.quality import fit_quality, keep_good
from clipframe.llm.queries import tokenizer_definition
from clipframe.llm.toxicity import drop_toxic, fit_toxicity


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, accepts."""
    frames.use_small_batches(spark)
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def civil_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity models, trained on ``labels``, let pass."""
    frames.use_small_batches(spark)
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    frames.use_small_batches(spark)
    return keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_copies(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    frames.use_small_batches(spark)
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("mixing", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = frames.read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = frames.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
