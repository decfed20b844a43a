"""The corpus operators as jobs over the tables of a folder.

Each job reads ``documents`` (or the table it names) below ``tables_dir`` in
full and returns one row per document, vector or page unless it says
otherwise.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.llm import frames
from clipframe.llm.divergence import audit_sources
from clipframe.llm.fingerprints import as_text, compare_with_next
from clipframe.llm.html_text import extract_text
from clipframe.llm.jaccard_join import link_near_duplicates
from clipframe.llm.language import fit_languages, predict_languages
from clipframe.llm.lexicon import decode_ids, encode_texts, fit_lexicon
from clipframe.llm.mixing import mix_documents, words_taken
from clipframe.llm.packing import pack_documents
from clipframe.llm.quality import fit_quality, score_quality
from clipframe.llm.tokens import read_token_files, with_checksums, write_token_files
from clipframe.llm.top_products import top_products
from clipframe.llm.toxicity import fit_toxicity, score_toxicity
from clipframe.llm.vector_codes import compress_vectors
from clipframe.session import work_path

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_definition() -> str:
    """The tokenizer's JSON text, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from ``labels.toxic`` outside the
    held-out fold (one document in five)."""
    docs = frames.read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(frames.fold("doc_id", 5) != 0)
    scored = score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"])
    return scored.select("doc_id", (frames.fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from ``labels.quality`` outside the
    held-out fold (one document in four)."""
    docs = frames.read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(frames.fold("doc_id", 4) != 2)
    scored = score_quality(docs, fit_quality(docs, labels), ["doc_id"])
    return scored.select("doc_id", (frames.fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from ``documents.lang`` outside the
    held-out fold (one document in four)."""
    docs = frames.read_documents(spark, tables_dir)
    found = predict_languages(docs, fit_languages(docs.where(frames.fold("doc_id", 4) != 2)), ["doc_id"])
    return found.select("doc_id", (frames.fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, and report from the files where
    each document starts, its number of ids and their checksum."""
    path = work_path(spark, "corpus", f"tokens-{uuid.uuid4().hex}")
    write_token_files(frames.read_documents(spark, tables_dir), path, tokenizer_definition())
    return with_checksums(read_token_files(spark, path))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 ids."""
    return pack_documents(frames.read_documents(spark, tables_dir), tokenizer_definition())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that links of at least 90 % common three-word
    shingles hold together."""
    frames.use_small_batches(spark)
    return link_near_duplicates(frames.read_documents(spark, tables_dir))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and
    3 in turn, and which is as large as the corpus."""
    return words_taken(*mix_documents(frames.read_documents(spark, tables_dir)))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike the
    fingerprints are."""
    found = compare_with_next(frames.read_documents(spark, tables_dir))
    return found.withColumns({c: as_text(F.col(c)) for c in ("fingerprint", "edited_fingerprint")})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"), ["page_id", "url"])


def nearest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For one vector in fifty, the five others with the largest inner product."""
    return top_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document through a lexicon of the corpus's frequent words,
    decode the ids again, and report digests of both."""
    docs, definition = frames.read_documents(spark, tables_dir), tokenizer_definition()
    tokens = decode_ids(encode_texts(docs, definition, fit_lexicon(docs, definition), ["doc_id"]), definition)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's vocabulary lies from the other sources of its
    language, and the terms that set it apart."""
    return audit_sources(frames.read_documents(spark, tables_dir))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 16-byte code for every vector, its error, the error summed over all
    vectors with the same label, and a digest of the codebooks."""
    found, codebooks = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    found = frames.stored(found, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    sums = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return found.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
