"""Collector-record transcripts: coverage, track choice, assembly,
truncation, resume and description enrichment.

Per-record work (ordering a transcript's segments, choosing among a record's
caption tracks) happens inside the row with array functions; across records
everything is grouped aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.functions.text import is_blank, truncate_words, word_count, words
from clipframe.operators.catalog import merge_sources

TRUNCATION_NOTE = "\n\n[Transcript truncated for length]"


def chosen_records(staged: DataFrame) -> DataFrame:
    """One record per video_id by source priority."""
    return merge_sources(staged)


def transcript_coverage(chosen: DataFrame) -> DataFrame:
    avail = F.coalesce(F.col("transcript.available"), F.lit(False))
    gen = F.col("transcript.is_generated")
    err = F.col("transcript.error_type")
    return chosen.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(avail).alias("with_transcript"),
        F.count_if(~avail).alias("without_transcript"),
        F.count_if(avail & gen.eqNullSafe(True)).alias("generated"),
        F.count_if(avail & gen.eqNullSafe(False)).alias("manual"),
        F.count_if(~avail & (err == "disabled")).alias("disabled"),
        F.count_if(~avail & (err == "blocked")).alias("blocked"),
        F.count_if(~avail & (err == "unknown")).alias("unknown"),
    )


def best_transcript(chosen: DataFrame, languages: Sequence[str] = ("en",)) -> DataFrame:
    """The caption track to fetch: manual in language order, then generated
    in language order, then the first offered; lowest position within a
    tier and language."""
    langs = F.array(*[F.lit(x) for x in languages])
    t = chosen.filter(F.size("tracks") > 0).select("video_id", F.posexplode("tracks").alias("pos", "tr"))
    rank = F.array_position(langs, F.col("tr.language_code"))
    tier = (F.when(F.col("tr.is_generated").eqNullSafe(False) & (rank > 0), 0)
            .when(F.col("tr.is_generated").eqNullSafe(True) & (rank > 0), 1).otherwise(2))
    keyed = t.select("video_id", tier.alias("tier"), F.when(tier < 2, rank).otherwise(0).alias("lang"),
                     (F.col("pos") + 1).alias("position"), "tr")
    best = keyed.groupBy("video_id").agg(F.min(F.struct("tier", "lang", "position", "tr")).alias("b"))
    return best.select("video_id", F.col("b.tr.language_code").alias("language_code"),
                       F.col("b.tr.is_generated").alias("is_generated"), F.col("b.position").cast("int").alias("position"))


def assemble_transcripts(chosen: DataFrame) -> DataFrame:
    """Transcript text rebuilt from its segments in time order (ties by
    list position), joined by single spaces; segments kept in that order."""
    avail = chosen.filter(F.col("transcript.available").eqNullSafe(True) & (F.size("transcript.segments") > 0))
    indexed = F.transform("transcript.segments", lambda s, i: F.struct(
        s["start"].alias("start"), i.alias("i"), s["duration"].alias("duration"), s["text"].alias("text")))
    ordered = F.array_sort(indexed)
    segs = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["duration"].alias("duration"),
                                                   s["text"].alias("text")))
    out = avail.select("video_id", segs.alias("segments"))
    return out.select(
        "video_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), " ").alias("text"),
        "segments",
        F.size("segments").cast("int").alias("segment_count"),
        F.array_max(F.transform("segments", lambda s: s["start"] + s["duration"])).alias("end_seconds"),
    )


def truncate_transcripts(staged: DataFrame, n: int = 6000) -> DataFrame:
    text = F.col("transcript.text")
    wc = F.size(words(text))
    return staged.filter(text.isNotNull()).select(
        "video_id", "source", "collected_at",
        truncate_words(text, n, TRUNCATION_NOTE).alias("text"),
        F.least(wc, F.lit(n)).cast("int").alias("words_used"),
        (wc > n).alias("truncated"),
    )


def pending_enrichment(chosen: DataFrame, limit: int | None = None) -> DataFrame:
    """Chosen records with a usable transcript and no generated description."""
    text = F.col("transcript.text")
    pending = chosen.filter(F.col("transcript.available").eqNullSafe(True) & ~is_blank(text)
                            & is_blank("enhanced_description"))
    out = pending.select("video_id", word_count(text).alias("transcript_words"))
    if limit is not None:
        out = out.orderBy("video_id").limit(limit)
    return out


PROMPT_TEMPLATE = (
    "Write a clear two-sentence description for a video titled \"%s\". "
    "Base it on this transcript:\n%s"
)


class ExtractiveGenerator:
    """A deterministic stand-in for a language model: the title followed by
    the transcript's opening words.  Real deployments pass a callable that
    calls their model; this one lets the job run with no model at all."""

    name = "extractive-v1"

    def __init__(self, words: int = 40):
        self.words = words

    def __call__(self, prompts: pd.Series, titles: pd.Series, transcripts: pd.Series) -> list:
        out = []
        for title, text in zip(titles, transcripts):
            head = " ".join(str(text).split()[: self.words])
            out.append(f"{title}: {head}".strip())
        return out


def enrich_descriptions(chosen: DataFrame, generator: Callable, model_name: str, max_words: int = 6000,
                        generated_at: str | None = None) -> DataFrame:
    """New descriptions for pending records: prompt from title and the
    truncated transcript, generated in Arrow batches with the caller's
    model; finished and transcript-less records are skipped.  Records the
    model words used and any per-row error."""
    text = F.col("transcript.text")
    pending = chosen.filter(F.col("transcript.available").eqNullSafe(True) & ~is_blank(text)
                            & is_blank("enhanced_description"))
    prepared = pending.select(
        "video_id", "title",
        truncate_words(text, max_words, TRUNCATION_NOTE).alias("transcript_text"),
        F.least(F.size(words(text)), F.lit(max_words)).cast("int").alias("transcript_words_used"),
    ).withColumn("prompt", F.format_string(PROMPT_TEMPLATE, F.col("title"), F.col("transcript_text")))
    schema = ("video_id string, enhanced_description string, model string, transcript_words_used int, "
              "error string")

    def one_by_one(pdf):
        outs, errs = [], []
        for i in range(len(pdf)):
            row = pdf.iloc[i:i + 1]
            try:
                outs.append(generator(row["prompt"], row["title"], row["transcript_text"])[0])
                errs.append(None)
            except Exception as exc:
                outs.append(None)
                errs.append(f"{type(exc).__name__}: {exc}")
        return outs, errs

    def run(batches):
        for pdf in batches:
            try:
                outs = list(generator(pdf["prompt"], pdf["title"], pdf["transcript_text"]))
                errs = [None] * len(pdf)
            except Exception:
                # Isolate the failing rows so the others still get text.
                outs, errs = one_by_one(pdf)
            yield pd.DataFrame({
                "video_id": pdf["video_id"], "enhanced_description": outs, "model": model_name,
                "transcript_words_used": pdf["transcript_words_used"], "error": errs,
            })

    out = prepared.mapInPandas(run, schema)
    return out.withColumn("generated_at", F.lit(generated_at).cast("string") if generated_at
                          else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
