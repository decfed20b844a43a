"""Language identification by language-bitmask n-gram filters.

Each language has a Bloom filter of the four-byte n-grams typical of it.  The
filters are bit-sliced: position i holds one bit per language, so a lookup of
an n-gram returns the set of all languages that contain it.  The language that
contains most of a text's n-grams, after correction for each filter's rate of
false positives, is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clipframe.llm import frames
from clipframe.llm.words import LETTER, TextSlice, text_slices

TRAINING_DOCUMENTS = 20_000
POSITIONS = 1 << 20
HASHES = 2
TYPICAL = 0.5  # an n-gram belongs to the languages with half its highest rate or more
UNKNOWN = "und"


def ngram_codes(s: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The four-byte n-grams of a slice of lower-case texts as integers, and
    the index of each document's first one.  Anything but letters reads as a
    space; n-grams of spaces alone, or across documents, are left out."""
    data = np.where(LETTER[s.data], s.data, 0x20).astype(np.uint32)
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(s.offsets), np.int64)
    codes = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    good = codes != 0x20202020
    for k in (1, 2, 3):
        cut = s.offsets[1:-1] - k
        good[cut[(cut >= 0) & (cut < len(good))]] = False
    at = np.flatnonzero(good)
    return codes[at], np.searchsorted(at, s.offsets)


def _positions(codes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for odd in (0x9E3779B1, 0x85EBCA77)[:HASHES]:
        h = codes * np.uint32(odd)
        yield ((h ^ h >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - size.bit_length() + 1)).astype(np.int64)


@dataclass
class LanguageModel:
    """``masks``: by block of 64 languages, the language bits of each position;
    ``chance``: each language's rate of false positives."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        names, scores = [], np.zeros(len(texts))
        lower = pc.utf8_lower(texts)
        for s in text_slices(lower):
            codes, first = ngram_codes(s)
            share = self.shares(codes, first)
            best = share.argmax(0) if len(self.languages) else np.zeros(len(first) - 1, int)
            for i, k in enumerate(best.tolist()):
                if not len(self.languages) or not has_letter(s, i):
                    names.append(UNKNOWN)
                    continue
                names.append(self.languages[k])
                rest = np.delete(share[:, i], k)
                scores[s.first + i] = np.clip(share[k, i] - (rest.max() if len(rest) else 0.0), 0, 1)
        return names, scores

    def shares(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """By language and document: the share of n-grams that the language
        contains, corrected for false positives."""
        n = np.maximum(np.diff(first), 1)
        out = np.zeros((len(self.languages), len(first) - 1))
        for block in range(len(self.masks)):
            found = None
            for at in _positions(codes, self.masks.shape[1]):
                found = self.masks[block][at] if found is None else found & self.masks[block][at]
            for k in range(block * 64, min(len(self.languages), block * 64 + 64)):
                total = np.concatenate([[0], np.cumsum(found >> np.uint64(k % 64) & np.uint64(1), dtype=np.int64)])
                hits = (total[first[1:]] - total[first[:-1]]) / n
                out[k] = np.clip((hits - self.chance[k]) / (1 - self.chance[k]), 0, 1)
        return out


def has_letter(s: TextSlice, i: int) -> bool:
    data = s.data[s.offsets[i]:s.offsets[i + 1]]
    if LETTER[data[data < 0x80]].any():
        return True
    return any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace"))


def typical_ngrams(sample: DataFrame, typical: float = TYPICAL, least: int = 3) -> DataFrame:
    """``code`` and ``lang`` of the n-grams typical of each language of
    ``sample(text, lang)``: seen ``least`` times there, and at no less than
    ``typical`` times the rate of the language that has most of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs = b.column(1).dictionary_encode()
            kind = langs.indices.to_numpy()
            for s in text_slices(pc.utf8_lower(b.column(0))):
                codes, first = ngram_codes(s)
                of = np.repeat(kind[s.first:s.first + len(first) - 1], np.diff(first)).astype(np.int64)
                keys, n = np.unique(of << 32 | codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(n)], ["lang", "code", "n"])

    counts = (sample.select("text", "lang").mapInArrow(run, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    counts = frames.stored(counts, "ngrams")
    rates = counts.join(counts.groupBy("lang").agg(F.sum("n").alias("all")), "lang").withColumn("rate", F.col("n") / F.col("all"))
    return (rates.withColumn("most", F.max("rate").over(Window.partitionBy("code")))
            .where((F.col("rate") >= typical * F.col("most")) & (F.col("n") >= least)).select("code", "lang"))


def even_level(sizes: list[int], at_most: int) -> float:
    """The largest number of documents that each language may give, so that all
    together give up to ``at_most``; those with fewer give all."""
    left = at_most
    for i, n in enumerate(sorted(sizes)):
        if n * (len(sizes) - i) > left:
            return left / (len(sizes) - i)
        left -= n
    return float(max(sizes, default=0))


def fit_languages(docs: DataFrame, at_most: int = TRAINING_DOCUMENTS, positions: int = POSITIONS) -> LanguageModel:
    """Build the filters from ``docs(doc_id, text, lang)``, from at most about
    ``at_most`` documents with a language, drawn by the hash of their id.
    Frequent languages give way first, so rare ones keep all their texts."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if sum(sizes.values()) > at_most:
        level = even_level(list(sizes.values()), at_most)
        shares = [(lang, int((1 << 30) * min(1.0, level / n))) for lang, n in sizes.items()]
        shares = F.broadcast(docs.sparkSession.createDataFrame(shares, "lang string, below long"))
        known = known.join(shares, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("below"))
    found = typical_ngrams(known).toArrow()
    names = found.column("lang").combine_chunks().dictionary_encode() if found.num_rows else pa.array([], pa.string()).dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    place = np.array([languages.index(x) for x in names.dictionary.to_pylist()], np.int64)
    lang = place[names.indices.to_numpy()] if len(place) else np.zeros(0, np.int64)
    codes = found.column("code").to_numpy().astype(np.uint32)
    masks = np.zeros((max(1, -(-len(languages) // 64)), positions), np.uint64)
    for at in _positions(codes, positions):
        np.bitwise_or.at(masks, (lang // 64, at), np.uint64(1) << (lang % 64).astype(np.uint64))
    fill = np.array([np.mean(masks[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))])
    return LanguageModel(languages, masks, fill ** HASHES)


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep``, ``lang_pred`` and ``score`` (the lead over the next
    language, 0 to 1).  A null text or one without a letter is ``und`` with
    score 0; equal languages go to the first by name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        names, scores = shared.value.predict(texts)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return frames.map_texts(docs, text, keep, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())],
                            lambda: predict)
