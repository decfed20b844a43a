"""Toxicity by class-conditional Kneser-Ney language models.

Two bigram models, one of toxic and one of ordinary labelled texts, give each
text a log-likelihood; their difference per word decides.  Both models back
off to one shared distribution of continuation counts, so an expression too
rare to say anything about either class counts alike for both.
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

from clipframe.llm import frames
from clipframe.llm.lookup import HashTable, fit_sigmoid, sigmoid, split_for_curve
from clipframe.llm.words import LETTER, mix, run_hashes, runs, text_slices

DISCOUNT = 0.75
BACKOFF = 10.0  # shared counts that stand behind each class's own
PRIOR = 20.0  # followers that a context's neighbours count for
TRAINING_DOCUMENTS = 20_000
LEAST_RATIO = 0.7  # smaller log-ratios are chance or subject, and count as 0
NEUTRAL = -0.05  # log-odds, at most, of a text that says nothing for either class
_START = np.uint64(0x5851F42D4C957F2D)  # stands before the first word


def _bigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By slice: its first row, each word's predecessor, the words, and the
    index of each document's first word.  Case is ignored."""
    for s in text_slices(pc.utf8_lower(texts)):
        starts, ends, first = runs(s, LETTER)
        words = run_hashes(s.data, starts, ends)
        before = np.empty_like(words)
        before[1:] = words[:-1]
        before[first[:-1][first[:-1] < first[1:]]] = _START
        yield s.first, before, words, first


@dataclass
class ToxicityModel:
    """Log-ratios, toxic over ordinary: of words by their continuation counts,
    and of the bigrams whose counts outlast the discount.  All else is left to
    the shared back-off, where the ratio is 1."""

    words: HashTable
    bigrams: HashTable
    slope: float = 1.0
    intercept: float = NEUTRAL

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood ratio per word; 0 for a text without words."""
        out = np.zeros(len(texts))
        for at, before, words, first in _bigrams(texts):
            ratio = self.bigrams.get(_pair(before, words), np.nan)
            rest = np.flatnonzero(np.isnan(ratio))
            ratio[rest] = self.words.get(words[rest], 0.0)
            total = np.concatenate([[0.0], np.cumsum(ratio, dtype=np.float64)])
            n = np.diff(first)
            out[at:at + len(n)] = (total[first[1:]] - total[first[:-1]]) / np.maximum(n, 1)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.margins(texts) + self.intercept)


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + words)


def bigram_counts(sample: DataFrame) -> DataFrame:
    """Continuation counts of each bigram (``v``, ``w``): after how many
    different words it stands in ordinary (``c0``) and in toxic (``c1``) texts
    of ``sample(text, label)``.  A passage that many texts copy counts once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            label = b.column(1).to_numpy(zero_copy_only=False)
            for at, before, words, first in _bigrams(b.column(0)):
                toxic = np.repeat(label[at:at + len(first) - 1], np.diff(first))
                second = np.append(_START, before[:-1])
                _, i, inverse = np.unique(_pair(_pair(second, before), words), return_index=True, return_inverse=True)
                c1 = np.bincount(inverse, toxic, len(i)).astype(np.int64)
                c0 = np.bincount(inverse, minlength=len(i)) - c1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (second[i].view(np.int64), before[i].view(np.int64), words[i].view(np.int64), c0 > 0, c1 > 0)],
                    ["u", "v", "w", "c0", "c1"])

    parts = sample.select("text", "label").mapInArrow(run, "u long, v long, w long, c0 boolean, c1 boolean")
    once = parts.groupBy("u", "v", "w").agg(F.max("c0").cast("long").alias("c0"), F.max("c1").cast("long").alias("c1"))
    return once.groupBy("v", "w").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"))


def fit_models(sample: DataFrame, backoff: float = BACKOFF, discount: float = DISCOUNT,
               least_ratio: float = LEAST_RATIO) -> ToxicityModel:
    """Fit both models to ``sample(text, label)``.  All counting runs in Spark;
    what reaches the driver grows with the sample, whose size is bounded."""
    counts = frames.stored(bigram_counts(sample), "bigrams")
    c0, c1, both = F.col("c0"), F.col("c1"), F.col("c0") + F.col("c1")
    over = lambda c: F.greatest(c - F.lit(discount), F.lit(0.0))
    # The toxic class's expected share of what follows a context.  A rare
    # context takes it from the words that it follows itself, so that a
    # language or subject met more often in one class tells nothing.
    total = counts.agg(F.sum(c0), F.sum(c1)).first()
    if not total[0] or not total[1]:  # one class is absent: nothing tells them apart
        return ToxicityModel(HashTable(np.zeros(0, np.uint64), np.zeros(0)), HashTable(np.zeros(0, np.uint64), np.zeros(0)))
    usual = F.lit(total[1] / (total[0] + total[1]))
    followed = frames.stored(counts.groupBy("v").agg(F.sum(c1).alias("t"), F.sum(both).alias("n")), "contexts")
    known = followed.select("v", ((F.col("t") + PRIOR * usual) / (F.col("n") + PRIOR)).alias("share"),
                            (F.col("n") / (F.col("n") + PRIOR)).alias("sure"))
    near = (counts.join(known, "v").groupBy(F.col("w").alias("v"))
            .agg((F.sum(both * F.col("sure") * F.col("share")) / F.sum(both * F.col("sure"))).alias("near")))
    share = (F.col("t") + PRIOR * F.coalesce("near", usual)) / (F.col("n") + PRIOR)
    contexts = followed.join(near, "v", "left").select("v", share.alias("share"))
    placed = counts.join(contexts, "v")
    kept = placed.agg(F.sum(over(c0)) / F.sum(c0), F.sum(over(c1)) / F.sum(c1)).first()
    words = placed.groupBy("w").agg(
        F.sum(c0).alias("c0"), F.sum(c1).alias("c1"),
        F.sum(both * (1 - F.col("share"))).alias("e0"), F.sum(both * F.col("share")).alias("e1"))
    p = lambda k: (over(F.col(f"c{k}")) + backoff) / (F.col(f"e{k}") + backoff)
    words = frames.stored(words.select("w", p(0).alias("p0"), p(1).alias("p1")), "words")
    p = lambda k, c, share: (over(c) + backoff * F.col(f"p{k}")) / (both * share * kept[k] + backoff)
    tells = F.abs("r") >= least_ratio
    pairs = (placed.where(F.greatest(c0, c1) > 1).join(words, "w")
             .select("v", "w", F.log(p(1, c1, F.col("share")) / p(0, c0, 1 - F.col("share"))).alias("r"))
             .where(tells).toArrow())
    v, w = (pairs.column(i).to_numpy().view(np.uint64) for i in (0, 1))
    ratios = words.select("w", F.log(F.col("p1") / F.col("p0")).alias("r")).where(tells).toArrow()
    return ToxicityModel(HashTable(ratios.column(0).to_numpy().view(np.uint64), ratios.column(1).to_numpy()),
                         HashTable(_pair(v, w), pairs.column(2).to_numpy()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on the documents that ``labels(doc_id, toxic)`` marks.

    At most about ``at_most`` of them take part, drawn by the hash of their id.
    A quarter of each class sets the curve from margin to probability.  Without
    examples of both classes nothing speaks for toxicity, and no text is toxic.
    """
    sample = frames.stored(frames.labelled_sample(docs, labels, "toxic", at_most), "toxicity-sample")
    order = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(1 << 60))
    drawn = sample.select(order.alias("order"), "label").toArrow()
    cuts = split_for_curve(drawn.column(0).to_numpy(), drawn.column(1).to_numpy())
    if len(cuts) < 2:
        return fit_models(sample)
    of_class = lambda i: F.when(F.col("label") == 1, cuts[1][i]).otherwise(cuts[0][i])
    last = order <= of_class(0)
    model = fit_models(sample.where(order > of_class(1)))
    shared = sample.sparkSession.sparkContext.broadcast(model)
    margins = frames.map_texts(
        sample.where(last), "text", ["label"], [T.StructField("m", T.DoubleType())],
        lambda: lambda texts: [pa.array(shared.value.margins(texts))]).toArrow()
    model.slope, intercept = fit_sigmoid(margins.column(1).to_numpy(), margins.column(0).to_numpy())
    model.intercept = min(intercept, NEUTRAL)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``score``, the probability that the text is toxic.
    A null text counts as empty; an empty text gets the score of a text that
    says nothing for either class."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return frames.map_texts(docs, text, keep, [T.StructField("score", T.DoubleType())],
                            lambda: lambda texts: [pa.array(shared.value.scores(texts))])


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return frames.keep_where(docs, text, lambda: lambda texts: pa.array(shared.value.scores(texts) < threshold))
