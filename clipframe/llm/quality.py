"""Quality classifier: a linear support vector machine on Naive Bayes features.

A text is the set of its word n-grams (one and two words, case and punctuation
included).  Each n-gram is scaled by the log-ratio of its counts in the two
classes, and a hinge-loss model is fitted on top by dual coordinate descent.
A word equal to the one before it reads as a ditto mark, so runs of repeated
words share n-grams whatever the word is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.llm import frames
from clipframe.llm.lookup import fit_sigmoid, sigmoid, split_for_curve
from clipframe.llm.words import NOT_SPACE, ngram_hashes, run_hashes, runs, text_slices

TRAINING_DOCUMENTS = 8_000
BITS = 18
_DITTO = np.uint64(0x2545F4914F6CDD1D)


def indicators(texts: pa.Array, bits: int = BITS) -> Iterator[np.ndarray]:
    """For each text, the distinct numbers of its n-grams below 2**bits."""
    last = np.zeros(1 << bits, np.int32)
    down = np.uint64(64 - bits)
    for s in text_slices(texts):
        starts, ends, first = runs(s, NOT_SPACE)
        words = run_hashes(s.data, starts, ends)
        same = np.zeros(len(words), bool)
        same[1:] = words[1:] == words[:-1]
        same[first[:-1][first[:-1] < len(words)]] = False
        words[same] = _DITTO
        one = (words >> down).astype(np.int64)
        two = (ngram_hashes(words, 2) >> down).astype(np.int64)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            grams = np.concatenate([one[a:b], two[a:max(a, b - 1)]])
            place = np.arange(len(grams), dtype=np.int32)
            last[grams] = place
            yield grams[last[grams] == place]


@dataclass
class QualityModel:
    """``weights``: of each n-gram, its log-count ratio included."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        return np.array([self.weights[x].sum() / np.sqrt(len(x) or 1) + self.bias for x in indicators(texts)], np.float64)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.margins(texts) + self.intercept)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, bits: int = BITS, smooth: float = 1.0) -> np.ndarray:
    counts = np.full((2, 1 << bits), smooth)
    for x, y in zip(rows, good):
        counts[int(y), x] += 1
    counts /= counts.sum(1, keepdims=True)
    return np.log(counts[1] / counts[0])


def dual_coordinate_descent(rows: list[np.ndarray], ratios: np.ndarray, y: np.ndarray,
                            cost: float = 1.0, passes: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model for labels -1 and 1.  A
    row's features are the ``ratios`` of its n-grams, over the root of their number."""
    features = lambda x: ratios[x] / np.sqrt(len(x) or 1)
    w, bias = np.zeros(len(ratios)), 0.0
    alpha = np.zeros(len(rows))
    norms = np.array([v @ v + 1 for v in map(features, rows)])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            x, v = rows[i], features(rows[i])
            slope = y[i] * (w[x] @ v + bias) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost)
            step = (new - alpha[i]) * y[i]
            if step:
                w[x] += step * v
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return w, bias


def fit_sample(drawn: np.ndarray, good: np.ndarray, rows: list[np.ndarray]) -> QualityModel:
    """Fit the model to n-gram numbers (``rows``) of good and other texts.  The
    texts drawn first set the curve from margin to probability."""
    if good.all() or not good.any():  # one class is absent: every text is like the only one
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0, 0.0, -5.0 if len(good) and not good.any() else 5.0)
    cuts = split_for_curve(drawn, good.astype(int))
    last = drawn <= np.where(good, cuts[1][0], cuts[0][0])
    trains = drawn > np.where(good, cuts[1][1], cuts[0][1])
    # Repeated rows differ in length only by their sets, so the order of rows is set by content.
    fit = [i for i in np.lexsort([[int(x.sum()) for x in rows], [len(x) for x in rows]]) if trains[i]]
    ratios = log_count_ratios([rows[i] for i in fit], good[fit])
    weights, bias = dual_coordinate_descent([rows[i] for i in fit], ratios, np.where(good[fit], 1, -1))
    model = QualityModel((weights * ratios).astype(np.float32), bias)
    margins = np.array([model.weights[x].sum() / np.sqrt(len(x) or 1) + bias for x, z in zip(rows, last) if z])
    model.slope, model.intercept = fit_sigmoid(margins, good[last].astype(float))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on the documents that ``labels(doc_id, quality)`` marks, on at
    most about ``at_most`` of them, drawn by the hash of their id.  Spark turns
    them into n-gram numbers; one task then fits the bounded sample, and only
    the model reaches the driver.  A quarter of each class sets the curve from
    margin to probability.  Without labels nothing speaks against a text, and
    all are good."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            grams = pa.array([x.astype(np.int32) for x in indicators(b.column(2))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), grams], ["order", "label", "grams"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn, good, rows = [], [], []
        for b in batches:
            drawn.append(b.column(0).to_numpy())
            good.append(b.column(1).to_numpy() == 1)
            flat, ends = b.column(2).flatten().to_numpy(), np.cumsum(b.column(2).value_lengths().to_numpy())
            rows += np.split(flat, ends[:-1]) if len(ends) else []
        if rows:
            model = fit_sample(np.concatenate(drawn), np.concatenate(good), rows)
            yield pa.RecordBatch.from_pylist([vars(model) | {"weights": model.weights.tobytes()}])

    order = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(1 << 60))
    sample = (frames.labelled_sample(docs, labels, "quality", at_most)
              .select(order.alias("order"), "label", "text").mapInArrow(number, "order long, label int, grams array<int>"))
    found = sample.repartition(1).mapInArrow(fit, "weights binary, bias double, slope double, intercept double").first()
    if found is None:
        return fit_sample(np.zeros(0), np.zeros(0, bool), [])
    return QualityModel(np.frombuffer(found.weights, np.float32), found.bias, found.slope, found.intercept)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``score``, the probability of good quality.  A null
    text counts as empty, and an empty text gets the score of the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return frames.map_texts(docs, text, keep, [T.StructField("score", T.DoubleType())],
                            lambda: lambda texts: [pa.array(shared.value.scores(texts))])


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return frames.keep_where(docs, text, lambda: lambda texts: pa.array(shared.value.scores(texts) >= threshold))
