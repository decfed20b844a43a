"""Small numeric helpers of the trained models."""

from __future__ import annotations

import numpy as np


class HashTable:
    """Read-only map from 64-bit hashes to numbers, looked up by whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = values[order].astype(np.float32)
        bits = max(4, int(len(keys)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        out = np.full(len(hashes), default, np.float32)
        bucket = (hashes >> self.shift).astype(np.int64)
        at, end = self.first[bucket], self.first[bucket + 1]
        left = np.flatnonzero(at < end)
        at, end = at[left], end[left]
        while len(left):
            hit = self.keys[at] == hashes[left]
            out[left[hit]] = self.values[at[hit]]
            at = at + 1
            more = ~hit & (at < end)
            left, at, end = left[more], at[more], end[more]
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def split_for_curve(order: np.ndarray, labels: np.ndarray) -> dict[int, tuple[int, int]]:
    """For each class, up to which ``order`` its texts set the curve from margin
    to probability (a quarter of them, at least one), and above which they train
    the model.  A class whose texts all set the curve trains with them too."""
    cuts = {}
    for k in np.unique(labels).tolist():
        of = np.sort(order[labels == k])
        cut = int(of[max(1, len(of) // 4) - 1])
        cuts[int(k)] = cut, cut if of[-1] > cut else int(of[0]) - 1
    return cuts


def fit_sigmoid(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of the logistic curve that turns margins into
    probabilities (Newton's method; targets drawn in a little from 0 and 1, so
    that separable classes keep a finite slope).  The slope is never negative."""
    if not len(x) or y.min() == y.max():
        return 1.0, 0.0
    scale = float(np.std(x)) or 1.0
    z = x / scale
    n1 = int(y.sum())
    t = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (len(y) - n1 + 2))
    a = b = 0.0
    for _ in range(steps):
        p = sigmoid(a * z + b)
        w = p * (1 - p) + 1e-9
        g = np.array([np.sum((p - t) * z) + 1e-3 * a, np.sum(p - t)])
        h = np.array([[np.sum(w * z * z) + 1e-3, np.sum(w * z)], [np.sum(w * z), np.sum(w) + 1e-9]])
        step = np.linalg.solve(h, g)
        step *= min(1.0, 4 / (np.abs(step).max() + 1e-12))
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-9:
            break
    return max(a, 0.0) / scale, b
