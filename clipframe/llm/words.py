"""Vectorised text scanning inside Arrow tasks.

A column of texts is read as one byte buffer and cut into slices of whole
documents, so memory stays bounded however many rows a batch holds.  Runs of
bytes (words) are found and hashed with a few array passes per slice, without
a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# White space of `[\x20\x09-\x0D]`; every other byte belongs to a word.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~SPACE

# ASCII letters and every byte of a multi-byte character.
LETTER = np.zeros(256, bool)
LETTER[ord("a"):ord("z") + 1] = LETTER[ord("A"):ord("Z") + 1] = LETTER[0x80:] = True

# A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class TextSlice(NamedTuple):
    """Whole documents: ``first`` row, their bytes, and n+1 byte offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up = np.full(size, _BASE, np.uint64)
            self.down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            self.up[0] = self.down[0] = 1
            self.up, self.down = np.cumprod(self.up), np.cumprod(self.down)
        return self.up, self.down


_POWERS = Powers()


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``max_bytes``; a longer
    document is a slice of its own, and a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + max_bytes, "right")) - 1)
        yield TextSlice(i, data[at[i]:at[j]], at[i:j + 1] - at[i])
        i = j


def runs(s: TextSlice, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes that ``kept`` marks, never across documents:
    their starts, ends, and for each document the index of its first run
    (with a final entry for the end)."""
    inside = np.zeros(len(s.data) + 2, bool)
    inside[1:-1] = kept[s.data]
    edge = inside[1:] != inside[:-1]  # edge[i]: a run starts or ends before byte i
    here = np.flatnonzero(edge)
    starts, ends = here[0::2], here[1::2]
    cut = s.offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(s.data))])
    cut = cut[inside[cut] & inside[cut + 1]]  # documents that meet inside a run
    if len(cut):
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    return starts, ends, np.searchsorted(starts, s.offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, equal for equal runs."""
    up, down = _POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-grams that start at each word but the last n-1; the
    caller drops those that cross a document's end."""
    last = len(words) - n + 1
    if last <= 0:
        return np.zeros(0, np.uint64)
    h = words[:last].copy()
    for k in range(1, n):
        h = mix(h * np.uint64(3) + words[k:k + last])
    return h
