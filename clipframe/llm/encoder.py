"""Fast encoding of whole columns of texts with a ready-made tokenizer.

A byte-level tokenizer with the usual splitting pattern never joins a word to
the white space or punctuation after it.  A text can therefore be cut there,
and the pieces' ids are the text's ids.  As pieces repeat, their ids are kept in a
table and looked up by arrays; only new pieces go to the tokenizer.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clipframe.llm.words import LETTER, SPACE, TextSlice, run_hashes, text_slices

_SLOTS = 1 << 21
_POOL = 1 << 23
_LONGEST = 64  # bytes of a piece worth remembering

# Bytes after which a cut is safe: visible ASCII, and ends of longer characters.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0x80:] = True

_ASCII_LETTER = LETTER.copy()
_ASCII_LETTER[0x80:] = False
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[i for i in range(0x21, 0x7F) if not chr(i).isalnum()]] = True


def cuts_before_space(config: dict) -> bool:
    """Whether the tokenizer splits texts as this module expects."""
    split = config.get("pre_tokenizer") or {}
    return (config.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].split() != [t["content"]]
                        for t in config.get("added_tokens", [])))


class Encoder:
    """Encodes with ``definition``, the text of a tokenizer's JSON file."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self.by_piece = cuts_before_space(config)
        self.special = [t["content"].encode() for t in config.get("added_tokens", [])]
        self.keys = np.zeros(_SLOTS if self.by_piece else 0, np.uint64)
        self.at = np.zeros(len(self.keys), np.int32)
        self.size = np.zeros(len(self.keys), np.int32)
        self.pool = np.zeros(_POOL if self.by_piece else 0, np.int32)
        self.used = 0

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By slice: its first row, the ids of its documents in a row, and
        their n+1 offsets.  A null counts as an empty text."""
        for s in text_slices(texts):
            ids, ends = self._pieces(s) if self.by_piece else self._whole(s)
            yield s.first, ids, ends

    def _batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _whole(self, s: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        raw = s.data.tobytes()
        got = self._batch([raw[a:b].decode() for a, b in zip(s.offsets[:-1], s.offsets[1:])])
        ends = np.concatenate([[0], np.cumsum([len(x) for x in got])])
        return np.array([i for x in got for i in x], np.int32), ends

    def _pieces(self, s: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        data = s.data
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = SPACE[data[1:]] & _VISIBLE[data[:-1]]
        # Some white space has two or three bytes; a cut after characters that
        # begin like it is left out.
        cut[2:-1] &= data[:-2] != 0xC2
        cut[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3) | (data[1:-2] < 0x80)
        raw = data.tobytes()
        if not any(x in raw for x in self.special):  # these may hold punctuation
            cut[1:-1] |= _PUNCTUATION[data[1:]] & _ASCII_LETTER[data[:-1]]
        cut[s.offsets] = True
        here = np.flatnonzero(cut)
        starts, ends = here[:-1], here[1:]
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(s.offsets), np.int64)
        keys = run_hashes(data, starts, ends)
        slots = (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
        at, size = self.at[slots], self.size[slots]
        new = np.flatnonzero((self.keys[slots] != keys) | (ends - starts > _LONGEST))
        pool = self.pool
        if len(new):
            at, size, pool = self._learn(raw, starts, ends, keys, new, at, size)
        total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = pool[np.repeat(at - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, s.offsets)]

    def _learn(self, raw, starts, ends, keys, new, at, size):
        """Encode the pieces numbered ``new``, each short one once."""
        short = ends[new] - starts[new] <= _LONGEST
        _, first, same = np.unique(keys[new[short]], return_index=True, return_inverse=True)
        which = np.concatenate([new[short][first], new[~short]])
        order = np.empty(len(new), np.int64)
        order[short], order[~short] = same, len(first) + np.arange(len(new) - len(same))
        got = self._batch([raw[a:b].decode() for a, b in zip(starts[which].tolist(), ends[which].tolist())])
        sizes = np.array([len(x) for x in got], np.int64)
        flat = np.array([i for x in got for i in x], np.int32)
        keep = int(sizes[:len(first)].sum())
        if self.used + keep > len(self.pool):  # forget all, but not while this slice needs it
            pool = np.concatenate([self.pool[:self.used], flat])
            places = self.used + np.cumsum(sizes) - sizes
            self.keys[:] = 0
            self.used = 0
        else:
            self.pool[self.used:self.used + keep] = flat[:keep]
            pool = self.pool if keep == len(flat) else np.concatenate([self.pool[:self.used], flat])
            places = self.used + np.cumsum(sizes) - sizes
            slots = (keys[which[:len(first)]] & np.uint64(_SLOTS - 1)).astype(np.int64)
            self.keys[slots], self.at[slots], self.size[slots] = keys[which[:len(first)]], places[:len(first)], sizes[:len(first)]
            self.used += keep
        at[new], size[new] = places[order], sizes[order]
        return at, size, pool


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """The process's encoder, so that later tasks find its pieces known."""
    return Encoder(definition)
