"""Byte-pair encoding through a lexicon of frequent words, and decoding.

Words that are frequent in the corpus are compiled, with their token ids, into a
minimal acyclic transducer: words share their endings as well as their
beginnings, and the numbers on a word's path add up to its place in the list of
ids.  The automaton is one flat array in a file that executors map into memory, and
all words of a slice of text walk it together, a byte at a time.  Words that it
does not hold are merged by the tokenizer's own table of merges, or by the
tokenizer where it may split them, so the ids are always the tokenizer's own.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from clipframe.llm.encoder import cuts_before_space
from clipframe.llm.frames import stored
from clipframe.llm.lookup import HashTable
from clipframe.llm.words import LETTER, SPACE, TextSlice, mix, run_hashes, text_slices
from clipframe.session import work_path

LEXICON_WORDS = 1 << 16
LONGEST_WORD = 48  # bytes of a word in the lexicon
_HELD = 1 << 18  # distinct words counted in a task before they are passed on
_MERGED = 4096  # words given to the tokenizer at once
_DECODED = 1 << 18  # ids decoded at once

_ASCII_LETTER = LETTER & (np.arange(256) < 0x80)
_VISIBLE_ASCII = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_LATIN = 0xC3
_SIGN = _VISIBLE_ASCII & ~_ASCII_LETTER & ~((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39))


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to the letters of ASCII, or to those of Latin-1 that
    begin with one byte; two characters among these are signs."""
    letter = _ASCII_LETTER[data] | (data == _LATIN)
    after = data[:-1] == _LATIN
    sign = after & ((data[1:] == 0x97) | (data[1:] == 0xB7))
    letter[1:] |= after & ~sign
    letter[:-1] &= ~sign
    return letter


class WordCutter:
    """Cuts texts where the tokenizer always does: before white space after a
    visible character, and between a letter and a sign, as far as these are in
    ASCII or Latin-1.  Texts of tokenizers that split otherwise stay whole."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self.cuts = cuts_before_space(config)
        self.special = [t["content"].encode() for t in config.get("added_tokens", [])]

    def starts(self, s: TextSlice) -> np.ndarray:
        """Where each word begins, and the end of the last one."""
        data, cut = s.data, np.zeros(len(s.data) + 1, bool)
        if self.cuts:
            cut[1:-1] = SPACE[data[1:]] & _VISIBLE_ASCII[data[:-1]]
            cut[2:-1] |= SPACE[data[2:]] & (data[:-2] == _LATIN)
            raw = data.tobytes()
            if not any(x in raw for x in self.special):  # these may hold letters and signs
                cut[1:-1] |= _SIGN[data[1:]] & latin_letters(data)[:-1]
        cut[s.offsets] = True
        return np.flatnonzero(cut)


def frequent_words(docs: DataFrame, definition: str, at_most: int) -> list[bytes]:
    """The most frequent words of all texts, ``at_most`` or a few less, in byte
    order.  Counts are first summed up by their size, a few hundred rows, so that
    no task sorts the words."""
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, counts = WordCutter(definition), Counter()
        for b in batches:
            for s in text_slices(b.column(0)):
                at = cutter.starts(s)
                starts, ends = at[:-1], at[1:]
                short = ends - starts <= LONGEST_WORD
                starts, ends, raw = starts[short], ends[short], s.data.tobytes()
                _, first, n = np.unique(run_hashes(s.data, starts, ends), return_index=True, return_counts=True)
                for i, j, k in zip(starts[first].tolist(), ends[first].tolist(), n.tolist()):
                    counts[raw[i:j]] += k
                if len(counts) > _HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    found = stored(docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    level = F.floor(F.log2("n") * 16)
    least, total = None, 0
    for r in sorted(found.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += r["count"]
        if total > at_most:
            break
        least = r["level"]
    return [] if least is None else sorted(found.where(level >= least).select("word").toArrow().column(0).to_pylist())


def compile_words(words: Sequence[bytes], ids: Sequence[Sequence[int]]) -> np.ndarray:
    """The minimal transducer of ``words`` (distinct, in byte order) and their
    ids as one array of 32-bit integers, laid out as ``Transducer`` reads it."""
    known: dict[tuple, int] = {}  # states by what follows them: equal ones are one state

    def state(lo: int, hi: int, depth: int) -> int:
        ends = lo < hi and len(words[lo]) == depth
        arcs, at = [], lo + ends
        for byte, same in groupby(range(at, hi), lambda i: words[i][depth]):
            n = sum(1 for _ in same)
            arcs.append((byte, state(at, at + n, depth + 1)))
            at += n
        return known.setdefault((ends, tuple(arcs)), len(known))

    root = state(0, len(words), 0)
    states = list(known)
    below = np.zeros(len(states), np.int64)  # words that end at a state or after it
    for i, (ends, arcs) in enumerate(states):  # a state's successors come before it
        below[i] = ends + sum(int(below[to]) for _, to in arcs)

    # Arcs lie in one table at their state's base plus their byte.  States with
    # many arcs are placed first; those with one fill the gaps.
    size = 256 * 2 + 2 * sum(len(arcs) for _, arcs in states)
    free, base = np.ones(size, bool), np.zeros(len(states), np.int32)
    order = sorted(range(len(states)), key=lambda i: -len(states[i][1]))
    several = [i for i in order if len(states[i][1]) > 1]
    least = 0
    for i in several:
        into = np.array([byte for byte, _ in states[i][1]])
        at = least
        while True:
            if at + 4352 > len(free):
                free = np.concatenate([free, np.ones(len(free) + 4352, bool)])
            fits = np.logical_and.reduce([free[at + k:at + k + 4096] for k in into.tolist()])
            if fits.any():
                break
            at += 4096
        base[i] = at + int(fits.argmax())
        free[base[i] + into] = False
        if not free[least:least + 4096].any():
            least += 4096
    single = [i for i in order if len(states[i][1]) == 1]
    gaps = np.flatnonzero(free)
    gaps = gaps[gaps >= 256]
    if len(gaps) < len(single):
        gaps = np.append(gaps, np.arange(len(free), len(free) + len(single) - len(gaps)))
    for i, slot in zip(single, gaps.tolist()):
        base[i] = slot - states[i][1][0][0]
    table = np.full((3, int(base.max(initial=0)) + 257), -1, np.int32)  # owner, target, output
    for i, (ends, arcs) in enumerate(states):
        before = int(ends)
        for byte, to in arcs:
            table[:, base[i] + byte] = i, to, before
            before += int(below[to])
    total = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    flat = np.array([i for x in ids for i in x], np.int32)
    head = np.array([len(states), table.shape[1], len(words), root], np.int32)
    return np.concatenate([head, base, np.array([ends for ends, _ in states], np.int32), table.ravel(), total, flat])


class Transducer:
    """Reads the array that ``compile_words`` makes, where it lies."""

    def __init__(self, data: np.ndarray) -> None:
        states, slots, words, self.root = data[:4].tolist()
        cut = np.cumsum([4, states, states, slots, slots, slots, words + 1])
        _, self.base, self.ends, self.owner, self.target, self.output, self.first, self.ids = np.split(data, cut)

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word of ``data``, or -1 for those it lacks."""
        out = np.full(len(starts), -1, np.int64)
        left = np.flatnonzero((ends - starts <= LONGEST_WORD) & (ends > starts))
        at, end = starts[left], ends[left]
        state, number = np.full(len(left), self.root), np.zeros(len(left), np.int64)
        while len(left):
            slot = self.base[state] + data[at]
            on = self.owner[slot] == state
            if not on.all():
                left, at, end, slot, number = left[on], at[on], end[on], slot[on], number[on]
            state, number, at = self.target[slot], number + self.output[slot], at + 1
            over = at == end
            if over.any():
                held = over & (self.ends[state] == 1)
                out[left[held]] = number[held]
                on = ~over
                left, at, end, state, number = left[on], at[on], end[on], state[on], number[on]
        return out


def gather(pool: np.ndarray, first: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``pool`` that ``items`` number, one after another, and
    their offsets in the result."""
    size = first[items + 1] - first[items]
    ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    return pool[np.repeat(first[items] - ends[:-1], size) + np.arange(ends[-1])], ends


class Merges:
    """The merges of byte-pair encoding for many words at once.

    In every round each word joins its pair of the lowest rank, wherever it
    stands in the word, as the tokenizer does one by one.  Only words of plain
    letters, with or without a space before them, are taken: the tokenizer never splits these.
    """

    def __init__(self, definition: str, usual: bool) -> None:
        model = json.loads(definition)["model"]
        vocab, merges = model.get("vocab", {}), model.get("merges", [])
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        char = {b: c for c, b in byte_characters().items()}
        self.usual = (usual and model["type"] == "BPE" and all(char[b] in vocab for b in range(256)) and not any(
            model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
        if self.usual:
            left, right = (np.array([vocab[p[i]] for p in pairs], np.uint64) for i in (0, 1))
            self.first = np.array([vocab[char[b]] for b in range(256)], np.int32)
            self.rank = HashTable(self._key(left, right), np.arange(len(pairs)))
            self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))

    def takes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not self.usual or not len(starts):
            return np.zeros(len(starts), bool)
        total = np.concatenate([[0], np.cumsum(latin_letters(data))])
        begin = starts + (data[starts] == 0x20)
        return (total[ends] - total[begin] == ends - begin) & (ends > begin) & (ends - starts <= LONGEST_WORD)

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        size = ends - starts
        if not len(size):
            return np.zeros(0, np.int32), size
        before = np.cumsum(size) - size
        of = np.repeat(np.arange(len(size)), size)
        symbol = self.first[data[np.arange(len(of)) + np.repeat(starts - before, size)]]
        done = []
        while len(of):
            rank = np.full(len(of), np.inf, np.float32)  # of each symbol with the next one; exact for whole numbers this small
            inside = np.flatnonzero(of[1:] == of[:-1])
            rank[inside] = self.rank.get(self._key(symbol[inside], symbol[inside + 1]), np.inf)
            begins = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            long = np.diff(np.append(begins, len(of)))
            best = np.repeat(np.minimum.reduceat(rank, begins), long)
            over = np.isinf(best)
            done.append((of[over], symbol[over]))
            join = (rank == best) & ~over
            follows = np.flatnonzero(join[1:] & join[:-1]) + 1
            for i in follows.tolist():  # the same letter three times or more: pairs cannot overlap
                join[i] = join[i] and not join[i - 1]
            at = np.flatnonzero(join)
            symbol[at] = self.merged[rank[at].astype(np.int64)]
            keep = ~over
            keep[at + 1] = False
            of, symbol = of[keep], symbol[keep]
        of, symbol = (np.concatenate(x) for x in zip(*done))
        return symbol[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(size))


class LexiconEncoder:
    """Encodes texts with a mapped lexicon and the tokenizer it was made for."""

    def __init__(self, definition: str, lexicon: np.ndarray) -> None:
        self.tokenizer = plain_tokenizer(definition)
        self.cutter = WordCutter(definition)
        self.words = Transducer(lexicon)
        self.merges = Merges(definition, self.cutter.cuts)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of whole documents in a row and their offsets, by slices."""
        for s in text_slices(texts):
            at = self.cutter.starts(s)
            starts, ends = at[:-1], at[1:]
            number = self.words.numbers(s.data, starts, ends)
            first, pool = self.words.first, self.words.ids
            new = np.flatnonzero(number < 0)
            if len(new):
                _, once, same = np.unique(run_hashes(s.data, starts[new], ends[new]), return_index=True, return_inverse=True)
                raw = s.data.tobytes()
                plain = self.merges.takes(s.data, starts[new[once]], ends[new[once]])
                place = np.empty(len(once), np.int64)  # merged words come first, those of the tokenizer after them
                place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(once))
                ids, size = self.merges.merge(s.data, starts[new[once[plain]]], ends[new[once[plain]]])
                rest = merge_words(self.tokenizer, [raw[starts[i]:ends[i]] for i in new[once[~plain]].tolist()])
                number[new] = len(first) - 1 + place[same]
                first = np.concatenate([first, first[-1] + np.cumsum([*size.tolist(), *(len(x) for x in rest)]).astype(np.int64)])
                pool = np.concatenate([pool, ids, np.array([i for x in rest for i in x], np.int32)])
            ids, total = gather(pool, first, number)
            yield ids, total[np.searchsorted(starts, s.offsets)]


def plain_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer without truncation and padding.  Spark runs a task for each
    core, so it starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def merge_words(tokenizer: Tokenizer, words: Sequence[bytes]) -> list[list[int]]:
    """The ids of each word; the tokenizer's own records take far more room than
    the ids, so it gets a few words at a time."""
    return [e.ids for i in range(0, len(words), _MERGED)
            for e in tokenizer.encode_batch_fast([w.decode() for w in words[i:i + _MERGED]], add_special_tokens=False)]


def share_lexicon(spark: SparkSession, lexicon: np.ndarray) -> str:
    """Write the lexicon to the shared folder and have Spark copy it once to
    each executor, those that start later included.  Returns the file's name."""
    path = work_path(spark, "corpus", f"lexicon-{uuid.uuid4().hex}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    out.write(lexicon.astype("<i4").tobytes())
    out.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def fit_lexicon(docs: DataFrame, definition: str, at_most: int = LEXICON_WORDS) -> str:
    """Compile the ``at_most`` most frequent words of ``docs(text)`` for the
    tokenizer whose JSON text is ``definition``; returns the lexicon's name."""
    words = frequent_words(docs.select(F.col("text").cast("string").alias("text")), definition, at_most)
    return share_lexicon(docs.sparkSession, compile_words(words, merge_words(plain_tokenizer(definition), words)))


@lru_cache(maxsize=1)
def encoder_of(definition: str, name: str) -> LexiconEncoder:
    return LexiconEncoder(definition, np.memmap(SparkFiles.get(name), "<i4", "r"))


def encode_texts(docs: DataFrame, definition: str, lexicon: str, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``ids``, the token ids of each text without special
    tokens added; one written out in a text counts as that token.  A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value, lexicon)
        for b in batches:
            at = 0
            for ids, ends in encoder.encode(b.column(0)):
                n = len(ends) - 1
                yield pa.RecordBatch.from_arrays(
                    [*(b.column(i).slice(at, n) for i in range(1, b.num_columns)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    schema.names)
                at += n

    return docs.select(F.col(text).cast("string").alias("_text"), *keep).mapInArrow(run, schema)


def byte_characters() -> dict[str, int]:
    """The visible character by which a byte-level vocabulary writes each byte."""
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row and their offsets, with an empty token
    at the end that stands for ids without one.  A byte-level vocabulary writes each byte as a visible character; tokens with any other
    character stand for themselves."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    byte_of = byte_characters()
    each = [b""] * (max(vocabulary.values(), default=-1) + 2)
    for token, i in vocabulary.items():
        each[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return np.frombuffer(b"".join(each), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int64)


def decode_ids(tokens: DataFrame, definition: str, ids: str = "ids") -> DataFrame:
    """``tokens`` with the ``text`` that its ``ids`` stand for, special tokens
    included.  Bytes that are no valid text become replacement characters, and
    ids that the tokenizer lacks are skipped; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(token_bytes(Tokenizer.from_str(definition)))
    schema = T.StructType([*tokens.schema, T.StructField("text", T.StringType())])
    at = tokens.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, first = shared.value
        for whole in batches:
            size = whole.column(at).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            total, i = np.concatenate([[0], np.cumsum(size)]), 0
            while i < len(whole):  # a few documents at once, as each byte takes a place in an array of its own
                j = max(i + 1, int(np.searchsorted(total, total[i] + _DECODED, "right")) - 1)
                b = whole.slice(i, j - i)
                items = b.column(at).flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                data, ends = gather(pool, first, np.where((items >= 0) & (items < len(first) - 2), items, len(first) - 2))
                cut, raw = ends[total[i:j + 1] - total[i]].tolist(), data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.array([raw[k:m].decode("utf-8", "replace") for k, m in zip(cut[:-1], cut[1:])], pa.string())], schema.names)
                i = j

    return tokens.mapInArrow(run, schema)
