"""Encoding through a lexicon against the tokenizer itself, on made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from clipframe.llm import lexicon

ODD = [None, "", "  x  ", "don't we're I'LL '''tis", "  　x  y", "日本。語 x,y", "\n\n a\t b\r\n", "12,345.67 a1b2", "🙂x é-é",
       "abcd<end> abcd<end>ab", "x" * 5000, "abcd " * 3000]


@pytest.fixture(scope="module")
def definition():
    """A small byte-level tokenizer with a special token."""
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("a", "b"), ("c", "d"), ("ab", "cd"), ("Ġ", "abcd"), ("e", "f"), ("Ġ", "ef")]
    vocab = {t: i for i, t in enumerate([*letters, *(a + b for a, b in merges)])}
    tokenizer = Tokenizer(models.BPE(vocab, merges))
    tokenizer.pre_tokenizer, tokenizer.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    tokenizer.add_special_tokens(["<end>"])
    tokenizer.enable_truncation(5)
    return tokenizer.to_str()


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(5)
    words = ["".join(r.choices("abcdef", k=r.randint(1, 7))) for _ in range(300)]
    texts = ODD + [" ".join(r.choices(words, k=r.choice([1, 20, 200]))) for _ in range(60)]
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(0, "again", None), (None, "ef", None)],
                                 "doc_id long, text string, ids string").repartition(3)


def test_ids_and_texts_are_the_tokenizers_own(docs, definition):
    plain = lexicon.plain_tokenizer(definition)
    name = lexicon.fit_lexicon(docs, definition, at_most=100)
    got = lexicon.decode_ids(lexicon.encode_texts(docs, definition, name, ["doc_id"]), definition).collect()
    want = [(r.doc_id, plain.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.ids) for r in got) == order(want)
    assert order((r.doc_id, r.text) for r in got) == order((i, plain.decode(x, skip_special_tokens=False)) for i, x in want)


def test_decoding_replaces_what_is_no_text(spark, definition):
    plain = lexicon.plain_tokenizer(definition)
    half = plain.encode("é", add_special_tokens=False).ids[:1]
    tokens = spark.createDataFrame([(1, half), (2, None), (3, []), (4, [10 ** 6, *half, -1])], "n int, ids array<int>")
    assert {r.n: r.text for r in lexicon.decode_ids(tokens, definition).collect()} == {1: "�", 2: "", 3: "", 4: "�"}


def test_no_documents(docs, definition):
    none = docs.limit(0)
    assert lexicon.encode_texts(none, definition, lexicon.fit_lexicon(none, definition), ["doc_id"]).count() == 0


def test_merges_equal_the_tokenizer(definition):
    """Made-up words without a lexicon, some with one letter many times over."""
    r = random.Random(7)
    plain = lexicon.plain_tokenizer(definition)
    words = ["".join(r.choices("abcdefé×", k=r.randint(1, 12))) for _ in range(500)] + ["aaaaa", "ababababab", "ffff", "abcdabcd"]
    encoder = lexicon.LexiconEncoder(definition, lexicon.compile_words([], []))
    ids, ends = next(encoder.encode(pa.array([" ".join(words), *words])))
    want = [plain.encode(t, add_special_tokens=False).ids for t in [" ".join(words), *words]]
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == want
    s = next(lexicon.text_slices(pa.array(["abé ab× ab'a éé,×- é"])))
    at = encoder.cutter.starts(s)
    assert [s.data[i:j].tobytes().decode() for i, j in zip(at[:-1], at[1:])] == ["abé", " ab×", " ab", "'a", " éé", ",×-", " é"]
    assert encoder.merges.takes(s.data, at[:-1], at[1:]).tolist() == [True, False, True, False, True, False, True]



def test_transducer_is_minimal_and_finds_its_words_only():
    r = random.Random(1)
    words = sorted({"".join(r.choices("abc", k=r.randint(1, 6))).encode() for _ in range(400)})
    ids = [[i, i * 2][:1 + i % 2] for i in range(len(words))]
    found = lexicon.Transducer(lexicon.compile_words(words, ids))
    asked = words + [b"abcabca", b"d", b"aaaaaaa"]
    text = pa.array([w.decode() for w in asked])
    s = next(lexicon.text_slices(text))
    numbers = found.numbers(s.data, s.offsets[:-1], s.offsets[1:])
    assert numbers.tolist() == [words.index(w) if w in words else -1 for w in asked]
    got, ends = lexicon.gather(found.ids, found.first, numbers[:len(words)])
    assert [got[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == ids
    rests = {frozenset(w[len(p):] for w in words if w.startswith(p)) for p in {w[:i] for w in words for i in range(len(w) + 1)}}
    assert len(found.base) == len(rests)  # one state for each distinct set of endings
