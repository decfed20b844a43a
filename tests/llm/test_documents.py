"""Corpus operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from clipframe.llm import cutting_stock, fingerprints, html_text, jaccard_join, language, mixing, packing, quality, tokens
from clipframe.llm import top_products, toxicity
from clipframe.llm.encoder import Encoder
from clipframe.session import work_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, score string, node string"


def row(doc_id, text, lang="en", source="a"):
    """A document, with two more columns whose names the operators use too."""
    return doc_id, text, lang, source, len(text or ""), "x", "y"


@pytest.fixture(scope="module")
def rows():
    """Invented prose with copies, edited copies, and odd texts."""
    r = random.Random(3)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(400)]
    out = [row(i, " ".join(r.choices(words, k=r.choice([3, 30, 80, 300]))), source=r.choice("aab")) for i in range(120)]
    for i in range(120, 220):  # copies of three texts, with no to five words changed
        w = out[i % 3 + 50][1].split()
        for _ in range(i % 6):
            w[r.randrange(len(w))] = r.choice(words)
        out.append(row(i, " ".join(w), source="b"))
    odd = [None, "", "  \n", "one", "One two", "one two", "x" * 5000, "é　ü ’ok’ 🙂 日本", "a  b\tc\n\nd", "the end " * 4000]
    out += [row(220 + i, t, source=None if i % 2 else "c") for i, t in enumerate(odd)]
    return out + [out[5], out[5], row(None, "no id at all", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def definition():
    """A small byte-level tokenizer that merges a few pairs."""
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("a", "b"), ("c", "d"), ("ab", "cd"), ("Ġ", "a"), ("e", "f")]
    vocab = {t: i for i, t in enumerate(["<end>", *letters, *(a + b for a, b in merges)])}
    tokenizer = Tokenizer(models.BPE(vocab, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def shingles(text, n):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_brute_force(docs, rows, words, percent):
    rows = [r for r in rows if r[0] is not None]
    sets, parent = {r[0]: shingles(r[1], words) for r in rows}, {r[0]: r[0] for r in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    got = jaccard_join.link_near_duplicates(docs.where("doc_id is not null"), words, percent).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], len(sets[r[0]]), top(r[0])) for r in rows)


def linked_pairs(spark, pairs, words, percent):
    """Which of ``pairs`` of texts get one component; text i of a pair has doc_id 2 * pair + i."""
    made = [row(2 * k + i, t) for k, pair in enumerate(pairs) for i, t in enumerate(pair)]
    got = jaccard_join.link_near_duplicates(spark.createDataFrame(made, COLUMNS), words, percent)
    return {r.doc_id // 2 for r in got.collect() if r.doc_id % 2 and r.component_id == r.doc_id - 1}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_texts_link_with_text_added(spark, words, percent):
    """Made-up texts, each with a copy that has more words at its end."""
    pairs = []
    for n in (100, 300, 900):
        for share in range(percent - 2, 100, 2):
            for _ in range(4):
                w = [f"w{len(pairs)}x{i}" for i in range(100 * n // share + words - 1)]
                pairs.append((" ".join(w[:n + words - 1]), " ".join(w)))
    sets = [(shingles(a, words), shingles(b, words)) for a, b in pairs]
    want = {k for k, (a, b) in enumerate(sets) if 100 * len(a & b) >= percent * len(a | b)}
    assert 0 < len(want) < len(pairs) and linked_pairs(spark, pairs, words, percent) == want


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_short_texts_link(spark, words, percent):
    """Made-up texts of all small sizes, each with longer copies of itself."""
    pairs = []
    for n in range(1, 41):
        for m in range(n + 1, 100 * n // percent + 2):
            w = [f"w{len(pairs)}x{i}" for i in range(m + words - 1)]
            pairs += [(" ".join(w[:n + words - 1]), " ".join(w))]
    sets = [(shingles(a, words), shingles(b, words)) for a, b in pairs]
    want = {k for k, (a, b) in enumerate(sets) if 100 * len(a & b) >= percent * len(a | b)}
    assert 0 < len(want) < len(pairs) and linked_pairs(spark, pairs, words, percent) == want


def test_one_of_each_near_duplicate_stays(docs):
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and {None, 0, 220, 221, 222} <= set(ids)
    assert jaccard_join.keep_one_of_each(docs.limit(0)).count() == 0


def test_stages_leave_columns_of_any_name_alone(docs):
    named = docs.select("doc_id", "text", "source", *(F.lit(7).alias(c) for c in ("content", "_content", "row", "_times", "_copy", "times", "component")))
    for kept in (jaccard_join.keep_one_of_each(named), mixing.mixed_copies(named)):
        assert kept.columns == named.columns
        assert {tuple(r)[3:] for r in kept.collect()} == {(7,) * 7}


def test_texts_that_share_an_id_stay(spark):
    """Made-up texts: of doc_id 2, one repeats document 1 and two are like no other."""
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abc"]
    made = [row(1, texts[0]), row(2, texts[0]), row(2, texts[1]), row(2, texts[2]), row(2, texts[2]), row(3, texts[1])]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(made, COLUMNS)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == [(1, texts[0]), (2, texts[1]), (2, texts[2])]


def test_mix_meets_its_targets(docs):
    sources, mix = mixing.mix_documents(docs, block=64)
    got = mixing.words_taken(sources, mix).collect()
    assert len(got) == docs.count() and all(r.taken <= 3 * r["size"] for r in got)
    sums = {}
    for r in got:
        sums.setdefault(r.source, [0, 0, r.source_size, r.target])
        sums[r.source][0] += r.taken
        sums[r.source][1] += r["size"]
    assert all(abs(taken - target) <= 1 and size == of for taken, size, of, target in sums.values())
    total = sum(s[2] for s in sums.values())
    weights = {s: float(i % 3 + 1) for i, s in enumerate(sorted(sums, key=lambda s: (s is None, s)))}
    level, low, high = 0.0, 0.0, float(total)
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * v[2], level * weights[s]) for s, v in sums.items()) < total else (low, level)
    assert all(v[3] == pytest.approx(min(3 * v[2], level * weights[s]), rel=1e-6) for s, v in sums.items())
    again = mixing.words_taken(*mixing.mix_documents(docs.orderBy(F.rand(1)), block=64)).select("doc_id", "taken").collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in mixing.words_taken(sources, mix).select("doc_id", "taken").collect())
    assert mixing.mixed_copies(docs).columns == docs.columns
    assert mixing.mixed_copies(docs.limit(0)).count() == 0


def test_fingerprints_estimate_similarity(docs, rows):
    got = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    texts = {r[0]: r[1] or "" for r in rows}
    ids = sorted((i for i in texts if i is not None), reverse=True) + [None]
    plain = lambda t: {tuple((w := WORD.findall(t))[i:i + 5]) for i in range(max(1, len(WORD.findall(t)) - 4))}
    errors = []
    for a, b in zip(ids, ids[1:] + ids[:1]):
        third = len(texts[a]) // 3
        edited = texts[a][:len(texts[a]) - third] + texts[b][:third]
        assert got[a].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[a].n_chars == len(texts[a])
        x, y = plain(texts[a]), plain(edited)
        errors.append(got[a].near_edited - len(x & y) / len(x | y))
    assert np.abs(errors).max() < 0.2 and abs(np.mean(errors)) < 0.02
    assert got[220].fingerprint == got[221].fingerprint and got[5].near_edited < 1


def test_encoder_equals_the_tokenizer(definition, rows):
    r = random.Random(5)
    pieces = [" ", "  ", "\n", "ab", "abcd", "é", " ", "　", "'s", "12", ".", "\t", "\x85", "’", "é ", "!", "ß", "\x1f"]
    texts = [x[1] for x in rows] + ["".join(r.choices(pieces, k=25)) for _ in range(500)]
    encoder = Encoder(definition)
    assert encoder.by_piece
    for _ in range(2):  # the second time from memory
        for at, ids, ends in encoder.encode(pa.array(texts, pa.string())):
            for i in range(len(ends) - 1):
                assert ids[ends[i]:ends[i + 1]].tolist() == encoder.tokenizer.encode(texts[at + i] or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, rows, definition):
    path = work_path(spark, "corpus", "token-test")
    tokens.write_token_files(docs, path, definition)
    got = tokens.read_token_files(spark, path).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(definition), 0
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for g, r in zip(got, order, strict=True):
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]
        assert (g.doc_id, g.start, g.n_tokens, g.ids) == (r[0], start, len(ids), ids)
        start += len(ids)
    sums = {r.start: r.ids_crc32 for r in tokens.with_checksums(tokens.read_token_files(spark, path)).collect()}
    assert all(sums[g.start] == zlib.crc32(np.array(g.ids, "<u4").tobytes()) for g in got)


def test_packing_places_every_id_once(docs, rows, definition):
    got = packing.pack_documents(docs, definition, size=128).collect()
    tokenizer = Tokenizer.from_str(definition)
    assert sum(r.length for r in got) == sum(len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    held = {}
    for r in got:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert len(held) * 128 <= 1.02 * sum(r.length for r in got) + 128
    assert packing.pack_documents(docs.limit(0), definition).count() == 0


def test_cutting_stock_places_the_demand():
    r = np.random.default_rng(2)
    for n in (1, 40, 3000):
        demand = {int(k): int(v) for k, v in zip(*np.unique(r.integers(1, 200, n), return_counts=True))}
        plan, placed = cutting_stock.plan_sequences(demand, 200), {}
        for pattern, times in plan:
            assert sum(length * k for length, k in pattern) <= 200
            for length, k in pattern:
                placed[length] = placed.get(length, 0) + k * times
        assert placed == demand
        assert sum(t for _, t in plan) <= 1.02 * sum(k * v for k, v in demand.items()) / 200 + 2
    assert cutting_stock.plan_sequences({}, 200) == []


def test_classifiers_on_held_out_texts(spark):
    """Made-up classes: shouted texts are bad, texts with an insult are toxic."""
    r = random.Random(8)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 5))) for _ in range(300)]
    made, marks = [], []
    for i in range(900):
        w = r.choices(words, k=r.randint(20, 90))
        good, toxic = i % 4 != 0, i % 3 == 0
        for _ in range(3 * toxic):
            w.insert(r.randrange(len(w)), r.choice(["zonk", "zapper"]))
        made.append(row(i, " ".join(w) if good else " ".join(x.upper() + "!!" for x in w)))
        marks.append((i, int(good), int(toxic)))
    marks += [(None, 1, 1), (3, None, None), (10**6, 1, 0)]
    docs, labels = spark.createDataFrame(made, COLUMNS), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    seen = labels.where("doc_id % 5 != 0")
    by_quality, by_toxicity = quality.fit_quality(docs, seen), toxicity.fit_toxicity(docs, seen)
    for scored, at in ((quality.score_quality(docs, by_quality, ["doc_id"]), 1), (toxicity.score_toxicity(docs, by_toxicity, ["doc_id"]), 2)):
        held = [(r.score, marks[r.doc_id][at]) for r in scored.collect() if r.doc_id % 5 == 0]
        assert np.mean([(s >= 0.5) == bool(y) for s, y in held]) > 0.95 and all(0 <= s <= 1 for s, _ in held)
    assert quality.keep_good(docs, by_quality).columns == docs.columns
    odd = spark.createDataFrame([row(1, None), row(2, ""), row(None, "!")], COLUMNS)
    assert quality.score_quality(odd, by_quality, ["doc_id"]).count() == toxicity.score_toxicity(odd, by_toxicity, ["doc_id"]).count() == 3
    none = labels.limit(0)
    for model, score in ((quality.fit_quality(docs, none), quality.score_quality), (toxicity.fit_toxicity(docs, none), toxicity.score_toxicity)):
        assert all(0 <= r.score <= 1 for r in score(odd, model, ["doc_id"]).collect())


def test_clean_texts_pass_with_few_labels(spark):
    """Made-up texts; labels are missing, of one class, or have one bad example."""
    r = random.Random(9)
    words = ["".join(r.choices("abcdefgh", k=4)) for _ in range(100)]
    docs = spark.createDataFrame([row(i, " ".join(r.choices(words, k=30))) for i in range(40)] + [row(40, "")], COLUMNS)
    for marks in ([], [(i, 1, 0) for i in range(40)], [(i, None, 1) for i in range(40)], [(i, int(i != 7), int(i == 7)) for i in range(40)],
                  [(1, 1, 0), (2, 1, 1)]):
        labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
        assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)).count() >= 40
        assert quality.keep_good(docs, quality.fit_quality(docs, labels)).count() >= 39


def test_languages_on_held_out_texts(spark):
    r = random.Random(4)
    made = []
    for i in range(400):
        lang, parts = r.choice([("xx", ["lo", "ma", "ti"]), ("yy", ["sch", "er", "ung"]), ("zz", ["жа", "бо", "ти"])])
        made.append(row(i, " ".join("".join(r.choices(parts, k=3)) for _ in range(30)), lang))
    odd = [row(1000, None), row(1001, "12 .. 3"), row(1002, ""), row(1003, "日本"), row(1004, "“…”")]
    docs = spark.createDataFrame(made + odd, COLUMNS)
    model = language.fit_languages(docs.where("doc_id % 4 != 2 and doc_id < 1000"))
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, model, ["doc_id"]).collect()}
    assert np.mean([got[r[0]] == r[2] for r in made]) > 0.98
    assert [got[i] for i in (1000, 1001, 1002, 1004)] == ["und"] * 4 and got[1003] != "und"
    empty = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs, empty, ["doc_id"]).collect()} == {"und"}


def test_rare_languages_are_learnt_from_a_sample(spark):
    """Made-up languages, one of them with six texts among a thousand."""
    r = random.Random(4)
    parts = {"xx": ["lo", "ma", "ti"], "yy": ["sch", "er", "ung"]}
    made = [row(i, " ".join("".join(r.choices(parts[k], k=3)) for _ in range(30)), k)
            for i in range(1000) for k in ["yy" if i % 170 == 3 else "xx"]]
    docs = spark.createDataFrame(made, COLUMNS)
    found = language.predict_languages(docs, language.fit_languages(docs, at_most=60), ["doc_id"]).collect()
    assert all(x.lang_pred == made[x.doc_id][2] for x in found)
    assert language.even_level([6, 1000, 500], 60) == 27


def test_top_products_equal_brute_force(spark):
    r = np.random.default_rng(6)
    vectors = [(i, (r.normal(size=12) * r.choice([0.1, 1, 3])).tolist()) for i in range(500)]
    vectors += [(i, vectors[7][1]) for i in range(500, 700)]  # a common vector, so many ties
    vectors += [(700, None), (701, [1.0, None]), (702, [float("nan")] * 12), (750, [0.0] * 12)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = sorted(tuple(x) for x in top_products.top_products(df, F.col("vec_id") % 50 == 0, block=64).collect())
    good = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in vectors if i not in (700, 701, 702)]
    want = []
    for i, q in good:
        if i % 50 == 0:
            best = sorted((-int(q @ x), j) for j, x in good if j != i)[:5]
            want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert got == sorted(want)
    assert top_products.top_products(df.limit(0), F.lit(True)).count() == 0


def test_visible_text(spark):
    page = """<title>x</title><h1>A  b</h1>c<p>one<p>two <b>bold</b>, x<br>y<ul><li>a<li>b<ol start=3><li>n<li>m</ol></ul>
      <table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table><i style="display: none">no</i><div hidden>no</div>tail &amp; &copy
      <script>if(a<b){}</script><!-- no --><details><summary>S</summary>no</details>1 < 2"""
    assert html_text.visible_text(page) == (
        "A b\n\nc\n\none\n\ntwo bold, x\ny\n\n- a\n- b\n  3. n\n  4. m\n\nName       Qty\napple pie  3\n\ntail & ©\n\nS\n1 < 2").replace("©\n\nS", "©\nS")
    odd = ["", "<", "</p>", "<td>x", "</table></li>", "<p" + " a" * 3000, "<div>" * 3000 + "deep", '<a b="', "<!--", "<table><table><td>x"]
    assert all(isinstance(html_text.visible_text(x), str) for x in odd)
    got = html_text.extract_text(spark.createDataFrame([(1, None), (2, "<b>x")], "page_id long, html string"), ["page_id"]).collect()
    assert [r.text for r in got] == [None, "x"]


@pytest.mark.parametrize("tag", ['<div class="a"">', "<div title=/o'neil>", '<div "a>', "<div a = 'x>y' b=\"'\">", '<div a=="b>', "<div a=>", '<div a="x"b=\'>\'/>'])
def test_stray_quotes_hide_no_text(tag):
    assert html_text.visible_text(f"""{tag}one <a href="u">two</a> it's <a href='v'>three</a>""") == "one two it's three"
    assert html_text.attributes("""title=it'hidden start=3 style="display: none"" """)["style"] == "display: none"
    assert "hidden" not in html_text.attributes("title=it'hidden")


def test_cells_below_a_tall_cell_keep_their_column():
    page = """<table><tr><th>kind<th>name<th>n<tr><td rowspan=2>fruit<td>apple<td>1<tr><td>pear<td>2<tr><td>nut<td colspan=2>none</table>"""
    assert html_text.visible_text(page) == "kind   name   n\nfruit  apple  1\n       pear   2\nnut    none"


def test_long_cells_wrap_and_keep_every_word():
    """A made-up table with a long first cell, a long word and a long last cell."""
    first, word, last = " ".join(f"w{i}" for i in range(60)), "x" * 200, "so on " * 40
    text = html_text.visible_text(f"<table><tr><td>{first}<td>b<tr><td>{word}<td>c<tr><td>d<td>{last}</table>")
    lines = text.split("\n")
    assert sorted(text.split()) == sorted(f"{first} b {word} c d {last}".split())
    assert lines[0].endswith("  b") and lines[0].index("  b") <= 80 and lines[-1] == "d".ljust(82) + last.strip()


def test_text_made_visible_again_is_shown():
    page = """<div style="visibility: hidden">a<p style="visibility:visible">b <i style="Visibility: Collapse">c</i>d</p>e</div>f
      <div style="display:none">g<b style="visibility: visible">h</b></div>"""
    assert html_text.visible_text(page) == "b d\n\nf"


@pytest.mark.parametrize("page", [
    "<b>x" * 100_000 + "</i></b>" * 60_000, "<table>" + "<tr><td>x<td>y" * 60_000 + "<tr><td>" + "z" * 70_000 + "<td>y</table>",
    "<table><tr>" + "<td rowspan=9999>a" * 5_000 + "<tr><td>b" * 50_000, "<ul><li>x" * 100_000, "<table><td>x" * 80_000,
    "<table><tr>" + "<td>x" * 100_000 + "<td>" + "y<br>" * 50_000 + "</table>"], ids=["open tags", "long cell", "tall cells", "lists", "tables", "wide row"])
def test_odd_pages_of_a_megabyte_take_seconds(page):
    """Made-up pages that a careless layout would blow up."""
    began = time.process_time()
    text = html_text.visible_text(page)
    assert time.process_time() - began < 20 and len(text) < 30 * len(page)


def test_preformatted_text_keeps_its_lines():
    for page, text in [
        ("<pre><span>a</span>\n<span>b</span></pre>", "a\nb"),
        ("x<pre>\n<b>if</b> a:\r\n\n    <i>b</i>\n</pre>y", "x\n\nif a:\n\n    b\n\ny"),
        ("<pre>\n\na</pre>", "\na"),
        ("<div><pre>a\n\n</pre></div>b", "a\n\n\nb"),
        ("<pre><table>\n<tr>\n<td>a\n<td>b</table></pre>", "a  b"),
    ]:
        assert html_text.visible_text(page) == text
