"""Source divergence against a plain count, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from clipframe.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, source string, term string, n int"


def plain_audit(rows, least, top):
    """The audit by exact integer arithmetic over dense counts."""
    having, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in having[lang].items() if n >= least]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        of = {s: shares(c) for (g, s), c in counts.items() if g == lang}
        whole = shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        for s, p in of.items():
            pairs = [(o.encode(), sum(abs(p[t] - q[t]) for t in kept)) for o, q in of.items() if o != s]
            terms = [(t.encode(), p[t] - whole[t]) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0]))
                out += [(lang, s, part, item.decode(), v, i + 1) for i, (item, v) in enumerate(found[:most])]
    return sorted(out)


def test_audit_equals_plain_count(spark):
    r = random.Random(2)
    words = ["".join(r.choices("abcdeEF é日", k=r.randint(1, 4))) for _ in range(60)]
    rows = [(i, r.choice([" ", "_", "9"]).join(r.choices(words[i % 7:], k=r.choice([0, 5, 60]))), r.choice(["en", "de", None]),
             r.choice(["a", "b", "é", None]), "x", 1) for i in range(300)]
    rows += [(300, None, "en", "empty", "x", 1), (301, "lonely words", "xx", "a", "x", 1), (302, "", "xx", "b", "x", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = divergence.audit_sources(docs, least_documents=8, top_terms=4)
    assert sorted(map(tuple, got.collect())) == plain_audit(rows, 8, 4)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(divergence, "_SPLIT_AT", 10)
    text = "Word other,WORD " * 50 + "x" * 100
    assert divergence.count_terms(text.encode()) == {b"word": 100, b"other": 50, b"x" * 100: 1}


def test_shares_of_huge_counts_are_exact(spark):
    n = 3 * 10**17
    df = spark.createDataFrame([(n, 10**18, 7)], "n long, total long, terms long")
    assert df.select(divergence.share("n", "total", "terms")).first()[0] == 1 + 10**9 * (n + 5) // (10**18 + 35)
