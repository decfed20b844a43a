"""How far the vocabulary of each source lies from the other sources' and from
its language's.

A translate table lowers letters and blanks everything else in one pass over a
text's bytes, so splitting at blanks gives its terms.  Each document is counted
on its own, which yields both how often a term occurs and in how many documents.
Only terms that occur are stored and summed; a source that lacks a term enters
with the same small share for all such terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipframe.llm.frames import stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5  # added to every count
UNIT = 1_000_000_000  # shares are whole numbers of this part

# A-Z to a-z; a-z and the bytes of longer characters as they are; else a blank.
TERM_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))

_SPLIT_AT = 1 << 22  # bytes of a long text whose terms are listed at once
_HELD = 400_000  # terms counted in a task before they are passed on


def count_terms(text: bytes | None) -> Counter:
    """How often each term occurs in a text."""
    blanked, seen, at = (text or b"").translate(TERM_BYTES), Counter(), 0
    while at < len(blanked):
        end = blanked.find(b" ", at + _SPLIT_AT)
        end = len(blanked) if end < 0 else end
        seen.update(blanked[at:end].split())
        at = end
    return seen


def term_counts(docs: DataFrame) -> DataFrame:
    """For each ``lang``, ``source`` and ``term`` of ``docs``: its occurrences
    ``n`` and the number of documents ``docs`` with it."""
    def rows(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in groups.items():
            if n:
                same = lambda x: pa.array([x], pa.string()).take(pa.array(np.zeros(len(n), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [same(lang), same(source), pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                     pa.array([docs[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = defaultdict(lambda: (Counter(), Counter())), 0
        for b in batches:
            langs, sources = b.column(0).to_pylist(), b.column(1).to_pylist()
            for i, text in enumerate(b.column(2)):
                n, docs = groups[langs[i], sources[i]]
                seen = count_terms(text.as_py())
                held -= len(n)
                n.update(seen)
                docs.update(seen.keys())
                held += len(n)
                if held > _HELD:
                    yield from rows(groups)
                    groups.clear()
                    held = 0
        yield from rows(groups)

    parts = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column | str, total: str, terms: str) -> Column:
    """A term's smoothed share of ``total`` occurrences of ``terms`` terms, in
    whole units.  Decimals keep the product exact for counts of any size."""
    n = F.col(n) if isinstance(n, str) else n
    product = F.lit(UNIT).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(19,0)")
    return F.call_function("div", product, (F.col(total) + SMOOTHING * F.col(terms)).cast("decimal(20,0)")) + 1


def distances(profiles: DataFrame) -> DataFrame:
    """Between places ``a`` and ``b`` of the arrays in ``profiles(lang, shares)``,
    one row for each term: the sum of all absolute differences, by ``lang``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs = b.column(0).dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                lists = b.column(1).filter(pa.array(langs.indices.to_numpy() == k))
                x = lists.flatten().to_numpy().reshape(len(lists), -1)
                for a in range(x.shape[1]):
                    sums = np.abs(x - x[:, a:a + 1]).sum(0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(sums)), pa.array(np.full(len(sums), a)), pa.array(np.arange(len(sums))), pa.array(sums)],
                        ["lang", "a", "b", "value"])

    return profiles.select("lang", "shares").mapInArrow(run, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare every source of ``docs(text, lang, source)`` within its language.

    A language keeps the terms that at least ``least_documents`` of its
    documents have.  Rows of part ``pair`` name each other source (``item``) and
    the summed difference of all shares (``value``); rows of part ``term`` name
    the ``top_terms`` terms most over-represented against the language as a whole.  ``rank``
    counts from the largest value, equal ones by item.  Null text, lang and
    source read as empty.  A source without terms is compared too; a language
    that keeps no terms has distances of 0.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = stored(term_counts(docs), "term-counts")
    vocabulary = stored(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"))
                        .where(F.col("docs") >= least_documents).select("lang", "term", "all"), "vocabulary")
    kept = stored(counts.join(vocabulary, ["lang", "term"]).select("lang", "source", "term", "n", "all"), "kept-terms")
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    none = lambda *names: {c: F.coalesce(c, F.lit(0)) for c in names}
    groups = (docs.select("lang", "source").distinct()
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(sizes, "lang", "left")
              .withColumns(none("total", "terms", "lang_total"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1))
    groups = stored(groups, "groups")  # few rows, so the joins below can send it to all tasks

    placed = kept.join(groups, ["lang", "source"]).withColumn("share", share("n", "total", "terms"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")).alias("rank")
    over = placed.select("lang", "source", F.col("term").alias("item"), (F.col("share") - share("all", "lang_total", "terms")).alias("value"))
    terms = over.where("value > 0").select("*", ranked).where(F.col("rank") <= top_terms)

    absent = groups.where("terms > 0").groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", share(F.lit(0), "total", "terms").alias("share")))).alias("absent"))
    present = placed.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("place", "share"))).alias("present"))
    profiles = present.join(absent, "lang").select(
        "lang", F.transform("absent", lambda s: F.coalesce(F.try_element_at("present", s["place"]), s["share"])).alias("shares"))
    of = lambda k, name: groups.select("lang", F.col("place").alias(k), F.col("source").alias(name))
    pairs = (of("a", "source").join(of("b", "item"), "lang").where("a != b").join(distances(profiles), ["lang", "a", "b"], "left")
             .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))
    pairs = pairs.select("*", ranked)
    named = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return named(pairs, "pair").unionByName(named(terms, "term"))
