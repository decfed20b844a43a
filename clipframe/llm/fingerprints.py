"""Document fingerprints by one-permutation MinHash, in SQL expressions alone.

Each word n-gram is hashed once.  The top bits of a hash choose one of 256
bins, and each bin keeps its smallest hash.  Bins that stay empty borrow from a
filled bin, which a hash of the bin and the attempt picks (optimal
densification).  The lowest four bits of each bin are packed into a fingerprint
of 128 bytes; the likeness of two fingerprints is corrected for bits that agree
by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.llm.frames import stored
from clipframe.operators.ordering import global_row_number

WORDS = 5
BINS = 256
_REST = (1 << 56) - 1  # the bits of a hash below those that choose the bin
_ATTEMPTS = [(2 * k + 1, 97 * k + 31) for k in range(1, 25)]  # bin -> (a * bin + b) modulo BINS
_LOW_BIT_OF_EACH_FOUR = 0x1111111111111111


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ngram_hashes(text: Column, words: int = WORDS) -> Column:
    """Hashes of all word n-grams; a text with fewer words has one, of them all."""
    return bound(F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+"), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(words)))))


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """The fingerprint of a text as 16 longs.  A null counts as empty."""
    # The largest hash of each bin stands for an empty one, so that after
    # sorting every bin has a first hash.
    empty = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                        lambda b: F.shiftleft(b.cast("long"), 56).bitwiseOR(F.lit(_REST)))
    hashes = F.sort_array(F.concat(ngram_hashes(F.coalesce(text, F.lit("")), words), empty))
    new_bin = lambda x, before: F.shiftrightunsigned(x.bitwiseXOR(before), 56) > 0
    least = bound(hashes, lambda h: F.concat(F.slice(h, 1, 1), F.filter(h, lambda x, i: new_bin(x, F.get(h, i - 1)))))
    bins = F.transform(least, lambda x: F.when(x.bitwiseAND(F.lit(_REST)) != _REST, x))

    def filled(b: Column) -> Column:
        borrowed = lambda i: [F.get(b, (i * a + c).bitwiseAND(F.lit(BINS - 1))) for a, c in _ATTEMPTS]
        # A text with few n-grams can miss every time; then a hash decides among all.
        among_all = lambda i: F.array_min(F.transform(F.array_compact(b), lambda x: F.xxhash64(x, i)))
        return F.transform(b, lambda x, i: F.coalesce(x, *borrowed(i), among_all(i)))

    def packed(b: Column) -> Column:
        def sixteen(g: Column) -> Column:
            out = F.get(b, g * 16).bitwiseAND(F.lit(15))
            for k in range(1, 16):
                out = out.bitwiseOR(F.shiftleft(F.get(b, g * 16 + k).bitwiseAND(F.lit(15)), 4 * k))
            return out
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // 16 - 1)), sixteen)

    return bound(bound(bins, filled), packed)


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two fingerprinted texts, 0 to 1."""
    def different(x: Column, y: Column) -> Column:
        return bound(x.bitwiseXOR(y), lambda d: F.bit_count(
            d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseOR(F.shiftrightunsigned(d, 2)).bitwiseOR(F.shiftrightunsigned(d, 3))
            .bitwiseAND(F.lit(_LOW_BIT_OF_EACH_FOUR))))
    equal = 1 - F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda s, x: s + x) / BINS
    return F.greatest((equal - 1 / 16) / (1 - 1 / 16), F.lit(0.0))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 256 hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


_NO_ID = -(1 << 63)


def compare_with_next(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Fingerprint each text of ``docs(doc_id, text)`` and an edited copy of it.

    In the copy, the last third of the characters gives way to the first as
    many of the next document in descending doc_id order (after the last, the
    first).  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints, and the likeness of the text to its copy (``near_edited``)
    and to the next document (``near_next``).  A null text counts as empty and
    a null doc_id comes last.  Rows that share a doc_id are kept, with the same
    next document; where that is repeated, its first text by sort order counts.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("key"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sizes = docs.groupBy("key").agg(F.max(F.length("text")).alias("n"))
    order = stored(global_row_number(sizes, [F.col("key").desc()], "place"), "order")
    count = order.count()
    following = order.select(F.col("key").alias("next"), (F.pmod(F.col("place") - 2, F.lit(max(count, 1))) + 1).alias("place"))
    pairs = stored(order.join(following, "place").select("key", "next", F.floor(F.col("n") / 3).alias("wanted")), "next")
    # Both joins read the texts by the same key, so they are shuffled once.
    heads = (docs.join(pairs.select(F.col("next").alias("key"), F.col("key").alias("for"), "wanted"), "key")
             .select("for", F.expr("substring(text, 1, cast(wanted as int))").alias("head"))
             .groupBy(F.col("for").alias("key")).agg(F.min("head").alias("head")))
    third = "cast(length(text) div 3 as int)"
    edited = docs.join(heads, "key").select(
        "key", "text", F.expr(f"concat(substring(text, 1, length(text) - {third}), substring(head, 1, {third}))").alias("edited"))
    prints = stored(edited.select(
        "key", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("text"), words).alias("fingerprint"), fingerprint(F.col("edited"), words).alias("edited_fingerprint")), "fingerprints")
    others = (prints.groupBy("key").agg(F.min("fingerprint").alias("other")).withColumnRenamed("key", "next")
              .join(pairs.select("key", "next"), "next").select("key", "other"))
    return prints.join(others, "key").select(
        F.nullif("key", F.lit(_NO_ID)).alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("other")).alias("near_next"))
