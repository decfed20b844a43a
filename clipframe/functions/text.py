"""Text column builders: Unicode-aware trimming, tag sets, words, cleaning.

All are built-in Spark expressions (JVM side, whole-stage codegen), so they run
at scan speed; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions with UNICODE_CHARACTER_CLASS, so that \s and \S
# cover every Unicode white-space character, not only ASCII ones.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_WORD = r"(?U)\S+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip Unicode white space at both ends (``trim`` only strips spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def norm_tag(c: Column | str) -> Column:
    """One tag as compared everywhere: trimmed and lower-cased."""
    return F.lower(utrim(c))


def tag_set(c: Column | str) -> Column:
    """A video's tag set: elements trimmed and lower-cased, empties dropped,
    distinct and sorted.  NULL tags give an empty array."""
    cleaned = F.filter(F.transform(_col(c), norm_tag), lambda x: x != F.lit(""))
    return F.coalesce(F.array_sort(F.array_distinct(cleaned)), F.array().cast("array<string>"))


def words(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters (Unicode rules)."""
    return F.regexp_extract_all(_col(c), F.lit(_WORD), 0)


def word_count(c: Column | str) -> Column:
    return F.size(words(c)).cast("int")


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming Unicode white space."""
    return _col(c).isNull() | (utrim(c) == F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Text safe for a one-line CSV field: newline, carriage return and tab
    become a space, double quotes become single quotes, runs of spaces
    collapse to one, and the ends are trimmed."""
    out = F.translate(_col(c), "\n\r\t\"", "   '")
    out = F.regexp_replace(out, " +", " ")
    return F.trim(out)


def truncate_words(c: Column | str, n: int, note: str = "\n\n[Transcript truncated for length]") -> Column:
    """Keep texts of at most ``n`` words; longer ones become their first ``n``
    words joined by single spaces followed by ``note``."""
    w = words(c)
    return F.when(F.size(w) <= n, _col(c)).otherwise(
        F.concat(F.array_join(F.slice(w, 1, n), " "), F.lit(note))
    )
