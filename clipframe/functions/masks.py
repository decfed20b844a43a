"""Masking column builders for exports of personal data.

Lengths and positions count Unicode code points (Spark string semantics).
NULL always stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_inner(c: Column | str, begin: int = 1, end: int = 1, pad: str = "*") -> Column:
    """Keep ``begin`` leading and ``end`` trailing characters and pad the
    rest, keeping the length; strings no longer than ``begin + end`` are
    padded entirely."""
    s = _col(c)
    n = F.length(s)
    keep_end = F.substring(s, -end, end) if end > 0 else F.lit("")
    inner = F.concat(F.substring(s, 1, begin), F.repeat(F.lit(pad), n - F.lit(begin + end)), keep_end)
    return F.when(n <= F.lit(begin + end), F.repeat(F.lit(pad), n)).otherwise(inner)


def mask_all(c: Column | str, pad: str = "*") -> Column:
    """Every character replaced by ``pad``, length kept."""
    return mask_inner(c, 0, 0, pad)


def mask_replace(c: Column | str, literal: str) -> Column:
    """A fixed literal in place of every non-NULL value."""
    s = _col(c)
    return F.when(s.isNotNull(), F.lit(literal))


def mask_hash(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 bytes."""
    return F.sha2(_col(c), 256)


def redact_email_domain(c: Column | str, domain: str = "redacted.com") -> Column:
    """Keep the text through the first '@' and append ``domain``; unchanged
    when there is no '@' or it is the first character."""
    s = _col(c)
    at = F.instr(s, "@")
    return F.when(at > 1, F.concat(F.substring(s, F.lit(1), at), F.lit(domain))).otherwise(s)
