"""Stable identifiers derived from names.

A name-based id is the MD5 of the name's UTF-8 bytes with the version digit
set to 3 and the variant bits set to the standard pattern, so the same name
gives the same id on every run and every executor (retries agree).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_uuid(c: Column | str) -> Column:
    """Version-3 (MD5) name-based UUID text of a string column."""
    h = F.md5(_col(c))
    version = F.concat(F.lit("3"), F.substring(h, 14, 3))
    nibble = F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
    variant = F.concat(F.substring(F.lit("89ab"), (nibble % 4) + 1, 1), F.substring(h, 18, 3))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), version, variant, F.substring(h, 21, 12))
