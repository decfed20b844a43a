"""The service's rating functions as Column builders.

* ``avg_rating``: mean rating rounded half up to one place, 0.0 without votes.
* ``popularity_score``: ``log10(views) * total / counter``, 0.0 without views
  or votes.
* ``weighted_rating``: the reputation-weighted aggregate, whose divisor is the
  number of weighted rows, not the total weight.

Rounding is done in integer arithmetic so that halves always round up
(3.25 gives 3.3), whatever the floating-point spelling of the mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs by positive longs."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def round_half_up(num: Column | str, den: Column | str, places: int) -> Column:
    """``floor(10**places * num / den + 0.5) / 10**places`` computed exactly
    for non-negative integer ``num`` and positive integer ``den``."""
    scale = 10**places
    n = _col(num).cast("bigint")
    d = _col(den).cast("bigint")
    return int_div(F.lit(2 * scale) * n + d, F.lit(2) * d) / F.lit(float(scale))


def avg_rating(counter: Column | str, total: Column | str) -> Column:
    """Mean rating rounded half up to one decimal; 0.0 unless counter > 0."""
    n = _col(counter).cast("bigint")
    return F.when(n > 0, round_half_up(total, n, 1)).otherwise(F.lit(0.0))


def popularity_score(views: Column | str, counter: Column | str, total: Column | str) -> Column:
    """``log10(views) * total / counter``, unrounded; 0.0 when views or
    counter is 0."""
    v = _col(views)
    n = _col(counter)
    t = _col(total)
    score = F.log10(v.cast("double")) * t.cast("double") / n.cast("double")
    return F.when((F.coalesce(v, F.lit(0)) > 0) & (F.coalesce(n, F.lit(0)) > 0), score).otherwise(F.lit(0.0))


def weighted_rating(weighted_sum: Column | str, rows: Column | str) -> Column:
    """Finish the weighted-rating aggregate from ``sum(rating * reputation)``
    and the number of rows where both were present: the mean of
    ``rating * reputation / 10`` over those rows, rounded half up to one
    place; 0.0 without such rows.  (``10 * (s / 10) / m`` is ``s / m``.)"""
    m = _col(rows).cast("bigint")
    return F.when(m > 0, round_half_up(weighted_sum, m, 0) / F.lit(10.0)).otherwise(F.lit(0.0))
