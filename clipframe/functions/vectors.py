"""Vector column builders over ``array<float>`` feature vectors.

Similarity arithmetic is unrolled over the known width into plain element
expressions, computed in double.  Unrolled expressions stay inside whole-stage
code generation, unlike higher-order array lambdas, which Spark interprets row
by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values of ``vector_status``, in the order they are checked.
VECTOR_STATUSES = ["null", "empty", "wrong_width", "not_finite", "ok"]

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _el(v: Column, i: int) -> Column:
    return F.get(v, i).cast("double")


def vector_status(c: Column | str, width: int) -> Column:
    """'null', 'empty', 'wrong_width', 'not_finite' (a NULL, NaN or infinite
    element) or 'ok'.  Zeros and tiny or huge finite magnitudes are 'ok'."""
    v = _col(c)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == F.lit(_INF)))
    return (
        F.when(v.isNull(), "null")
        .when(F.size(v) == 0, "empty")
        .when(F.size(v) != width, "wrong_width")
        .when(bad, "not_finite")
        .otherwise("ok")
    )


def dot(a: Column | str, b: Column | str, width: int) -> Column:
    """Dot product of two vector columns of ``width`` elements, in double."""
    x, y = _col(a), _col(b)
    return sum((_el(x, i) * _el(y, i) for i in range(1, width)), _el(x, 0) * _el(y, 0))


def dot_const(a: Column | str, q: Sequence[float]) -> Column:
    """Dot product of a vector column with a fixed query vector."""
    x = _col(a)
    terms = [_el(x, i) * F.lit(float(w)) for i, w in enumerate(q)]
    return sum(terms[1:], terms[0])


def norm(a: Column | str, width: int) -> Column:
    """Euclidean length, in double."""
    x = _col(a)
    return F.sqrt(sum((_el(x, i) * _el(x, i) for i in range(1, width)), _el(x, 0) * _el(x, 0)))


def euclidean_const(a: Column | str, q: Sequence[float]) -> Column:
    """Euclidean distance to a fixed query vector, in double."""
    x = _col(a)
    terms = [(_el(x, i) - F.lit(float(w))) * (_el(x, i) - F.lit(float(w))) for i, w in enumerate(q)]
    return F.sqrt(sum(terms[1:], terms[0]))


def cosine_const(a: Column | str, q: Sequence[float], a_norm: Column | None = None) -> Column:
    """Cosine to a fixed query vector; NULL when either norm is 0."""
    width = len(q)
    qn = sum(float(w) * float(w) for w in q) ** 0.5
    an = a_norm if a_norm is not None else norm(a, width)
    if qn == 0.0:
        return F.lit(None).cast("double")
    return F.when(an > 0, dot_const(a, q) / (an * F.lit(qn)))


def cosine(a: Column | str, b: Column | str, width: int, a_norm: Column | None = None,
           b_norm: Column | None = None) -> Column:
    """Cosine of two vector columns; NULL when either norm is 0."""
    an = a_norm if a_norm is not None else norm(a, width)
    bn = b_norm if b_norm is not None else norm(b, width)
    return F.when((an > 0) & (bn > 0), dot(a, b, width) / (an * bn))


def scale(a: Column | str, factor: Column, width: int) -> Column:
    """Element-wise ``a * factor`` as ``array<double>``."""
    x = _col(a)
    return F.array(*[_el(x, i) * factor for i in range(width)])
