"""Row-wise expressions: sigmoid, clipping, arg-max, row sums, UTC days."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sigmoid(x) -> Column:
    """1 / (1 + exp(-x)); stays finite for large |x| (exp overflow gives 0 or 1)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(x)))


def clip(x, lo, hi) -> Column:
    """Limit x to [lo, hi]; null and NaN stay as they are (never turned into a bound)."""
    x = _c(x)
    lo = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi = hi if isinstance(hi, Column) else F.lit(float(hi))
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.greatest(lo, F.least(hi, x)))


def row_sum(cols: Sequence, null_as_zero: bool = True) -> Column:
    """Sum across columns; nulls count as 0 when ``null_as_zero``."""
    terms = [F.coalesce(_c(c), F.lit(0)) if null_as_zero else _c(c) for c in cols]
    return reduce(add, terms)


def arg_max_name(cols: Sequence[str], names: Sequence[str] | None = None) -> Column:
    """Name of the column holding the largest value; ties go to the first listed."""
    names = list(names or cols)
    values = F.array(*[F.col(c) for c in cols])
    pos = F.array_position(values, F.greatest(*[F.col(c) for c in cols])).cast("int")
    return F.element_at(F.array(*[F.lit(n) for n in names]), pos)


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def log_loss_term(p, y, eps: float = 1e-7) -> Column:
    """-(y ln p + (1-y) ln(1-p)) with p limited to [eps, 1-eps]."""
    q = F.greatest(F.lit(eps), F.least(F.lit(1.0 - eps), _c(p)))
    y = _c(y).cast("double")
    return -(y * F.ln(q) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - q))


def stable_bce(logit, y) -> Column:
    """Binary cross entropy on a logit: max(x,0) - x*y + ln(1 + exp(-|x|))."""
    x = _c(logit)
    return F.greatest(x, F.lit(0.0)) - x * _c(y).cast("double") + F.log1p(F.exp(-F.abs(x)))


def vector_sum(vectors: Sequence, size: int) -> Column:
    """Element-wise sum of array columns of length ``size``; null or short arrays count as 0."""
    return F.array(*[row_sum([F.get(_c(v), k) for v in vectors]) for k in range(size)])


def vector_dot(a, b, size: int) -> Column:
    """Dot product of two array columns of length ``size``."""
    return row_sum([F.get(_c(a), k) * F.get(_c(b), k) for k in range(size)])
