"""Numeric parsing, flags and guarded arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lapsewise.functions.text import trim_ws

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# and an optional exponent. Thousands separators, 'nan', 'inf' and suffixes such as
# '1d' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_TRUE_WORDS = ("true", "yes")
_FALSE_WORDS = ("false", "no")


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_number_or_null(col: Column | str, dtype=None) -> Column:
    """Parse as a double; null when missing, NaN or not a decimal number.

    ``dtype`` is the column's Spark type when known: numeric columns skip text parsing.
    """
    c = _as_col(col)
    if dtype is not None and isinstance(dtype, NumericType):
        d = c.cast("double")
        return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)
    t = trim_ws(c.cast(StringType()) if dtype is not None else c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_number(col: Column | str, default: float = 0.0, dtype=None) -> Column:
    """Parse as a double; missing or unreadable values give ``default``."""
    return F.coalesce(to_number_or_null(col, dtype), F.lit(float(default)))


def to_binary(col: Column | str, dtype=None) -> Column:
    """Yes/no text to 1/0 (trimmed, any case); other numbers pass through; the rest is 0."""
    c = _as_col(col)
    if dtype is not None and isinstance(dtype, NumericType):
        return to_number(c, 0.0, dtype)
    t = F.lower(trim_ws(c.cast("string")))
    return (
        F.when(t.isin(*_TRUE_WORDS), F.lit(1.0))
        .when(t.isin(*_FALSE_WORDS), F.lit(0.0))
        .otherwise(to_number(t))
    )


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den``, or ``default`` when the divisor is zero or either side is missing."""
    return F.coalesce(F.try_divide(num, den), F.lit(float(default)))


def clip_lower(col: Column, bound: float) -> Column:
    """Raise values below ``bound`` to it; a missing value stays missing."""
    return F.when(col < F.lit(float(bound)), F.lit(float(bound))).otherwise(col)


def keyword_flag(cols: Sequence[Column | str], keyword: str) -> Column:
    """1 when any of the columns contains ``keyword`` ignoring case; missing is no match."""
    k = keyword.lower()
    hit = F.lit(False)
    for c in cols:
        hit = hit | F.coalesce(F.lower(_as_col(c)).contains(k), F.lit(False))
    return hit.cast("int")


def weighted_sum(terms: Sequence[tuple[Column, float]]) -> Column:
    """Left-to-right sum of ``column * weight`` terms."""
    total = None
    for c, w in terms:
        part = c * F.lit(float(w))
        total = part if total is None else total + part
    return total if total is not None else F.lit(0.0)


def bucket_labels(col: Column, edges: Sequence[float], labels: Sequence[str], default: str) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` labelled ``labels[i]``; else ``default``."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
