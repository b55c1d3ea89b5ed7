"""Fact measures: guarded ratios, 0/1 flags, presence counts and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_mean(cols: Sequence[Column | str], scales: Sequence[float]) -> Column:
    """Mean of ``col * scale`` over all columns; NULL unless every value exists."""
    total = None
    for c, s in zip(cols, scales):
        term = _col(c).cast("double") * F.lit(float(s))
        total = term if total is None else total + term
    return total / F.lit(float(len(cols)))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when ``den > 0``, else NULL (never a division by zero)."""
    den = _col(den)
    return F.when(den > 0, _col(num).cast("double") / den.cast("double"))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 otherwise, including when it is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def present_count(cols: Sequence[Column | str]) -> Column:
    """How many of ``cols`` are non-NULL, as INT."""
    total = None
    for c in cols:
        term = _col(c).isNotNull().cast("int")
        total = term if total is None else total + term
    return total.cast("int")


def completeness(cols: Sequence[Column | str], weights: Sequence[float]) -> Column:
    """Weighted count of non-NULL columns, rounded to 2 places."""
    total = None
    for c, w in zip(cols, weights):
        term = F.when(_col(c).isNotNull(), F.lit(float(w))).otherwise(F.lit(0.0))
        total = term if total is None else total + term
    return F.round(total, 2)
