"""Rule-based bucketing: the first matching branch wins.

Thresholds and labels are plain data so that models pass them in; the
expressions are ordinary ``CASE WHEN`` chains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Branch = tuple[str, float, str]  # (operator, threshold, label)

_OPS = {
    ">=": lambda c, t: c >= t,
    ">": lambda c, t: c > t,
    "<": lambda c, t: c < t,
    "<=": lambda c, t: c <= t,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(c: Column | str, branches: Sequence[Branch], default: str | None = None,
              null_label: str | None = None) -> Column:
    """Label ``c`` with the first branch whose comparison holds.

    ``null_label`` (when given) is used for NULL input before any branch is
    tried; otherwise NULL falls through to ``default``.  NaN never matches a
    branch, so it also gets ``default``.
    """
    c = _col(c)
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label))
    for op, threshold, label in branches:
        cond = _OPS[op](c, F.lit(threshold)) & ~F.isnan(c.cast("double"))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def floor_bucket(c: Column | str, width: int) -> Column:
    """Round down to a multiple of ``width`` as a BIGINT (decade for width 10)."""
    return (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("bigint")


# Film rating labels by IMDb rating.
RATING_BRANCHES: list[Branch] = [
    (">=", 9.0, "Masterpiece"),
    (">=", 8.5, "Excellent"),
    (">=", 8.0, "Very Good"),
    (">=", 7.5, "Good"),
]
RATING_LABELS = ["Masterpiece", "Excellent", "Very Good", "Good", "Average", "No Rating"]

# Box office labels by millions of dollars.
BOX_OFFICE_BRANCHES: list[Branch] = [
    (">=", 1000, "Blockbuster"),
    (">=", 500, "Major Hit"),
    (">=", 100, "Hit"),
    (">", 0, "Modest"),
]
BOX_OFFICE_LABELS = ["Blockbuster", "Major Hit", "Hit", "Modest", "Unknown"]

# Award labels by Oscars won.
OSCAR_BRANCHES: list[Branch] = [
    (">=", 5, "Oscar Winner (5+)"),
    (">=", 3, "Oscar Winner (3-4)"),
    (">=", 1, "Oscar Winner (1-2)"),
]
OSCAR_LABELS = ["Oscar Winner (5+)", "Oscar Winner (3-4)", "Oscar Winner (1-2)", "No Oscar"]

# Film era labels by release year.
FILM_ERA_BRANCHES: list[Branch] = [
    (">=", 2010, "Modern Era (2010s+)"),
    (">=", 2000, "2000s"),
    (">=", 1990, "1990s"),
    (">=", 1980, "1980s"),
    (">=", 1970, "1970s"),
    (">=", 1960, "1960s"),
    (">=", 1950, "1950s"),
    (">=", 1940, "1940s"),
    (">=", 1930, "1930s"),
]
FILM_ERA_DEFAULT = "Classic Era (<1930)"

# Runtime labels by minutes.
RUNTIME_BRANCHES: list[Branch] = [
    (">=", 180, "Epic (3+ hours)"),
    (">=", 150, "Long (2.5-3 hours)"),
    (">=", 120, "Standard (2-2.5 hours)"),
    (">=", 90, "Short (1.5-2 hours)"),
    (">", 0, "Very Short (<1.5 hours)"),
]

# Year dimension labels: industry era, century and decade label.
TIME_ERA_BRANCHES: list[Branch] = [
    ("<", 1960, "Classic Era"),
    ("<", 1980, "New Hollywood Era"),
    ("<", 2000, "Blockbuster Era"),
]
TIME_ERA_DEFAULT = "Modern Era"
CENTURY_BRANCHES: list[Branch] = [("<", 2000, "20th Century")]
CENTURY_DEFAULT = "21st Century"
DECADE_LABEL_BRANCHES: list[Branch] = [
    ("<", 1950, "Pre-1950s"),
    ("<", 1960, "1950s"),
    ("<", 1970, "1960s"),
    ("<", 1980, "1970s"),
    ("<", 1990, "1980s"),
    ("<", 2000, "1990s"),
    ("<", 2010, "2000s"),
]
DECADE_LABEL_DEFAULT = "2010s+"


def rating_category(c: Column | str) -> Column:
    return bucketize(c, RATING_BRANCHES, default="Average", null_label="No Rating")


def box_office_category(c: Column | str) -> Column:
    return bucketize(c, BOX_OFFICE_BRANCHES, default="Unknown")


def oscar_category(c: Column | str) -> Column:
    return bucketize(c, OSCAR_BRANCHES, default="No Oscar")


def film_era(c: Column | str) -> Column:
    return bucketize(c, FILM_ERA_BRANCHES, default=FILM_ERA_DEFAULT)


def runtime_category(c: Column | str) -> Column:
    return bucketize(c, RUNTIME_BRANCHES, default="Unknown")


def time_era(c: Column | str) -> Column:
    return bucketize(c, TIME_ERA_BRANCHES, default=TIME_ERA_DEFAULT)


def century(c: Column | str) -> Column:
    return bucketize(c, CENTURY_BRANCHES, default=CENTURY_DEFAULT)


def decade_label(c: Column | str) -> Column:
    return bucketize(c, DECADE_LABEL_BRANCHES, default=DECADE_LABEL_DEFAULT)
