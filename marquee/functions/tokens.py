"""Expressions over pipe-separated multi-value fields.

A list such as ``"Drama | Crime|"`` splits on a literal separator; every token
loses outer U+0020 spaces and empty tokens are dropped.  Tokens compare exactly
(case, accents and Unicode composition matter).  Everything here is a per-row
array expression, so lists are expanded where the row already lives and no
shuffle is needed until a later aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Array of trimmed, non-empty tokens in list order; repeats are kept.

    Splitting the trimmed text on the separator together with the spaces
    around it trims every token at once; empty tokens are then removed.
    Only built-in array functions are used, so the expression compiles into
    generated code.  A NULL list gives NULL, so ``explode`` yields no rows.
    """
    parts = F.split(F.trim(_col(c)), f" *{re.escape(sep)} *")
    return F.array_remove(parts, "")


def distinct_tokens(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Distinct tokens sorted by code points; a NULL list gives an empty array."""
    toks = F.coalesce(split_tokens(c, sep), F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(toks))


def unordered_pairs(tokens: Column) -> Column:
    """All pairs (a, b) with a < b from an array of distinct, sorted tokens.

    The pairs come from one row's own list, so the work per row is bounded by
    that row's list length and nothing is shuffled to build them.
    """
    n = F.size(tokens)
    return F.flatten(
        F.transform(
            tokens,
            lambda x, i: F.transform(
                F.slice(tokens, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )


def cross_pairs(left: Column, right: Column) -> Column:
    """Every (l, r) combination of two per-row token arrays."""
    return F.flatten(
        F.transform(left, lambda x: F.transform(right, lambda y: F.struct(x.alias("a"), y.alias("b"))))
    )
