"""Column expressions for cleaning free text.

All helpers return ``Column`` objects built from Spark built-ins, so they run
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duplicate marker removed from titles: a space, "(dup", optional ASCII digits, ")".
# Case-sensitive; "(dup)" without the leading space and " (DUP)" are not markers.
DUP_MARKER_PATTERN = r" \(dup[0-9]*\)"

# Text that a loader reads as a missing value.
NULL_TOKENS = ("", "NULL", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and other blanks stay)."""
    return F.trim(_col(c))


def strip_marker(c: Column | str, pattern: str = DUP_MARKER_PATTERN) -> Column:
    """Remove every match of ``pattern`` and then trim outer spaces."""
    return trim_spaces(F.regexp_replace(_col(c), pattern, ""))


def blank_to_null(c: Column | str) -> Column:
    """Trim outer spaces and turn the empty result into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def normalize_nulls(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the value is one of ``tokens`` (exact match), else the value."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)
