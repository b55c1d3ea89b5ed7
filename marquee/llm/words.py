"""What counts as a word, as column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Python's ``bytes.split()`` cuts UTF-8 text at
the same six characters, so operators that work in Python agree with these
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def is_blank(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS)) == ""


def words(text: Column) -> Column:
    """The words of ``text`` in order; no words if it is null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.filter(F.split(trimmed, BLANK_RUN), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 if it is null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, BLANK_RUN))).cast("long")
