"""Parsing landed CSV lines by position into the typed raw chart table.

The input is one row per physical line (``file_path, line_no, line``).  Every
step is a built-in expression, so parsing runs in the JVM with code
generation and scales with the number of lines; no line is handled in Python.

Grammar of a data line (after one trailing carriage return is removed):
fields separated by commas; a field that starts with a double quote is
quoted, ends at the next lone quote and must be followed by a comma or the
end of the line; inside quotes commas are literal and ``""`` is one quote.
Unquoted fields lose outer spaces; quoted text is kept as written.  A field
that is then empty, ``NULL`` or ``null`` is NULL.

Rejection reasons, first match wins: ``bad_quote``, ``field_count``,
``non_finite``, ``bad_number``, ``too_long``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import NULL_TOKENS
from marquee.sources.feed import RAW_FIELDS

_QUOTED = r'"(?:[^"]|"")*+"'
_UNQUOTED = r'[^,"][^,]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED}|)"
# A whole line that follows the grammar.
WELL_FORMED = f"^{_FIELD}(?:,{_FIELD})*+$"
# One field per match: a quoted field or any run of non-commas, starting at
# the line start or right after a comma.  On a well-formed line the matches
# are exactly its fields, empty ones included.
FIELD_TOKEN = r'(?<=^|,)("(?:[^"]|"")*+"|[^,]*+)'

# Decimal text accepted in a numeric field: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# NaN and infinities in any case, signed or not.
NON_FINITE_TEXT = r"(?i)^[+-]?(nan|inf|infinity)$"

# Longest text allowed per text field, in characters.
MAX_LENGTHS = {"title": 500, "main_actors": 500, "genres": 200, "director": 200, "country": 200,
               "language": 200}

FIELD_COUNT = len(RAW_FIELDS)
INTEGER_FIELDS = [n for n, t in RAW_FIELDS if isinstance(t, T.LongType)]
DOUBLE_FIELDS = [n for n, t in RAW_FIELDS if isinstance(t, T.DoubleType)]
NUMERIC_FIELDS = [n for n, t in RAW_FIELDS if not isinstance(t, T.StringType)]
REASONS = ["bad_quote", "field_count", "non_finite", "bad_number", "too_long"]


def strip_carriage_return(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(c.endswith("\r"), F.substr(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def field_value(f: Column) -> Column:
    """Text of one raw field: unquoted and un-doubled, or trimmed; NULL tokens become NULL."""
    inner = F.regexp_replace(F.substr(f, F.lit(2), F.length(f) - 2), '""', '"')
    text = F.when(f.startswith('"'), inner).otherwise(F.trim(f))
    return F.when(~text.isin(list(NULL_TOKENS)), text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when the line loads) and the 14 typed fields.

    ``lines`` holds data lines only (headers already removed) in a column
    named ``line``; other columns are carried through.
    """
    text = strip_carriage_return(F.col("line"))
    staged = lines.select(*lines.columns, text.alias("_text"))
    staged = staged.select(*lines.columns, F.col("_text").rlike(WELL_FORMED).alias("_ok"),
                           F.regexp_extract_all(F.col("_text"), F.lit(FIELD_TOKEN), 1).alias("_fields"))
    fields = F.col("_fields")
    # One projection per step: field texts are computed once and then read by
    # every check, which keeps each generated expression small.
    staged = staged.select(*lines.columns, "_ok", F.size(fields).alias("_n"),
                           *[field_value(F.get(fields, i)).alias(f"_v{i}") for i in range(FIELD_COUNT)])
    cols = {name: F.col(f"_v{i}") for i, (name, _t) in enumerate(RAW_FIELDS)}
    num = {n: F.trim(cols[n]) for n in NUMERIC_FIELDS}
    non_finite = None
    bad_number = None
    for n in NUMERIC_FIELDS:
        nf = F.coalesce(num[n].rlike(NON_FINITE_TEXT), F.lit(False))
        non_finite = nf if non_finite is None else non_finite | nf
        bn = num[n].isNotNull() & ~num[n].rlike(DECIMAL_TEXT)
        if n in INTEGER_FIELDS:
            # Decimal text that does not fit a BIGINT after rounding cannot load either.
            bn = bn | (num[n].isNotNull() & num[n].rlike(DECIMAL_TEXT) & _to_bigint(num[n]).isNull())
        bad_number = bn if bad_number is None else bad_number | bn
    too_long = None
    for n, limit in MAX_LENGTHS.items():
        tl = F.coalesce(F.length(cols[n]) > limit, F.lit(False))
        too_long = tl if too_long is None else too_long | tl
    reason = (F.when(~F.col("_ok"), F.lit("bad_quote"))
              .when(F.col("_n") != FIELD_COUNT, F.lit("field_count"))
              .when(non_finite, F.lit("non_finite"))
              .when(bad_number, F.lit("bad_number"))
              .when(too_long, F.lit("too_long")))
    typed = []
    for name, t in RAW_FIELDS:
        if name in INTEGER_FIELDS:
            typed.append(_to_bigint(num[name]).alias(name))
        elif name in DOUBLE_FIELDS:
            typed.append(num[name].try_cast("double").alias(name))
        else:
            typed.append(cols[name].alias(name))
    return staged.select(*lines.columns, reason.alias("reason"), *typed)


def _to_bigint(c: Column) -> Column:
    """Decimal text rounded half away from zero to a BIGINT; NULL if it does not fit."""
    # The first decimal digit decides; further ones must not round it up before.
    short = F.regexp_replace(c, r"(\.\d)\d+$", "$1")
    return F.round(short.try_cast("decimal(38,18)"), 0).try_cast("bigint")


def read_landed_lines(spark, path: str, header: str) -> DataFrame:
    """Physical lines of landed CSV files as ``file_path, line_no, line``.

    The text source splits large files across tasks and does not number
    lines, so a header is recognised by its text: a line equal to ``header``
    (after one leading byte-order mark and one trailing carriage return are
    removed) gets ``line_no`` 1 and every other line ``line_no`` 2, which is
    all the parser needs to tell headers from data lines.
    """
    text = spark.read.text(path)
    line = F.col("value")
    no_bom = F.when(line.startswith("\ufeff"), F.substr(line, F.lit(2), F.length(line))).otherwise(line)
    is_header = strip_carriage_return(no_bom) == F.lit(header)
    return text.select(F.col("_metadata.file_path").alias("file_path"),
                       F.when(is_header, F.lit(1)).otherwise(F.lit(2)).cast("bigint").alias("line_no"),
                       line.alias("line"))
