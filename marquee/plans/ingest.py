"""Loading landed chart lines into the raw table, with quarantine and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.csv_lines import parse_lines
from marquee.sources.feed import CHART_COLUMNS, CHART_HEADER, RAW_SCHEMA


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line except line 1 of each file, which is the header whatever it holds."""
    return lines.where(F.col("line_no") > 1)


def parsed_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(data_lines(lines))


def _rows_where(parsed: DataFrame, cond: F.Column, fields: list[F.Column]) -> DataFrame:
    """Rows of ``parsed`` where ``cond`` holds, as a zero-or-one row generator.

    A plain filter on the parse result would be pushed below the parse and
    repeat the whole line parser inside its condition; generating the row
    from the parsed columns keeps the parse computed once per line.
    """
    return parsed.select(F.inline(F.when(cond, F.array(F.struct(*fields)))))


def accepted_rows(parsed: DataFrame, loaded_at) -> DataFrame:
    """Typed raw rows of the lines that load, stamped with one load time."""
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None else F.localtimestamp()
    fields = [F.col(c).cast(RAW_SCHEMA[c].dataType).alias(c) for c in CHART_COLUMNS]
    return _rows_where(parsed, F.col("reason").isNull(), fields).withColumn("loaded_at", stamp)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot load, unchanged, with the first failing reason."""
    return _rows_where(parsed, F.col("reason").isNotNull(),
                       [F.col(c) for c in ("file_path", "line_no", "line", "reason")])


def ingest_feed_lines(lines: DataFrame, loaded_at=None) -> DataFrame:
    return accepted_rows(parsed_lines(lines), loaded_at)


def feed_line_rejects(lines: DataFrame) -> DataFrame:
    return rejected_lines(parsed_lines(lines))


def load_audit(lines: DataFrame) -> DataFrame:
    """Loaded, rejected and data line counts in one aggregate pass."""
    parsed = parsed_lines(lines)
    return parsed.agg(
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("total_records"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected_records"),
        F.count("*").alias("data_lines"),
    )


def header_ok(line: F.Column) -> F.Column:
    """Line 1 equals the chart header after one leading BOM and one trailing CR are removed."""
    no_bom = F.when(line.startswith("\ufeff"), F.substr(line, F.lit(2), F.length(line))).otherwise(line)
    no_cr = F.when(no_bom.endswith("\r"), F.substr(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)
    return no_cr == F.lit(CHART_HEADER)


def ingest_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: data lines, how many load or are rejected, and whether the header is valid.

    One pass over the lines: data lines are parsed in place and every count,
    including the header check on line 1, is a conditional aggregate per file.
    """
    data = F.col("line_no") > 1
    parsed = parse_lines(lines)
    return parsed.groupBy("file_path").agg(
        F.count_if(data).cast("bigint").alias("data_lines"),
        F.count_if(data & F.col("reason").isNull()).cast("bigint").alias("accepted"),
        F.count_if(data & F.col("reason").isNotNull()).cast("bigint").alias("rejected"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, header_ok(F.col("line")))), F.lit(False)).alias("header_ok"),
    )
