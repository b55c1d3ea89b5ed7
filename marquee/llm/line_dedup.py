"""Removal of repeated passages of lines.

Every three consecutive lines of a document form a window.  A window that
occurred before, earlier in the same document or in a document of smaller id,
is a repeat, and the lines that repeats cover are removed.  Single lines that
recur, such as a closing phrase, stay.

Lines without a visible character are not counted; those inside a removed
passage go with it.  Lines are compared without their outer white space, by
128 bits of hash.  The first occurrence of each window comes from an aggregate
that combines before the shuffle; it is stored, so the join that finds the
later occurrences can split a window that a large part of the corpus shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.row_keys import row_key
from marquee.sources.storage import cut_lineage

WINDOW = 3


def _windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (key, start, end, h1, h2): original line numbers of each window's ends and its hash."""
    numbered = F.transform(F.split(F.col(text_col), "\n"),
                           lambda x, i: F.struct(i.alias("no"), F.btrim(x, F.lit(" \t\x0b\f\r")).alias("line")))
    lines = docs.select(row_key(id_col, text_col).alias("key"), F.filter(numbered, lambda x: x["line"] != "").alias("lines"))
    at = [F.get("lines", F.col("k") + j) for j in range(WINDOW)]
    content = [x["line"] for x in at]
    return (lines.where(F.size("lines") >= WINDOW)
            .select("key", "lines", F.explode(F.sequence(F.lit(0), F.size("lines") - WINDOW)).alias("k"))
            .select("key", at[0]["no"].alias("start"), at[-1]["no"].alias("end"),
                    F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit(1), *content).alias("h2")))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (key, covered): per document with repeats, the numbers of the lines that they cover."""
    windows = _windows(docs, id_col, text_col)
    first = (windows.groupBy("h1", "h2").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("h1", "h2", "first"))
    later = windows.join(cut_lineage(first), ["h1", "h2"]).where(~F.struct("key", "start").eqNullSafe(F.col("first")))
    return (later.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
            .select("key", F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"]))))
                    .alias("covered")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages removed from the text.

    Adds ``n_lines`` and ``n_removed``, replacing columns of those names.  Null
    and empty texts and texts of under three lines stay as they are.  Rows that
    share id and text are taken for copies of one document and treated alike;
    all others are documents of their own.  A null id comes before all others.
    """
    covered = repeated_lines(docs, id_col, text_col)
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = docs.select(F.struct(*names).alias("d"), row_key(id_col, text_col).alias("key")).join(covered, "key", "left")
    lines = F.split(F.col(f"d.{text_col}"), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("covered"))
    text = F.when(F.col("covered").isNull(), F.col(f"d.{text_col}")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n"))
    return (joined.withColumn("_lines", lines)
            .select(*[text.alias(c) if c == text_col else F.col(f"d.{c}") for c in names],
                    F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed")))
