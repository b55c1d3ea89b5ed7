"""Declarative data tests and their evaluation as Spark aggregates.

A test is a small description (relation, column, kind, argument).  All
row-level tests of one relation (not-null and accepted-values) are evaluated
in a single aggregate over that relation; all unique tests of a relation share
one partially aggregated group-by on (test, value); all relationship tests
that point at one parent key share one group-by on the keys of parent and
children.  Results are one row per test:
``relation, column_name, test, failures, status``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DataTest:
    relation: str
    column: str | None
    kind: str  # not_null | unique | accepted_values | relationships | assertion
    values: tuple | None = None  # accepted values
    parent: tuple[str, str] | None = None  # (relation, column) for relationships


def status_of(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def relationship_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with how many child rows hold each.

    Child keys are aggregated before the anti-join, so a key repeated on many
    child rows crosses the shuffle once per partition.
    """
    keys = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k")).agg(F.count("*").alias("n"))
    parents = parent.select(F.col(pk).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return keys.join(parents, on="_k", how="left_anti")


def _result_rows(totals: DataFrame, tests: list[DataTest], seqs: list[int]) -> DataFrame:
    """Turn a one-row frame of failure counts ``f0..fn`` into one result row per test.

    The row is exchanged once more: Spark would else compute all such frames of
    a union in a single task, which needs the memory of all of them together.
    """
    rows = F.array(*[
        F.struct(F.lit(t.relation).alias("relation"), F.lit(t.column).cast("string").alias("column_name"),
                 F.lit(t.kind).alias("test"), F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias("failures"),
                 F.lit(seq).alias("seq"))
        for i, (t, seq) in enumerate(zip(tests, seqs))])
    return totals.repartition(1).select(F.inline(rows))


def _row_level_results(df: DataFrame, tests: list[DataTest], seqs: list[int]) -> DataFrame:
    """All not-null and accepted-values tests of one relation in one aggregate pass."""
    aggs = []
    for i, t in enumerate(tests):
        c = F.col(t.column)
        cond = c.isNull() if t.kind == "not_null" else c.isNotNull() & ~c.isin(list(t.values))
        aggs.append(F.count_if(cond).alias(f"f{i}"))
    return _result_rows(df.agg(*aggs), tests, seqs)


def _unique_results(df: DataFrame, tests: list[DataTest], seqs: list[int]) -> DataFrame:
    """All unique tests of one relation with one shuffle: (test, value) pairs counted together."""
    tagged = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("t"), F.col(t.column).cast("string").alias("v")) for i, t in enumerate(tests)])))
    repeated = (tagged.where(F.col("v").isNotNull()).groupBy("t", "v").agg(F.count("*").alias("n"))
                .where(F.col("n") > 1))
    totals = repeated.agg(*[F.count_if(F.col("t") == i).alias(f"f{i}") for i in range(len(tests))])
    return _result_rows(totals, tests, seqs)


def _relationship_results(tables, parent: tuple[str, str], tests: list[DataTest], seqs: list[int]) -> DataFrame:
    """All relationship tests sharing one parent key, in a single aggregate over child and parent keys.

    Counting per key starts before the shuffle, and a task holds one row per
    key for all tests together.
    """
    prel, pcol = parent
    key_type = tables[prel].schema[pcol].dataType
    keys = tables[prel].where(F.col(pcol).isNotNull()).select(F.col(pcol).alias("_k"), F.lit(-1).alias("t"))
    for i, t in enumerate(tests):
        keys = keys.unionByName(tables[t.relation].where(F.col(t.column).isNotNull())
                                .select(F.col(t.column).cast(key_type).alias("_k"), F.lit(i).alias("t")))
    counts = [F.count_if(F.col("t") == i).alias(f"n{i}") for i in range(len(tests))]
    orphans = keys.groupBy("_k").agg(F.min("t").alias("least"), *counts).where("least >= 0")
    return _result_rows(orphans.agg(*[F.sum(f"n{i}").alias(f"f{i}") for i in range(len(tests))]), tests, seqs)


def evaluate(tests: Sequence[DataTest], tables, assertions: dict[str, DataFrame] | None = None) -> DataFrame:
    """Evaluate ``tests`` against ``tables`` and return one result row per test, in order.

    Tests are grouped so that each relation is scanned once for its row-level
    tests and once for its unique tests, and each parent key is joined once for
    all the relationship tests that point at it.
    """
    groups: dict[tuple, list[tuple[DataTest, int]]] = {}
    for seq, t in enumerate(tests):
        if t.kind in ("not_null", "accepted_values"):
            key = ("row", t.relation)
        elif t.kind == "unique":
            key = ("unique", t.relation)
        elif t.kind == "relationships":
            key = ("relationships", t.parent)
        else:
            key = ("assertion", t.relation)
        groups.setdefault(key, []).append((t, seq))
    parts: list[DataFrame] = []
    for (kind, target), members in groups.items():
        ts, seqs = [m[0] for m in members], [m[1] for m in members]
        if kind == "row":
            parts.append(_row_level_results(tables[target], ts, seqs))
        elif kind == "unique":
            parts.append(_unique_results(tables[target], ts, seqs))
        elif kind == "relationships":
            parts.append(_relationship_results(tables, target, ts, seqs))
        else:
            totals = (assertions or {})[target].agg(F.count("*").alias("f0"))
            parts.append(_result_rows(totals, ts, seqs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("seq").select("relation", "column_name", "test", "failures",
                                     status_of(F.col("failures")).alias("status"))
