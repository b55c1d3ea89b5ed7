"""Dense surrogate keys 1..N in name order, without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead the distinct
names are split into ordered ranges at split points sampled once and fixed as
literals, so the range of a name is a pure function of the name and survives
recomputation.  Each range is numbered by its own window task, and the sizes
of the earlier ranges (one small number per range) are added as an offset.
Each range holds about ``rows_per_range`` names, so no task holds more than a
bounded share of the dimension.  The keys do not depend on which split points
were sampled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import cut_lineage

DEFAULT_ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 4096
SAMPLES_PER_RANGE = 40


def range_index(c: Column, points: list[str]) -> Column:
    """Number of split points <= ``c``, as a balanced CASE tree over sorted literals."""
    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(c >= F.lit(points[mid - 1]), node(mid, hi)).otherwise(node(lo, mid - 1))
    return node(0, len(points))


def sample_split_points(names: DataFrame, col: str, n: int, ranges: int, seed: int = 17) -> list[str]:
    """About ``ranges - 1`` sorted split points from a bounded random sample."""
    if ranges <= 1 or n == 0:
        return []
    fraction = min(1.0, SAMPLES_PER_RANGE * ranges / n)
    sample = sorted(r[0] for r in names.sample(False, fraction, seed).select(col).collect())
    if not sample:
        return []
    points = [sample[(len(sample) * i) // ranges] for i in range(1, ranges)]
    return sorted(set(points))


def assign_dense_keys(names: DataFrame, col: str, id_col: str,
                      rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add ``id_col`` numbering the distinct, non-NULL values of ``col`` 1..N in binary order.

    ``names`` must already hold one row per name.  Runs three small actions: a
    count, a bounded sample for split points and the per-range sizes.
    """
    names = cut_lineage(names.select(col))
    n = names.count()
    ranges = max(1, min(MAX_RANGES, math.ceil(n / rows_per_range)))
    points = sample_split_points(names, col, n, ranges)
    bucket = range_index(F.col(col), points) if points else F.lit(0)
    ranged = names.withColumn("_range", bucket)
    sizes = dict(ranged.groupBy("_range").count().collect()) if points else {0: n}
    offsets, running = [], 0
    for i in range(len(points) + 1):
        offsets.append(running)
        running += sizes.get(i, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_range") + 1)
    w = Window.partitionBy("_range").orderBy(F.col(col))
    return (ranged
            .withColumn(id_col, (F.row_number().over(w) + offset).cast("bigint"))
            .select(id_col, col))


def number_within(names: DataFrame, group: str, col: str, id_col: str) -> DataFrame:
    """Add ``id_col`` numbering the values of ``col`` 1..N in binary order within each ``group``.

    ``names`` holds each value once per group.  Values are numbered among those
    that begin with the same two characters, and the numbers of all earlier
    beginnings are added, so no task sorts a whole group.
    """
    headed = names.withColumn("_head", F.substring(col, 1, 2))
    heads = headed.groupBy(group, "_head").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_head").rowsBetween(Window.unboundedPreceding, -1)
    offsets = heads.select(group, "_head", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(group, "_head").orderBy(col))
    return (headed.withColumn("_place", place).join(offsets, [group, "_head"])
            .select(group, (F.col("_place") + F.col("_offset")).alias(id_col), col))
