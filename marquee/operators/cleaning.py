"""Row filters and keep-best deduplication.

Deduplication is written as a grouped ``min`` over a struct whose first field
is the ordering key.  Unlike ``row_number`` over a window, this aggregates
partially before the shuffle, so a key that holds a large share of all rows is
reduced to one row per input partition before it is exchanged, and no task
ever sorts a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import cut_lineage


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column in ``cols`` is non-NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def missing_fields(cols: Sequence[str]) -> Column:
    """Names of the NULL columns among ``cols``, in order, joined by ','."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


def reject_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``, plus a ``missing`` column naming them."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond).withColumn("missing", missing_fields(cols))


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per ``keys``: the smallest by ``order``, then by every other column.

    Values of the losing rows are not merged.  Ties on ``order`` are broken by
    the remaining columns, so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_best")
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def dropped_by_keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         row_id: str = "_row_id") -> DataFrame:
    """Every row that ``keep_best`` does not keep, with the kept row's ``order`` values.

    Rows are told apart by ``row_id`` (a column the caller adds, unique per row
    and stable under recomputation, such as ``monotonically_increasing_id``
    taken right after a file scan), so an exact copy of the kept row is also
    reported.  The kept rows are stored before the equi-join on ``keys``, so
    that adaptive execution can split a skewed key across tasks.
    """
    rest = [c for c in df.columns if c not in keys and c not in order and c != row_id]
    fields = list(order) + rest + [row_id]
    best = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    kept = cut_lineage(best.select(*keys, *[F.col(f"_best.{c}").alias(f"_kept_{c}") for c in list(order) + [row_id]]))
    joined = df.join(kept, on=list(keys), how="inner")
    return joined.where(F.col(row_id) != F.col(f"_kept_{row_id}"))
