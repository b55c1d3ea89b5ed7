"""Lookup dimensions, many-to-many bridges and per-member rollups.

A lookup dimension holds the distinct tokens of one multi-value field with
dense keys in name order.  A bridge links every token occurrence of a film to
its member.  Both expand lists with ``explode`` on the row that holds them;
the only shuffles are the ``distinct`` (partially aggregated, so a token on a
third of all films costs one row per partition before the exchange) and the
token-to-member equi-join, which adaptive execution turns into a broadcast
when the dimension is small or splits when a token is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.tokens import distinct_tokens, split_tokens
from marquee.operators.keys import assign_dense_keys

# Dimensions up to this many rows are broadcast to the bridge join after a
# bounded size check; larger ones are joined by shuffle.
BROADCAST_MAX_ROWS = 1_000_000


def explode_tokens(df: DataFrame, key: str | Sequence[str], col: str, out: str = "token") -> DataFrame:
    """One row per token occurrence of ``col``; a NULL list gives no rows, repeats are kept."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.select(*keys, F.explode(split_tokens(col)).alias(out))


def explode_distinct_tokens(df: DataFrame, key: str | Sequence[str], col: str,
                            out: str = "token") -> DataFrame:
    """One row per distinct token of each row's list (a film counts once per member)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.select(*keys, F.explode(distinct_tokens(col)).alias(out))


def build_lookup_dimension(df: DataFrame, list_col: str, id_col: str, name_col: str,
                           created_at: Column) -> DataFrame:
    """Distinct tokens of ``list_col`` with dense keys 1..N in binary name order."""
    names = df.select(F.explode(split_tokens(list_col)).alias(name_col)).distinct()
    keyed = assign_dense_keys(names, name_col, id_col)
    return keyed.select(id_col, name_col, created_at.alias("dim_created_at"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def build_bridge(films: DataFrame, key: str, list_col: str, dim: DataFrame, id_col: str,
                 name_col: str, created_at: Column, fold_case: bool = False) -> DataFrame:
    """Links from each token occurrence of ``list_col`` to its dimension member.

    With ``fold_case`` a token links to every member equal to it after both
    are lower-cased, and keeps its own spelling as ``name_col``.
    """
    tokens = explode_tokens(films, key, list_col, "_token")
    members = broadcast_if_small(dim.select(id_col, name_col))
    if fold_case:
        tokens = tokens.withColumn("_fold", F.lower("_token"))
        members = members.withColumn("_fold", F.lower(name_col)).drop(name_col)
        joined = tokens.join(members, on="_fold", how="inner")
    else:
        joined = tokens.join(members, tokens["_token"] == members[name_col], "inner").drop(name_col)
    return joined.select(
        F.col(key).alias("movie_id"),
        F.col(id_col),
        F.col("_token").alias(name_col),
        created_at.alias("bridge_created_at"),
    )


def member_rollup(films: DataFrame, list_col: str, name_col: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Per distinct token: films holding it and their rating, box office and awards.

    ``films`` needs ``imdb_rating``, ``box_office_millions``, ``oscars_won`` and
    ``is_masterpiece``.  A film counts once per member however often the token
    repeats in its list.
    """
    exploded = films.select(
        "imdb_rating", "box_office_millions", "oscars_won", "is_masterpiece", "release_year",
        F.explode(distinct_tokens(list_col)).alias(name_col),
    )
    return exploded.groupBy(name_col).agg(
        F.count("*").alias("films"),
        F.avg("imdb_rating").alias("avg_imdb"),
        F.sum("box_office_millions").alias("total_box_office"),
        F.sum("oscars_won").cast("bigint").alias("total_oscars"),
        F.sum("is_masterpiece").cast("bigint").alias("masterpieces"),
        *extra,
    )
