"""Keys of genres, people, countries and languages that survive later loads.

The lookup dimensions number their members anew on every run.  Here a name
keeps the key that it once got, and new names are numbered on from there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.tokens import distinct_tokens
from marquee.operators.cleaning import require
from marquee.operators.keys import DEFAULT_ROWS_PER_RANGE, range_index, sample_split_points
from marquee.plans.staging import REQUIRED
from marquee.sources.storage import cut_lineage

DIMENSIONS = {"genre": "genres", "actor": "main_actors", "director": "director", "country": "country",
              "language": "language"}


def _members(dimension: str, column: str) -> Column:
    return F.transform(distinct_tokens(column), lambda name: F.struct(
        F.lit(dimension).alias("dimension"), name.alias("member_name")))


def stable_member_keys(raw: DataFrame, known_keys: DataFrame | None = None,
                       rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """``member_id`` per dimension and name, 1..N by first load and then by name.

    ``known_keys``, an earlier result, is returned unchanged, and names that it
    lacks are numbered on from the greatest id of their dimension.  Each load's
    new names are numbered in ranges of the alphabet, one task per range, and
    the sizes of the ranges before are added.
    """
    names = (require(raw, REQUIRED)
             .select("loaded_at", F.inline(F.concat(*[_members(d, c) for d, c in DIMENSIONS.items()])))
             .groupBy("dimension", "member_name").agg(F.min("loaded_at").alias("first_loaded_at")))
    if known_keys is not None:
        names = names.join(known_keys, ["dimension", "member_name"], "left_anti")
    names = cut_lineage(names)
    n = names.count()
    points = sample_split_points(names, "member_name", n, math.ceil(n / rows_per_range))
    ranged = names.withColumn("range", range_index(F.col("member_name"), points))
    group = ["dimension", "first_loaded_at", "range"]
    earlier = Window.partitionBy("dimension").orderBy("first_loaded_at", "range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*group).count().select(
        *group, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    if known_keys is not None:
        last = known_keys.groupBy("dimension").agg(F.max("member_id").alias("last"))
        offsets = offsets.join(last, "dimension", "left").withColumn("offset", F.col("offset") + F.coalesce("last", F.lit(0)))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("member_name"))
    numbered = ranged.withColumn("place", place).join(offsets, group).select(
        "dimension", "member_name", (F.col("place") + F.col("offset")).cast("long").alias("member_id"), "first_loaded_at")
    return numbered if known_keys is None else known_keys.select(numbered.columns).unionByName(numbered)


#: DuckDB statement of the keys without earlier ones.
STABLE_MEMBER_KEYS_SQL = "WITH names AS (" + " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, loaded_at, unnest(list_transform(string_split({c}, '|'), lambda x: trim(x))) AS member_name "
    f"FROM film_feed WHERE rank IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL" for d, c in DIMENSIONS.items()) + """),
firsts AS (SELECT dimension, member_name, min(loaded_at) AS first_loaded_at FROM names WHERE member_name <> '' GROUP BY ALL)
SELECT dimension, member_name, first_loaded_at,
       row_number() OVER (PARTITION BY dimension ORDER BY first_loaded_at, member_name) AS member_id
FROM firsts"""
