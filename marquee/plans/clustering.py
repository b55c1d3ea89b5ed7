"""Film facts stored so that filters on release year and on audience rating both skip most files.

The facts are dealt into tiles: first into slabs of neighbouring years with
about equal numbers of films, then each slab into ranges of ratings, again of
about equal numbers.  A filter on a year meets the tiles of one slab, a filter
on a rating one or two tiles of each slab.  Films without a rating get a tile of
their own in every slab, so that no filter on ratings has to read them.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Accuracy of the percentiles at which tiles are cut: one part in so many.
ACCURACY = 10_000


def _cuts(value: Column, ranges: int) -> Column:
    """Values that cut the rows of a group into ``ranges`` of about equal size; NULL without values."""
    return F.percentile_approx(value, [i / ranges for i in range(1, ranges)], ACCURACY)


def _place(value: Column, cuts: Column) -> Column:
    """Number of cuts below ``value``: equal values always share a place."""
    return F.size(F.filter(F.coalesce(cuts, F.array().cast("array<double>")), lambda c: c < value))


def with_tiles(facts: DataFrame, parts: int = 64) -> DataFrame:
    """Add ``part_id``, below ``parts``, which numbers the tile of each fact row."""
    if parts < 1:
        raise ValueError("parts must be at least 1")
    slabs = isqrt(parts)
    tiles = parts // slabs
    year = F.col("time_id").cast("double")
    rating = F.when(~F.isnan("imdb_rating"), F.col("imdb_rating"))
    rated = max(tiles - 1, 1)
    slabbed = facts
    if slabs > 1:
        years = facts.agg(_cuts(year, slabs).alias("_years"))  # one row
        slabbed = facts.join(F.broadcast(years)).withColumn("_slab", _place(year, F.col("_years"))).drop("_years")
    else:
        slabbed = facts.withColumn("_slab", F.lit(0))
    if rated == 1:
        place = F.lit(0)
    else:
        ratings = slabbed.groupBy("_slab").agg(_cuts(rating, rated).alias("_ratings"))  # one row per slab
        slabbed = slabbed.join(F.broadcast(ratings), "_slab")
        place = _place(rating, F.col("_ratings"))
    tile = F.when(rating.isNull(), F.lit(tiles - 1)).otherwise(place)
    return slabbed.withColumn("part_id", (F.col("_slab") * tiles + tile).cast("long")).select(*facts.columns, "part_id")


def write_tiles(facts: DataFrame, path: str, parts: int = 64) -> None:
    """Store the facts in one folder per tile; a large tile is written by several tasks, as several files."""
    with_tiles(facts, parts).hint("rebalance", "part_id").write.partitionBy("part_id").parquet(path)


def tile_ranges(stored: DataFrame) -> DataFrame:
    """Per stored part its number of rows and the years and ratings that it really holds."""
    rating = F.when(~F.isnan("imdb_rating"), F.col("imdb_rating"))
    return stored.groupBy(F.col("part_id").cast("long").alias("part_id")).agg(
        F.count("*").alias("rows"), F.min("time_id").alias("min_year"), F.max("time_id").alias("max_year"),
        F.min(rating).alias("min_rating"), F.max(rating).alias("max_rating"))
