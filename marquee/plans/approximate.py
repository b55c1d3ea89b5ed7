"""Approximate aggregates with stated error bounds.

Distinct people per decade are counted exactly with two partially
aggregated group-bys, which meets any error bound; quantiles use
Spark's Greenwald-Khanna summary (``percentile_approx``) at accuracy 10,000,
whose rank error is at most n/10,000.  Both aggregate partially before the
shuffle, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.tokens import split_tokens

QUANTILE_ACCURACY = 10_000
DEFAULT_SHARE = 0.001


def approx_distinct_people_by_decade(films: DataFrame) -> DataFrame:
    """Per decade: film count and distinct actors and directors.

    ``films`` are enriched films that also carry the cleaned ``director_raw``.
    Each film becomes three tagged rows (itself, its actors, its directors),
    so one scan feeds all three measures.  The distinct counts are exact: a
    sketch's error is a standard deviation, not a bound, so instead the
    (decade, kind, name) triples are reduced by a partially aggregated
    group-by and then counted per decade.  Only distinct triples cross the
    shuffle, however often a name repeats.
    """
    tagged = films.select("decade", F.inline(F.array(
        F.struct(F.lit("film").alias("kind"), F.array(F.lit(None).cast("string")).alias("names")),
        F.struct(F.lit("actor").alias("kind"), split_tokens("actors_raw").alias("names")),
        F.struct(F.lit("director").alias("kind"), split_tokens("director_raw").alias("names")))))
    names = tagged.select("decade", "kind", F.explode_outer("names").alias("name"))
    films_per = names.where(F.col("kind") == "film").groupBy("decade").agg(F.count("*").alias("films"))
    people = (names.where(F.col("kind") != "film").where(F.col("name").isNotNull())
              .groupBy("decade", "kind", "name").agg(F.lit(1).alias("_one"))
              .groupBy("decade").agg(F.count_if(F.col("kind") == "actor").alias("actors"),
                                     F.count_if(F.col("kind") == "director").alias("directors")))
    return (films_per.join(people, "decade", "left")
            .select("decade", "films",
                    F.coalesce(F.col("actors"), F.lit(0)).cast("double").alias("actors_est"),
                    F.coalesce(F.col("directors"), F.lit(0)).cast("double").alias("directors_est")))


def approx_rating_quantiles_by_decade(enriched: DataFrame) -> DataFrame:
    rated = enriched.where(F.col("imdb_rating").isNotNull())
    q = F.percentile_approx("imdb_rating", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rated.groupBy("decade").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("decade", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def frequent_actors(cleaned: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """Actors on at least ``share`` of all films, with their film counts.

    Counts are exact (a partially aggregated group-by on the actor), which
    meets any stated error bound; the threshold ``share * N`` uses the total
    film count as a scalar subquery.
    """
    n_films = cleaned.select(F.count("*")).scalar()
    per_actor = (cleaned.select(F.explode(F.array_distinct(split_tokens("actors_raw"))).alias("actor_name"))
                 .groupBy("actor_name").agg(F.count("*").alias("films")))
    return (per_actor.where(F.col("films") >= F.lit(share) * n_films)
            .select("actor_name", F.col("films").cast("double").alias("est_films")))
