"""People networks: collaboration components and degrees of separation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.tokens import split_tokens
from marquee.operators.graph import breadth_first_hops, component_sizes, connected_components
from marquee.sources.storage import cut_lineage


def _film_key() -> F.Column:
    return F.struct("movie_title", "release_year")


def actor_collaboration_components(cleaned: DataFrame) -> DataFrame:
    members = cleaned.select(F.explode(split_tokens("actors_raw")).alias("node"), _film_key().alias("group"))
    labels = connected_components(members)
    return component_sizes(labels).select(F.col("node").alias("actor_name"), "component", "component_size")


def busiest_director(cleaned: DataFrame) -> str | None:
    """The director token held by the most films; ties go to the smallest name."""
    counts = (cleaned.select(F.explode(F.array_distinct(split_tokens("director_raw"))).alias("d"))
              .groupBy("d").agg(F.count("*").alias("films")))
    top = counts.orderBy(F.desc("films"), F.asc("d")).limit(1).collect()
    return top[0]["d"] if top else None


def person_separation(cleaned: DataFrame) -> DataFrame:
    # Films are read several times, and a number is all that is needed to tell them apart.
    films = cut_lineage(cleaned.select("director_raw", "actors_raw").withColumn("film", F.monotonically_increasing_id()))
    source = busiest_director(films)
    if source is None:
        return cleaned.sparkSession.createDataFrame([], "person_name string, hops int")
    people = F.concat(*[F.coalesce(split_tokens(c), F.array().cast("array<string>")) for c in ["director_raw", "actors_raw"]])
    members = films.select(F.explode(F.array_distinct(people)).alias("node"), F.col("film").alias("group"))
    return breadth_first_hops(members, source).select(F.col("node").alias("person_name"), "hops")
