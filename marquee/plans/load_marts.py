"""The star schema of every past load by itself, as a build on that day would have made it.

All loads are built together: the load is part of every key, so there is one
Spark job per mart and not one per mart and load.  Each run writes its rows to
folders of its own and then records which loads it holds.  For every load the
newest record counts, so a range of loads is replaced at once, and a run that
stops before its record changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.tokens import split_tokens
from marquee.operators.cleaning import keep_best
from marquee.operators.keys import number_within
from marquee.plans import marts, star
from marquee.plans.staging import DEDUP_KEYS, normalized, run_timestamp, stg_movies_enriched
from marquee.sources.storage import cut_lineage, new_run_id
from marquee.sources.tables import committed_versions

MARTS = [*star.DIMENSIONS, *star.BRIDGES, *star.FACTS]
LOADS = "_loads"


def loads_between(raw: DataFrame, from_load: datetime | None, to_load: datetime | None) -> DataFrame:
    """Raw rows of the loads stamped from ``from_load`` to ``to_load``, both included."""
    # The text of a time is the same in every time zone.
    for bound, inside in ((from_load, ">="), (to_load, "<=")):
        if bound is not None:
            raw = raw.where(f"loaded_at {inside} timestamp_ntz'{bound.isoformat(sep=' ')}'")
    return raw


def films_by_load(raw: DataFrame, run_ts=None) -> DataFrame:
    """Enriched films with their ``director_raw`` list, deduplicated within each load."""
    best = keep_best(normalized(raw), ["loaded_at", *DEDUP_KEYS], ["movie_id"])
    return stg_movies_enriched(best.withColumn("dbt_updated_at", run_timestamp(run_ts)), keep=["director_raw"])


def _lookup(films: DataFrame, name: str, run_ts) -> DataFrame:
    _, list_col, id_col, name_col = marts.LOOKUP_DIMENSIONS[name]
    column = "director_raw" if name == "dim_directors" else list_col
    names = films.select("loaded_at", F.explode(split_tokens(column)).alias(name_col)).distinct()
    return number_within(names, "loaded_at", name_col, id_col).withColumn("dim_created_at", run_timestamp(run_ts))


def _bridge(films: DataFrame, name: str, dimension: DataFrame, run_ts) -> DataFrame:
    _, list_col, dim_name, fold_case = marts.BRIDGES[name]
    _, _, id_col, name_col = marts.LOOKUP_DIMENSIONS[dim_name]
    match = F.lower(name_col) if fold_case else F.col(name_col)
    tokens = films.select("loaded_at", "movie_id", F.explode(split_tokens(list_col)).alias(name_col))
    members = dimension.select("loaded_at", id_col, match.alias("_match"))
    return tokens.withColumn("_match", match).join(members, ["loaded_at", "_match"]).select(
        "loaded_at", "movie_id", id_col, name_col, run_timestamp(run_ts).alias("bridge_created_at"))


def backfill(spark: SparkSession, raw: DataFrame, root: str, from_load: datetime | None = None,
             to_load: datetime | None = None) -> DataFrame:
    """Build and store the 13 marts of every load in the range; rows per load and mart.

    Every stored mart has the load's ``loaded_at`` beside its own columns.  A
    load without a valid film is recorded too and has no rows.
    """
    run, run_ts = new_run_id(), datetime.now()
    raw = loads_between(raw, from_load, to_load)
    films = cut_lineage(films_by_load(raw, run_ts))

    def store(name: str, mart: DataFrame) -> DataFrame:
        path = f"{root.rstrip('/')}/{name}/{run}"
        mart.sortWithinPartitions("loaded_at").write.parquet(path)  # a filter on the load skips row groups
        return spark.read.parquet(path)

    movies = marts.dim_movies(films, run_ts)
    years = films.select("loaded_at", F.col("release_year").alias("time_id")).distinct()
    stored = {"dim_movies": store("dim_movies", movies),
              "dim_time": store("dim_time", years.join(marts.dim_time(films, run_ts), "time_id"))}
    for name in marts.LOOKUP_DIMENSIONS:
        stored[name] = store(name, _lookup(films, name, run_ts))
    for name, (_, _, dimension, _) in marts.BRIDGES.items():
        stored[name] = store(name, _bridge(films, name, stored[dimension], run_ts))
    facts = marts.fact_columns(movies, run_ts, keep=["loaded_at"])
    stored["fact_movie_performance"] = store("fact_movie_performance", facts)

    loads = raw.select("loaded_at").distinct()
    loads.write.parquet(f"{root.rstrip('/')}/{LOADS}/{run}")
    counts = None
    for name in MARTS:
        part = stored[name].groupBy("loaded_at").agg(F.count("*").alias("n")).withColumn("relation", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    every = spark.read.parquet(f"{root.rstrip('/')}/{LOADS}/{run}").select(
        "loaded_at", F.explode(F.array(*map(F.lit, MARTS))).alias("relation"))
    return every.join(counts, ["loaded_at", "relation"], "left").select(
        "loaded_at", "relation", F.coalesce("n", F.lit(0)).alias("row_count"))


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One mart of all stored loads, each as its newest finished run built it."""
    root = root.rstrip("/")
    runs = committed_versions(spark, f"{root}/{LOADS}")
    if not runs:
        raise FileNotFoundError(f"no load is stored under {root}")

    def all_runs(table: str) -> DataFrame:
        rows = spark.read.parquet(*[f"{root}/{table}/{r}" for r in runs])
        return rows.withColumn("_run", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))
    newest = all_runs(LOADS).groupBy("loaded_at").agg(F.max("_run").alias("_run"))
    return all_runs(name).join(newest, ["loaded_at", "_run"], "left_semi").drop("_run")
