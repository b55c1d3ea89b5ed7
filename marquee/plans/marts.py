"""Star schema marts: dimensions, bridges and the performance fact.

``time_id`` is the release year, and every year of a film is a member of the
year dimension by construction, so the fact takes ``time_id`` straight from
the film row instead of joining a dimension it would read nothing from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import buckets as B
from marquee.functions.measures import completeness, flag, present_count, safe_ratio, scaled_mean
from marquee.operators.dimensional import build_bridge, build_lookup_dimension
from marquee.plans.staging import run_timestamp

DIM_MOVIES_COLUMNS = [
    "movie_id", "movie_title", "release_year", "decade", "era", "imdb_rating", "rating_category",
    "rotten_tomatoes_pct", "metacritic_score", "runtime_mins", "runtime_category", "oscars_won",
    "oscar_category", "box_office_millions", "box_office_category", "primary_director",
    "primary_country", "primary_language", "genres_raw", "actors_raw", "country_list",
    "language_list", "loaded_at", "dbt_updated_at", "dim_created_at",
]

FACT_COLUMNS = [
    "movie_id", "time_id", "movie_title", "imdb_rating", "rotten_tomatoes_pct", "metacritic_score",
    "avg_rating_normalized", "box_office_millions", "oscars_won", "runtime_mins",
    "revenue_per_minute", "box_office_per_oscar", "rating_sources_count", "is_masterpiece",
    "is_blockbuster", "has_oscars", "data_quality_score", "fact_created_at",
]

RATINGS = ["imdb_rating", "rotten_tomatoes_pct", "metacritic_score"]

# (dimension, source relation, list column, id column, name column)
LOOKUP_DIMENSIONS = {
    "dim_genres": ("enriched", "genres_raw", "genre_id", "genre_name"),
    "dim_actors": ("enriched", "actors_raw", "actor_id", "actor_name"),
    "dim_directors": ("cleaned", "director_raw", "director_id", "director_name"),
    "dim_countries": ("enriched", "country_list", "country_id", "country_name"),
    "dim_languages": ("enriched", "language_list", "language_id", "language_name"),
}

# (bridge, film relation, list column, dimension, fold case)
BRIDGES = {
    "bridge_movie_genre": ("dim_movies", "genres_raw", "dim_genres", False),
    "bridge_movie_actor": ("dim_movies", "actors_raw", "dim_actors", False),
    "bridge_movie_director": ("cleaned", "director_raw", "dim_directors", True),
    "bridge_movie_country": ("dim_movies", "country_list", "dim_countries", False),
    "bridge_movie_language": ("dim_movies", "language_list", "dim_languages", False),
}


def dim_movies(enriched: DataFrame, run_ts=None, keep: list[str] | None = None) -> DataFrame:
    """One row per enriched film; the default-filled lists become ``primary_*``."""
    return enriched.select(
        "movie_id", "movie_title", "release_year", "decade", "era", "imdb_rating",
        "rating_category", "rotten_tomatoes_pct", "metacritic_score", "runtime_mins",
        "runtime_category", "oscars_won", "oscar_category", "box_office_millions",
        "box_office_category",
        F.col("director").alias("primary_director"),
        F.col("country").alias("primary_country"),
        F.col("language").alias("primary_language"),
        "genres_raw", "actors_raw", "country_list", "language_list", "loaded_at",
        "dbt_updated_at",
        run_timestamp(run_ts).alias("dim_created_at"),
        *(keep or []),
    )


def dim_time(enriched: DataFrame, run_ts=None) -> DataFrame:
    """One row per release year that occurs, with decade, era, century and label."""
    years = enriched.where(F.col("release_year").isNotNull()).select(
        F.col("release_year").cast("bigint").alias("year")).distinct()
    return years.select(
        F.col("year").alias("time_id"),
        "year",
        B.floor_bucket("year", 10).alias("decade"),
        B.time_era("year").alias("era"),
        B.century("year").alias("century"),
        B.decade_label("year").alias("decade_label"),
        run_timestamp(run_ts).alias("dim_created_at"),
    )


def lookup_dimension(name: str, cleaned: DataFrame, enriched: DataFrame, run_ts=None) -> DataFrame:
    """Build one of the five lookup dimensions by name."""
    source, list_col, id_col, name_col = LOOKUP_DIMENSIONS[name]
    films = cleaned if source == "cleaned" else enriched
    return build_lookup_dimension(films, list_col, id_col, name_col, run_timestamp(run_ts))


def bridge(name: str, films: dict[str, DataFrame], dims: dict[str, DataFrame], run_ts=None) -> DataFrame:
    """Build one of the five bridges by name from its film relation and dimension."""
    source, list_col, dim_name, fold = BRIDGES[name]
    _, _, id_col, name_col = LOOKUP_DIMENSIONS[dim_name]
    key = "movie_id"
    return build_bridge(films[source], key, list_col, dims[dim_name], id_col, name_col,
                        run_timestamp(run_ts), fold_case=fold)


def fact_columns(movies: DataFrame, run_ts=None, keep: list[str] | None = None) -> DataFrame:
    """Fact measures for each ``dim_movies`` row; ``keep`` carries extra film columns."""
    box = F.col("box_office_millions")
    runtime = F.col("runtime_mins")
    oscars = F.col("oscars_won")
    imdb = F.col("imdb_rating")
    return movies.select(
        "movie_id",
        F.col("release_year").alias("time_id"),
        "movie_title", "imdb_rating", "rotten_tomatoes_pct", "metacritic_score",
        scaled_mean(RATINGS, [10, 1, 1]).alias("avg_rating_normalized"),
        "box_office_millions", "oscars_won", "runtime_mins",
        safe_ratio(box, runtime).alias("revenue_per_minute"),
        safe_ratio(box, oscars).alias("box_office_per_oscar"),
        present_count(RATINGS).alias("rating_sources_count"),
        flag((imdb >= 9.0) & ~F.isnan(imdb)).alias("is_masterpiece"),
        flag((box >= 1000) & ~F.isnan(box)).alias("is_blockbuster"),
        flag(oscars > 0).alias("has_oscars"),
        completeness(RATINGS + ["box_office_millions", "runtime_mins"], [20] * 5).alias("data_quality_score"),
        run_timestamp(run_ts).alias("fact_created_at"),
        *(keep or []),
    )


def fact_movie_performance(movies: DataFrame, run_ts=None) -> DataFrame:
    """One fact row of measures, ratios, flags and completeness per film."""
    return fact_columns(movies, run_ts).select(*FACT_COLUMNS)


def films_with_measures(movies: DataFrame, extra: list[str]) -> DataFrame:
    """Fact rows together with their film's ``dim_movies`` columns in ``extra``.

    The fact is a projection of ``dim_movies``, so pairing them needs no join.
    """
    keep = [F.col(c) for c in extra if c not in FACT_COLUMNS]
    return fact_columns(movies, keep=keep)
