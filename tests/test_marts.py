"""Dimensions, bridges and the fact against DuckDB statements, plus mart invariants."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from helpers import assert_same_rows, duck, rows_of
from marquee.jobs import star
from marquee.plans import marts, staging
from marquee.plans.staging import STAGING_SQL_CTES
from marquee.sources.feed import RAW_SCHEMA

TOK = "list_filter(list_transform(string_split({c}, '|'), lambda t: trim(t)), lambda t: t <> '')"

LOOKUPS = {
    "dim_genres": ("enriched", "genres_raw", "genre"),
    "dim_actors": ("enriched", "actors_raw", "actor"),
    "dim_directors": ("cleaned", "director_raw", "director"),
    "dim_countries": ("enriched", "country_list", "country"),
    "dim_languages": ("enriched", "language_list", "language"),
}
BRIDGES = {
    "bridge_movie_genre": ("enriched", "genres_raw", "dim_genres", False),
    "bridge_movie_actor": ("enriched", "actors_raw", "dim_actors", False),
    "bridge_movie_director": ("cleaned", "director_raw", "dim_directors", True),
    "bridge_movie_country": ("enriched", "country_list", "dim_countries", False),
    "bridge_movie_language": ("enriched", "language_list", "dim_languages", False),
}


def lookup_sql(name):
    src, col, x = LOOKUPS[name]
    return (f"WITH {STAGING_SQL_CTES}, n AS (SELECT DISTINCT unnest({TOK.format(c=col)}) AS {x}_name FROM {src}) "
            f"SELECT CAST(row_number() OVER (ORDER BY {x}_name) AS BIGINT) AS {x}_id, {x}_name FROM n")


def bridge_sql(name):
    src, col, dim, fold = BRIDGES[name]
    x = LOOKUPS[dim][2]
    on = f"lower(d.{x}_name) = lower(t.tok)" if fold else f"d.{x}_name = t.tok"
    return (f"WITH {STAGING_SQL_CTES}, n AS (SELECT DISTINCT unnest({TOK.format(c=LOOKUPS[dim][1])}) AS {x}_name "
            f"FROM {LOOKUPS[dim][0]}), d AS (SELECT row_number() OVER (ORDER BY {x}_name) AS {x}_id, {x}_name FROM n), "
            f"t AS (SELECT movie_id, unnest({TOK.format(c=col)}) AS tok FROM {src}) "
            f"SELECT t.movie_id, CAST(d.{x}_id AS BIGINT) AS {x}_id, t.tok AS {x}_name FROM t JOIN d ON {on}")


AUDIT = {"dbt_updated_at", "dim_created_at", "bridge_created_at", "fact_created_at"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(LOOKUPS) + list(BRIDGES))
def test_lookup_and_bridge(spark, folder, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = lookup_sql(name) if name in LOOKUPS else bridge_sql(name)
    assert_same_rows(rows_of(getattr(star, name)(spark, tables), drop=AUDIT), duck(tables, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dim_movies_time_and_fact(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    movies_sql = (f"WITH {STAGING_SQL_CTES} SELECT movie_id, movie_title, release_year, decade, era, imdb_rating, "
                  "rating_category, rotten_tomatoes_pct, metacritic_score, runtime_mins, runtime_category, oscars_won, "
                  "oscar_category, box_office_millions, box_office_category, director AS primary_director, "
                  "country AS primary_country, language AS primary_language, genres_raw, actors_raw, country_list, "
                  "language_list, loaded_at FROM enriched")
    assert_same_rows(rows_of(star.dim_movies(spark, tables), drop=AUDIT), duck(tables, movies_sql))
    time_sql = (f"WITH {STAGING_SQL_CTES} SELECT DISTINCT release_year AS time_id, release_year AS year, decade, "
                "CASE WHEN release_year < 1960 THEN 'Classic Era' WHEN release_year < 1980 THEN 'New Hollywood Era' "
                "WHEN release_year < 2000 THEN 'Blockbuster Era' ELSE 'Modern Era' END AS era, "
                "CASE WHEN release_year < 2000 THEN '20th Century' ELSE '21st Century' END AS century, "
                "CASE WHEN release_year < 1950 THEN 'Pre-1950s' WHEN release_year >= 2010 THEN '2010s+' "
                "ELSE CAST(decade AS VARCHAR) || 's' END AS decade_label FROM enriched")
    assert_same_rows(rows_of(star.dim_time(spark, tables), drop=AUDIT), duck(tables, time_sql))
    fact_sql = (f"WITH {STAGING_SQL_CTES} SELECT movie_id, time_id, movie_title, imdb_rating, rotten_tomatoes_pct, "
                "metacritic_score, avg_rating_normalized, box_office_millions, oscars_won, runtime_mins, "
                "revenue_per_minute, box_office_per_oscar, rating_sources_count, is_masterpiece, is_blockbuster, "
                "has_oscars, data_quality_score FROM fact")
    assert_same_rows(rows_of(star.fact_movie_performance(spark, tables), drop=AUDIT), duck(tables, fact_sql))


def test_case_variants_give_two_members_and_four_links(spark):
    ts = datetime(2024, 1, 1)
    rows = [(1, "One", 2000, "Drama", "Ann Lee", "A", "US", 8.0, 90, 100, "English", 1, 5.0, 70, ts),
            (2, "Two", 2001, "Drama|Drama", "ann lee", "B", "US", 8.0, 90, 100, "English", 1, 5.0, 70, ts)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    cleaned = staging.stg_movies_cleaned(raw)
    enriched = staging.stg_movies_enriched(cleaned)
    dims = {n: marts.lookup_dimension(n, cleaned, enriched) for n in marts.LOOKUP_DIMENSIONS}
    assert dims["dim_directors"].count() == 2
    films = {"dim_movies": marts.dim_movies(enriched), "cleaned": cleaned}
    links = marts.bridge("bridge_movie_director", films, dims).collect()
    assert len(links) == 4
    assert sorted((r.movie_id, r.director_name) for r in links) == [
        (1, "Ann Lee"), (1, "Ann Lee"), (2, "ann lee"), (2, "ann lee")]
    genre_links = marts.bridge("bridge_movie_genre", films, dims).collect()
    assert len(genre_links) == 3


def test_keys_do_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "film_feed.parquet"))
    a = marts.lookup_dimension("dim_actors", staging.stg_movies_cleaned(raw),
                               staging.stg_movies_enriched(staging.stg_movies_cleaned(raw)))
    raw2 = raw.repartition(13)
    c2 = staging.stg_movies_cleaned(raw2)
    b = marts.lookup_dimension("dim_actors", c2, staging.stg_movies_enriched(c2))
    assert a.drop("dim_created_at").exceptAll(b.drop("dim_created_at")).count() == 0
