"""Staging models: cleaned films and enriched films.

``stg_movies_cleaned`` drops rows without rank, title or year, strips
duplicate markers from titles, trims the list fields and keeps the
lowest-ranked row per (title, year).  ``stg_movies_enriched`` fills defaults
and adds the six derived categories.  Both are single-pass projections around
one partially aggregated group-by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import buckets as B
from marquee.functions.text import blank_to_null, strip_marker
from marquee.operators.cleaning import dropped_by_keep_best, keep_best, reject_missing, require

REQUIRED = ["rank", "title", "year"]
DEDUP_KEYS = ["movie_title", "release_year"]

# Of rows tied on the rank, deduplication keeps the smallest by these in order.  The measures that most
# queries total come first: they then read no more columns to keep the same row as all others.
TOTALS = ["imdb_rating", "oscars_won", "box_office_millions"]
MEASURES = [*TOTALS, "rotten_tomatoes_pct", "metacritic_score", "runtime_mins"]

CLEANED_COLUMNS = [
    "movie_id", "movie_title", "release_year", "imdb_rating", "rotten_tomatoes_pct",
    "metacritic_score", "runtime_mins", "oscars_won", "box_office_millions", "genres_raw",
    "director_raw", "actors_raw", "country_raw", "language_raw", "loaded_at", "dbt_updated_at",
]

ENRICHED_COLUMNS = [
    "movie_id", "movie_title", "release_year", "director", "country", "language", "genres_raw",
    "actors_raw", "country_list", "language_list", "runtime_mins", "oscars_won", "imdb_rating",
    "rotten_tomatoes_pct", "metacritic_score", "box_office_millions", "rating_category",
    "box_office_category", "oscar_category", "decade", "era", "runtime_category", "loaded_at",
    "dbt_updated_at",
]

UNKNOWN = "Unknown"


def run_timestamp(run_ts=None) -> Column:
    """Audit time: an injected literal for a whole build, else the query's start time."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def normalized(raw: DataFrame) -> DataFrame:
    """Required-field filter plus the cleaned projection, before deduplication."""
    kept = require(raw, REQUIRED)
    return kept.select(
        F.col("rank").alias("movie_id"),
        strip_marker("title").alias("movie_title"),
        F.col("year").alias("release_year"),
        *MEASURES,
        blank_to_null("genres").alias("genres_raw"),
        blank_to_null("director").alias("director_raw"),
        blank_to_null("main_actors").alias("actors_raw"),
        blank_to_null("country").alias("country_raw"),
        blank_to_null("language").alias("language_raw"),
        "loaded_at",
    )


def stg_movies_cleaned(raw: DataFrame, run_ts=None, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (movie_title, release_year): the lowest-ranked row, whole.

    Spark cannot prune the rows that deduplication compares.  A query that
    needs few columns names them in ``columns``: besides the film's keys only
    these are read, compared and exchanged.  All columns stay in the schema, and
    a query that uses one that it did not name fails.
    """
    rows = normalized(raw)
    unread = [] if columns is None else [f for f in rows.schema if f.name not in ["movie_id", *DEDUP_KEYS, *columns]]
    best = keep_best(rows.drop(*[f.name for f in unread]), DEDUP_KEYS, ["movie_id"])
    refused = {f.name: F.raise_error(F.lit(f"{f.name} is not among the columns asked for")).cast(f.dataType) for f in unread}
    return best.withColumns({**refused, "dbt_updated_at": run_timestamp(run_ts)}).select(*CLEANED_COLUMNS)


def film_keys(raw: DataFrame) -> DataFrame:
    """The cleaned films' ``movie_id``, ``movie_title`` and ``release_year`` only.

    The kept row's rank is the lowest rank of its (title, year) whichever
    tied row is kept, so these columns need no whole-row comparison: the scan
    reads three columns and a hash aggregate keeps one minimum per key.
    """
    rows = require(raw, REQUIRED).select(
        F.col("rank").alias("movie_id"), strip_marker("title").alias("movie_title"),
        F.col("year").alias("release_year"))
    return rows.groupBy(*DEDUP_KEYS).agg(F.min("movie_id").alias("movie_id")).select(
        "movie_id", "movie_title", "release_year")


def required_field_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows lacking rank, title or year, unchanged, with the missing fields named."""
    return reject_missing(raw, REQUIRED)


def dedup_dropped_rows(raw: DataFrame) -> DataFrame:
    """Raw rows removed by keep-best deduplication, with the rank that was kept.

    ``raw`` should come straight from a file scan so that the row ids added
    here are stable if a task is retried.
    """
    with_id = raw.withColumn("_row_id", F.monotonically_increasing_id())
    kept = require(with_id, REQUIRED)
    cleaned = kept.select(
        F.col("rank").alias("movie_id"),
        strip_marker("title").alias("movie_title"),
        F.col("year").alias("release_year"),
        *MEASURES,
        blank_to_null("genres").alias("genres_raw"),
        blank_to_null("director").alias("director_raw"),
        blank_to_null("main_actors").alias("actors_raw"),
        blank_to_null("country").alias("country_raw"),
        blank_to_null("language").alias("language_raw"),
        "loaded_at", "_row_id",
        F.col("title").alias("_title"),
    )
    # The original title comes last, after every cleaned column, so the kept
    # row is chosen exactly as keep_best chooses it.
    dropped = dropped_by_keep_best(cleaned, DEDUP_KEYS, ["movie_id"], row_id="_row_id")
    return dropped.select(
        F.col("movie_title"),
        F.col("release_year"),
        F.col("movie_id").alias("rank"),
        F.col("_title").alias("title"),
        F.col("_kept_movie_id").alias("kept_rank"),
        F.col("loaded_at"),
    )


def stg_movies_enriched(cleaned: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Defaults for missing names and measures plus the derived categories.

    ``keep`` carries further cleaned columns along, for queries that need a
    cleaned value next to the enriched one without joining the two back.
    """
    runtime = F.coalesce(F.col("runtime_mins"), F.lit(0)).cast("bigint")
    oscars = F.coalesce(F.col("oscars_won"), F.lit(0)).cast("bigint")
    box = F.coalesce(F.col("box_office_millions"), F.lit(0.0)).cast("double")
    return cleaned.select(
        "movie_id", "movie_title", "release_year",
        F.coalesce(F.col("director_raw"), F.lit(UNKNOWN)).alias("director"),
        F.coalesce(F.col("country_raw"), F.lit(UNKNOWN)).alias("country"),
        F.coalesce(F.col("language_raw"), F.lit(UNKNOWN)).alias("language"),
        "genres_raw", "actors_raw",
        F.col("country_raw").alias("country_list"),
        F.col("language_raw").alias("language_list"),
        runtime.alias("runtime_mins"),
        oscars.alias("oscars_won"),
        "imdb_rating", "rotten_tomatoes_pct", "metacritic_score",
        box.alias("box_office_millions"),
        B.rating_category("imdb_rating").alias("rating_category"),
        B.box_office_category(box).alias("box_office_category"),
        B.oscar_category(oscars).alias("oscar_category"),
        B.floor_bucket("release_year", 10).alias("decade"),
        B.film_era("release_year").alias("era"),
        B.runtime_category(runtime).alias("runtime_category"),
        "loaded_at", "dbt_updated_at",
        *(keep or []),
    )


# DuckDB statement of the staging models, as common table expressions over a
# ``film_feed`` view.  Tests use it as an independent oracle for the Spark
# plans; audit timestamps are left out because they differ per run.
STAGING_SQL_CTES = r"""
kept AS (
  SELECT rank AS movie_id,
         trim(regexp_replace(title, ' \(dup[0-9]*\)', '', 'g')) AS movie_title,
         year AS release_year,
         imdb_rating, rotten_tomatoes_pct, metacritic_score, runtime_mins, oscars_won,
         box_office_millions,
         nullif(trim(genres), '') AS genres_raw,
         nullif(trim(director), '') AS director_raw,
         nullif(trim(main_actors), '') AS actors_raw,
         nullif(trim(country), '') AS country_raw,
         nullif(trim(language), '') AS language_raw,
         loaded_at
  FROM film_feed
  WHERE rank IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
),
cleaned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY movie_title, release_year
      ORDER BY movie_id, imdb_rating NULLS FIRST, oscars_won NULLS FIRST, box_office_millions NULLS FIRST,
               rotten_tomatoes_pct NULLS FIRST, metacritic_score NULLS FIRST, runtime_mins NULLS FIRST, genres_raw NULLS FIRST, director_raw NULLS FIRST,
               actors_raw NULLS FIRST, country_raw NULLS FIRST, language_raw NULLS FIRST,
               loaded_at NULLS FIRST) AS rn
    FROM kept) WHERE rn = 1
),
enriched AS (
  SELECT movie_id, movie_title, release_year,
         coalesce(director_raw, 'Unknown') AS director,
         coalesce(country_raw, 'Unknown') AS country,
         coalesce(language_raw, 'Unknown') AS language,
         genres_raw, actors_raw, country_raw AS country_list, language_raw AS language_list,
         coalesce(runtime_mins, 0) AS runtime_mins,
         coalesce(oscars_won, 0) AS oscars_won,
         imdb_rating, rotten_tomatoes_pct, metacritic_score,
         coalesce(box_office_millions, 0.0) AS box_office_millions,
         CASE WHEN imdb_rating IS NULL THEN 'No Rating'
              WHEN imdb_rating >= 9.0 THEN 'Masterpiece'
              WHEN imdb_rating >= 8.5 THEN 'Excellent'
              WHEN imdb_rating >= 8.0 THEN 'Very Good'
              WHEN imdb_rating >= 7.5 THEN 'Good'
              ELSE 'Average' END AS rating_category,
         CASE WHEN coalesce(box_office_millions, 0) >= 1000 THEN 'Blockbuster'
              WHEN coalesce(box_office_millions, 0) >= 500 THEN 'Major Hit'
              WHEN coalesce(box_office_millions, 0) >= 100 THEN 'Hit'
              WHEN coalesce(box_office_millions, 0) > 0 THEN 'Modest'
              ELSE 'Unknown' END AS box_office_category,
         CASE WHEN coalesce(oscars_won, 0) >= 5 THEN 'Oscar Winner (5+)'
              WHEN coalesce(oscars_won, 0) >= 3 THEN 'Oscar Winner (3-4)'
              WHEN coalesce(oscars_won, 0) >= 1 THEN 'Oscar Winner (1-2)'
              ELSE 'No Oscar' END AS oscar_category,
         CAST(floor(release_year / 10) * 10 AS BIGINT) AS decade,
         CASE WHEN release_year >= 2010 THEN 'Modern Era (2010s+)'
              WHEN release_year >= 2000 THEN '2000s'
              WHEN release_year >= 1990 THEN '1990s'
              WHEN release_year >= 1980 THEN '1980s'
              WHEN release_year >= 1970 THEN '1970s'
              WHEN release_year >= 1960 THEN '1960s'
              WHEN release_year >= 1950 THEN '1950s'
              WHEN release_year >= 1940 THEN '1940s'
              WHEN release_year >= 1930 THEN '1930s'
              ELSE 'Classic Era (<1930)' END AS era,
         CASE WHEN coalesce(runtime_mins, 0) >= 180 THEN 'Epic (3+ hours)'
              WHEN coalesce(runtime_mins, 0) >= 150 THEN 'Long (2.5-3 hours)'
              WHEN coalesce(runtime_mins, 0) >= 120 THEN 'Standard (2-2.5 hours)'
              WHEN coalesce(runtime_mins, 0) >= 90 THEN 'Short (1.5-2 hours)'
              WHEN coalesce(runtime_mins, 0) > 0 THEN 'Very Short (<1.5 hours)'
              ELSE 'Unknown' END AS runtime_category,
         loaded_at,
         director_raw
  FROM cleaned
),
fact AS (
  SELECT movie_id, release_year AS time_id, movie_title, release_year, decade, imdb_rating,
         rotten_tomatoes_pct, metacritic_score,
         (imdb_rating * 10 + rotten_tomatoes_pct + metacritic_score) / 3.0 AS avg_rating_normalized,
         box_office_millions, oscars_won, runtime_mins,
         CASE WHEN runtime_mins > 0 THEN box_office_millions / runtime_mins END AS revenue_per_minute,
         CASE WHEN oscars_won > 0 THEN box_office_millions / oscars_won END AS box_office_per_oscar,
         CAST((imdb_rating IS NOT NULL)::INT + (rotten_tomatoes_pct IS NOT NULL)::INT
              + (metacritic_score IS NOT NULL)::INT AS INT) AS rating_sources_count,
         CASE WHEN imdb_rating >= 9.0 THEN 1 ELSE 0 END AS is_masterpiece,
         CASE WHEN box_office_millions >= 1000 THEN 1 ELSE 0 END AS is_blockbuster,
         CASE WHEN oscars_won > 0 THEN 1 ELSE 0 END AS has_oscars,
         CAST(40 + 20 * ((imdb_rating IS NOT NULL)::INT + (rotten_tomatoes_pct IS NOT NULL)::INT
              + (metacritic_score IS NOT NULL)::INT) AS DOUBLE) AS data_quality_score,
         genres_raw, actors_raw, country_list, language_list, director, director_raw, rating_category,
         oscar_category
  FROM enriched
)
"""

STG_MOVIES_CLEANED_SQL = f"WITH {STAGING_SQL_CTES} SELECT * FROM cleaned"
STG_MOVIES_ENRICHED_SQL = f"WITH {STAGING_SQL_CTES} SELECT * EXCLUDE (director_raw) FROM enriched"
REQUIRED_FIELD_REJECTS_SQL = """
SELECT *, concat_ws(',', CASE WHEN rank IS NULL THEN 'rank' END, CASE WHEN title IS NULL THEN 'title' END,
                        CASE WHEN year IS NULL THEN 'year' END) AS missing
FROM film_feed WHERE rank IS NULL OR title IS NULL OR year IS NULL
"""
