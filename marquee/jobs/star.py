"""Jobs over the star schema, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Each job reads
the raw chart table, composes the models it needs and returns the result as
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import analytics, clustering, marts, quality, staging, star
from marquee.plans.staging import MEASURES, TOTALS
from marquee.sources.feed import film_feed
from marquee.sources.storage import cut_lineage, new_run_id, shared_root
from marquee.sources.tables import publish_table


def publish_mart(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as a new version of table ``name`` (replacing the previous one) and read it back."""
    path = publish_table(df, f"{shared_root(spark)}/marts", name, sort_by=star.SORT_KEYS.get(name))
    return spark.read.parquet(path)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_feed(spark, tables_dir)


def _cleaned(spark, tables_dir, columns=None):
    return staging.stg_movies_cleaned(_raw(spark, tables_dir), columns=columns)


def _enriched(spark, tables_dir, columns=None):
    return staging.stg_movies_enriched(_cleaned(spark, tables_dir, columns))


def _movies(spark, tables_dir, columns=None):
    return marts.dim_movies(_enriched(spark, tables_dir, columns))


# ------------------------------------------------------------------ models

def stg_movies_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with rank, title and year, markers stripped, one lowest-ranked row per title and year."""
    return _cleaned(spark, tables_dir)


def stg_movies_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned films with defaults filled and rating, box office, award, decade, era and runtime categories."""
    return _enriched(spark, tables_dir)


def required_field_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine raw rows without rank, title or year as a published table."""
    return publish_mart(spark, "required_field_rejects", staging.required_field_rejects(_raw(spark, tables_dir)))


def dedup_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows removed by keep-best deduplication, each with the rank that was kept instead."""
    return staging.dedup_dropped_rows(_raw(spark, tables_dir))


def dim_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the film dimension: one row per enriched film, source rank kept as the key."""
    return publish_mart(spark, "dim_movies", _movies(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the year dimension: the release years that occur, with decade, era, century and label."""
    return publish_mart(spark, "dim_time", marts.dim_time(_enriched(spark, tables_dir, [])))


def _list_column(dimension: str) -> str:
    """The cleaned column that holds a lookup dimension's members."""
    column = marts.LOOKUP_DIMENSIONS[dimension][1]
    return {"country_list": "country_raw", "language_list": "language_raw"}.get(column, column)


def _lookup(name):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        cleaned = _cleaned(spark, tables_dir, [_list_column(name)])
        return publish_mart(spark, name, marts.lookup_dimension(name, cleaned, staging.stg_movies_enriched(cleaned)))
    job.__name__ = name
    job.__doc__ = f"Lookup dimension {name} with dense keys in name order."
    return job


dim_genres = _lookup("dim_genres")
dim_actors = _lookup("dim_actors")
dim_directors = _lookup("dim_directors")
dim_countries = _lookup("dim_countries")
dim_languages = _lookup("dim_languages")


def _bridge(name):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        dim_name = marts.BRIDGES[name][2]
        cleaned = _cleaned(spark, tables_dir, [_list_column(dim_name)])
        enriched = staging.stg_movies_enriched(cleaned)
        dims = {dim_name: marts.lookup_dimension(dim_name, cleaned, enriched)}
        films = {"dim_movies": marts.dim_movies(enriched), "cleaned": cleaned}
        return publish_mart(spark, name, marts.bridge(name, films, dims))
    job.__name__ = name
    job.__doc__ = f"Bridge {name}: one row per token occurrence linked to its member."
    return job


bridge_movie_genre = _bridge("bridge_movie_genre")
bridge_movie_actor = _bridge("bridge_movie_actor")
bridge_movie_director = _bridge("bridge_movie_director")
bridge_movie_country = _bridge("bridge_movie_country")
bridge_movie_language = _bridge("bridge_movie_language")


def fact_movie_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact: measures, guarded ratios, 0/1 flags and a completeness score per film."""
    return publish_mart(spark, "fact_movie_performance", marts.fact_movie_performance(_movies(spark, tables_dir, MEASURES)))


def cluster_film_facts(spark: SparkSession, tables_dir: str, parts: int = 64) -> DataFrame:
    """Publish the fact in tiles of neighbouring years and ratings; return what each stored tile holds."""
    facts = marts.fact_movie_performance(_movies(spark, tables_dir, MEASURES))
    path = f"{shared_root(spark)}/marts/film_fact_tiles/{new_run_id()}"
    clustering.write_tiles(cut_lineage(facts), path, parts)
    return clustering.tile_ranges(spark.read.parquet(path))


# ------------------------------------------------------------------ analytics

def box_office_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total box office, mean audience rating and total awards per release decade."""
    return analytics.box_office_by_decade(_movies(spark, tables_dir, TOTALS))


def top_movies_by_box_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten films with the highest box office, with rating and awards."""
    return analytics.top_movies_by_box_office(_movies(spark, tables_dir, TOTALS))


def genre_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre member: films, mean rating, box office, awards and masterpieces."""
    return analytics.genre_performance(_movies(spark, tables_dir, [*TOTALS, "genres_raw"]))


def actor_filmography_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor: films, mean rating, box office, awards and masterpieces."""
    return analytics.actor_filmography_stats(_movies(spark, tables_dir, [*TOTALS, "actors_raw"]))


def country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production country: films, mean rating, box office, awards and masterpieces."""
    return analytics.country_performance(_movies(spark, tables_dir, [*TOTALS, "country_raw"]))


def director_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per director name as written: films, rating, box office, awards, first and last year."""
    return analytics.director_performance(star.movies_with_director_list(
        _raw(spark, tables_dir), columns=[*TOTALS, "director_raw"]))


def language_share_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each decade's films that list each spoken language."""
    return analytics.language_share_by_decade(_enriched(spark, tables_dir, ["language_raw"]))


def rating_category_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each decade's films spread over the rating categories."""
    return analytics.rating_category_by_decade(_enriched(spark, tables_dir, ["imdb_rating"]))


def runtime_category_by_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films, mean runtime and mean rating per film era and runtime category."""
    return analytics.runtime_category_by_era(_enriched(spark, tables_dir, MEASURES))


def oscar_category_box_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films, total box office and mean known box office per award category."""
    return analytics.oscar_category_box_office(_movies(spark, tables_dir, TOTALS))


def top_movies_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-rated places of every decade, ties kept."""
    return analytics.top_movies_per_decade(_movies(spark, tables_dir, ["imdb_rating"]))


def actor_coappearance_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor pairs who share at least two films, with the number of shared films."""
    return analytics.actor_coappearance_pairs(_cleaned(spark, tables_dir, ["actors_raw"]))


def director_actor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director and actor pairs who worked together on at least two films."""
    return analytics.director_actor_pairs(_cleaned(spark, tables_dir, ["director_raw", "actors_raw"]))


def genre_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre pairs given to the same film, with their lift against independence."""
    return analytics.genre_pair_cooccurrence(_cleaned(spark, tables_dir, ["genres_raw"]))


def rating_source_correlation_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation and mean gap between audience and critic ratings per decade."""
    return analytics.rating_source_correlation_by_decade(_enriched(spark, tables_dir, [*TOTALS, "rotten_tomatoes_pct"]))


def critic_audience_gap_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty films whose audience and critic ratings disagree most."""
    return analytics.critic_audience_gap_top(_cleaned(spark, tables_dir, [*TOTALS, "rotten_tomatoes_pct"]))


def box_office_running_total_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box office per release year with the running total up to each year."""
    return analytics.box_office_running_total_by_year(_movies(spark, tables_dir, TOTALS))


def film_profile_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per film: measures plus sorted arrays of its list members."""
    return analytics.film_profile_wide(_movies(spark, tables_dir))


def remake_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles released in more than one year, with their year span."""
    return analytics.remake_titles(staging.film_keys(_raw(spark, tables_dir)))


def year_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years inside the covered span that no film was released in."""
    return analytics.year_coverage_gaps(marts.dim_time(_enriched(spark, tables_dir, [])))


# ------------------------------------------------------------------ quality

def data_quality_report(spark: SparkSession, tables_dir: str,
                        expected_rows: int = quality.DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """The thirteen advisory checks on cleaned and enriched films."""
    cleaned = _cleaned(spark, tables_dir)
    return quality.data_quality_report(cleaned, staging.stg_movies_enriched(cleaned), expected_rows)


def quality_failures(spark: SparkSession, tables_dir: str,
                     expected_rows: int = quality.DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """Quality report checks whose status is FAIL."""
    return quality.quality_failures(data_quality_report(spark, tables_dir, expected_rows))


def quality_summary(spark: SparkSession, tables_dir: str,
                    expected_rows: int = quality.DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """Passed and failed quality checks per category, informational rows left out."""
    return quality.quality_summary(data_quality_report(spark, tables_dir, expected_rows))


def assert_movie_count(spark: SparkSession, tables_dir: str,
                       expected_rows: int = quality.DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """One row with the film count when the film dimension does not hold the expected number."""
    return quality.assert_movie_count(_movies(spark, tables_dir, []), expected_rows)


def assert_rating_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose masterpiece flag disagrees with their rating."""
    return quality.assert_rating_consistency(marts.fact_movie_performance(_movies(spark, tables_dir, ["imdb_rating"])))


def out_of_range_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned films behind failing range checks, one row per film and check."""
    return quality.out_of_range_rows(_cleaned(spark, tables_dir, [*TOTALS, "rotten_tomatoes_pct"]))


def source_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and unique tests on the raw chart table."""
    return quality.source_tests(_raw(spark, tables_dir))


def built_relations(spark: SparkSession, tables_dir: str) -> star.Relations:
    """The models of the raw table, each materialised once when a check first reads it.

    Test suites read several models more than once.  The staging relations
    and the bridges (a dedup and a join each) are stored once so checks do not
    recompute them; the other marts are cheap projections of stored rows (the
    lookup dimensions already store their names), and models no check reads
    are never built.
    """
    def store(name: str, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if name in STORED or name in star.BRIDGES else df

    return star.Relations(_raw(spark, tables_dir), store=store)


STORED = {"stg_movies_cleaned", "stg_movies_enriched"}


def assert_no_orphan_bridges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre, actor and director bridges with links to films missing from the film dimension."""
    t = built_relations(spark, tables_dir)
    return quality.assert_no_orphan_bridges(t, t["dim_movies"])


def duplicate_bridge_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film-member pairs that occur more than once in a bridge."""
    return quality.duplicate_bridge_links(built_relations(spark, tables_dir))


def mart_key_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and unique tests on the keys of the marts."""
    return quality.mart_key_tests(built_relations(spark, tables_dir))


def accepted_values_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical columns checked against their declared value sets."""
    return quality.accepted_values_failures(built_relations(spark, tables_dir))


def relationship_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared foreign key of the star schema checked for missing parents."""
    return quality.relationship_failures(built_relations(spark, tables_dir))


def run_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 97 declared data tests, one result row per test."""
    return quality.run_data_tests(built_relations(spark, tables_dir))
