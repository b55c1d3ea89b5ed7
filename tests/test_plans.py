"""Physical plans stay in the JVM and never funnel a whole table into one task."""

from __future__ import annotations

import re

import pytest

from marquee.jobs import feeds, star
from marquee.operators.keys import assign_dense_keys
from marquee.plans import staging
from marquee.sources.feed import film_feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [star.stg_movies_cleaned, star.dim_actors, star.bridge_movie_actor, star.fact_movie_performance,
        star.genre_performance, star.actor_coappearance_pairs, star.top_movies_per_decade,
        star.data_quality_report, feeds.feed_line_rejects, feeds.reconcile_uploads, feeds.list_hygiene_issues]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


@pytest.mark.parametrize("job", [star.stg_movies_cleaned, star.dedup_dropped_rows, star.genre_performance,
                                 star.actor_coappearance_pairs, feeds.reconcile_uploads])
def test_keyed_work_is_not_gathered_in_one_task(spark, sf0001, job):
    assert "SinglePartition" not in plan_text(job(spark, sf0001))


def test_dense_keys_spread_over_ranges(spark):
    names = spark.createDataFrame([(f"name{i:05d}",) for i in range(3000)], "name string")
    keyed = assign_dense_keys(names, "name", "id", rows_per_range=200)
    text = plan_text(keyed)
    assert "SinglePartition" not in text and "Window" in text
    assert sorted(r.id for r in keyed.collect()) == list(range(1, 3001))


def test_dedup_aggregates_before_the_shuffle(spark, sf0001):
    text = plan_text(star.stg_movies_cleaned(spark, sf0001))
    assert "Window" not in text
    assert "partial_min" in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(feeds.load_volume_by_day(spark, sf0001))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "main_actors" not in read_schema and "country" not in read_schema
    cleaned = plan_text(star.stg_movies_cleaned(spark, sf0001))
    pushed = cleaned.split("PushedFilters: ")[1].split("\n")[0]
    assert "IsNotNull(rank)" in pushed and "IsNotNull(title)" in pushed and "IsNotNull(year)" in pushed


def test_key_only_queries_read_three_columns(spark, sf0001):
    text = plan_text(star.remake_titles(spark, sf0001))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<rank:bigint,title:string,year:bigint>"
    assert "SortAggregate" not in text


NO_CROSS = [star.genre_pair_cooccurrence, star.language_share_by_decade, star.director_performance,
            star.dedup_dropped_rows, star.data_quality_report, feeds.approx_top_actors,
            feeds.approx_distinct_people_by_decade, feeds.unlogged_landed_objects, feeds.reconcile_uploads,
            feeds.ingest_file_summary]


@pytest.mark.parametrize("job", NO_CROSS, ids=[j.__name__ for j in NO_CROSS])
def test_no_cross_joins(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job, unread", [
    (star.rating_category_by_decade, ["genres", "runtime_mins", "loaded_at"]),
    (star.genre_performance, ["main_actors", "director", "runtime_mins", "loaded_at"]),
    (star.genre_pair_cooccurrence, ["main_actors", "imdb_rating", "loaded_at"]),
])
def test_deduplicated_films_read_only_the_columns_used(spark, sf0001, job, unread):
    text = plan_text(job(spark, sf0001))
    assert "movie_title" in text
    assert not [c for c in unread if re.search(rf"\b{c}#", text)]


def test_a_column_not_asked_for_fails_instead_of_reading_as_null(spark, sf0001):
    films = staging.stg_movies_cleaned(film_feed(spark, sf0001), columns=["imdb_rating"])
    assert films.select("movie_title", "imdb_rating").count() > 0
    with pytest.raises(Exception, match="genres_raw is not among the columns asked for"):
        films.select("genres_raw").collect()
