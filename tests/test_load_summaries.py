"""Answers from stored summaries, monthly charts and clustered facts against plain counts."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from helpers import assert_same_rows, duck, rows_of
from marquee.jobs import history as jobs
from marquee.jobs import star
from marquee.plans import clustering, history
from marquee.sources.feed import RAW_SCHEMA, film_feed


def tables(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def feed_row(day, **fields):
    at = datetime(2024, 1, 1) + timedelta(days=day)
    return tuple(fields.get(f.name) for f in RAW_SCHEMA[:-1]) + (at,)


@pytest.mark.parametrize("folder,days", [("sf0.01", 28), ("odd", 3)])
def test_people_of_any_span_are_estimated_within_bounds(spark, folder, days):
    rows, people = defaultdict(int), {"main_actors": defaultdict(set), "director": defaultdict(set)}
    for r in film_feed(spark, tables(folder)).select("loaded_at", "main_actors", "director").collect():
        rows[r.loaded_at.date()] += 1
        for field, found in people.items():
            found[r.loaded_at.date()] |= {t.strip(" ") for t in (r[field] or "").split("|")} - {""}
    got = {r.load_date: r for r in jobs.rolling_distinct_people(spark, tables(folder), days).collect()}
    assert got.keys() == rows.keys()
    for date, r in got.items():
        span = [date - timedelta(days=k) for k in range(days)]
        assert r.rows == sum(rows[d] for d in span if d in rows)
        for field, estimate in (("main_actors", r.actors_est), ("director", r.directors_est)):
            exact = len(set().union(*[people[field][d] for d in span if d in people[field]]))
            assert abs(estimate - exact) <= 0.05 * exact


def greatest_gap(a, b):
    points = np.concatenate([a, b])
    share_a, share_b = (np.searchsorted(np.sort(side), points, side="right") / len(side) for side in (a, b))
    return np.abs(share_a - share_b).max()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_chart_matches_duckdb(spark, folder):
    got = rows_of(jobs.monthly_box_office_chart(spark, tables(folder)))
    assert_same_rows(got, duck(tables(folder), history.MONTHLY_BOX_OFFICE_CHART_SQL, names=("film_feed",)))


def test_films_stay_in_the_chart_between_deliveries(spark):
    def film(title, rank, day, box):
        return feed_row(day, title=title, rank=rank, year=2000, box_office_millions=box)
    raw = spark.createDataFrame([
        film("A", 1, 0, 50.0), film("B", 2, 3, 40.0), film("B", 2, 20, 60.0),  # January
        film("C", 3, 70, 55.0), film("A", 1, 75, None)], RAW_SCHEMA)             # March; February has no load
    got = history.monthly_box_office_chart(history.film_version_history(raw), history.chart_months(raw), size=2)
    assert sorted((r.month.month, r.position, r.movie_title, r.previous_position) for r in got.collect()) == [
        (1, 1, "B", None), (1, 2, "A", None), (3, 1, "B", 1), (3, 2, "C", None)]
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert history.monthly_box_office_chart(history.film_version_history(empty), history.chart_months(empty)).count() == 0


def test_year_and_rating_filters_read_a_small_part(spark, sf001):
    parts = rows_of(star.cluster_film_facts(spark, sf001))
    facts = star.fact_movie_performance(spark, sf001).select("time_id", "imdb_rating").collect()
    assert len(parts) <= 64 and sum(p["rows"] for p in parts) == len(facts)
    for column, low, high in (("time_id", "min_year", "max_year"), ("imdb_rating", "min_rating", "max_rating")):
        wanted = [f[column] for f in facts if f[column] is not None and not math.isnan(f[column])]
        rows_with = {v: wanted.count(v) for v in set(wanted)}
        read = {v: sum(p["rows"] for p in parts if p[low] is not None and p[low] <= v <= p[high]) for v in rows_with}
        waste = sum((read[v] - rows_with[v]) * n for v, n in rows_with.items()) / len(wanted)
        assert waste <= len(facts) / 3


@pytest.mark.parametrize("parts", [1, 3, 5, 64])
def test_tiles_hold_every_fact_once(spark, scratch, parts):
    raw = spark.createDataFrame([(i, 1950 + i % 40, None if i % 5 == 0 else float("nan") if i % 7 == 0 else i % 90 / 10)
                                 for i in range(500)], "movie_id long, time_id long, imdb_rating double")
    clustering.write_tiles(raw, f"{scratch}/tiles", parts)
    stored = spark.read.parquet(f"{scratch}/tiles")
    assert_same_rows(rows_of(stored.drop("part_id")), rows_of(raw))
    got = stored.select("part_id").distinct().collect()
    assert all(0 <= r.part_id < parts for r in got)
