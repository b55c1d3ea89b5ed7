"""Feed history, drill-down totals and name identities against DuckDB and small hand-written cases."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from helpers import assert_same_rows, duck, rows_of
from marquee.jobs import history as jobs
from marquee.jobs.star import stg_movies_cleaned, stg_movies_enriched
from marquee.plans import drilldown, history, identities, member_keys
from marquee.sources.feed import RAW_SCHEMA, film_feed


def cube_of_whole_rows(spark, tables):
    """The cube over films with all their columns, which decide between rows tied on the rank as the SQL does."""
    return drilldown.film_performance_cube(stg_movies_enriched(spark, tables))


CASES = [
    (jobs.director_rank_stability, history.DIRECTOR_RANK_STABILITY_SQL),
    (jobs.film_version_history, history.FILM_VERSION_HISTORY_SQL),
    (jobs.late_row_report, history.LATE_ROW_REPORT_SQL),
    (cube_of_whole_rows, drilldown.FILM_PERFORMANCE_CUBE_SQL),
    (jobs.stable_member_keys, member_keys.STABLE_MEMBER_KEYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, folder, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(rows_of(job(spark, tables)), duck(tables, sql, names=("film_feed", "feed_arrivals")))


def test_cube_job_reads_what_it_needs(spark, sf001):
    assert_same_rows(rows_of(jobs.film_performance_cube(spark, sf001)), rows_of(cube_of_whole_rows(spark, sf001)))


def test_known_keys_stay_and_new_names_follow(spark, sf0001):
    raw = film_feed(spark, sf0001)
    every = member_keys.stable_member_keys(raw, rows_per_range=50)  # many ranges
    assert_same_rows(rows_of(every), rows_of(member_keys.stable_member_keys(raw)))
    assert_same_rows(rows_of(member_keys.stable_member_keys(raw, every)), rows_of(every))
    known = every.where("dimension = 'genre' and member_id % 2 = 0 or dimension = 'actor' and member_id > 3")
    again = rows_of(member_keys.stable_member_keys(raw, known))
    assert len(again) == every.count() and all(r in again for r in rows_of(known))
    before = {(r["dimension"], r["member_name"]) for r in rows_of(known)}
    for dimension in member_keys.DIMENSIONS:
        added = [r for r in again if r["dimension"] == dimension and (dimension, r["member_name"]) not in before]
        last = max([r["member_id"] for r in rows_of(known) if r["dimension"] == dimension], default=0)
        added.sort(key=lambda r: (r["first_loaded_at"], r["member_name"]))
        assert [r["member_id"] for r in added] == list(range(last + 1, last + 1 + len(added)))


def test_versions_follow_changes_only(spark):
    def row(rank, day, rating):
        return (rank, "Film (dup2)", 2000, None, "Ann Lee", None, None, rating, None, None, None, None, None, None,
                datetime(2024, 1, day))
    raw = spark.createDataFrame([row(9, 3, 7.0), row(5, 1, None), row(5, 2, None), row(8, 3, 7.0), row(5, 4, None)], RAW_SCHEMA)
    got = history.film_version_history(raw).orderBy("version").collect()
    assert [(r.version, r.movie_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in got] == [
        (1, 5, 1, 3, False), (2, 8, 3, 4, False), (3, 5, 4, None, True)]
    moves = history.director_rank_stability(raw).first()
    assert tuple(moves) == ("Ann Lee", 1, 3, 1, 1, 1, 2.0, 3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identities_match_plain_count(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    films, person_films, spellings = Counter(), Counter(), defaultdict(set)

    def person(name):
        return " ".join(p for p in unicodedata.normalize("NFC", name).lower().split(" ") if p)
    for film in stg_movies_cleaned(spark, tables).select("director_raw", "actors_raw").collect():
        names = {t.strip(" ") for field in film for t in (field or "").split("|")} - {""}
        films.update(names)
        person_films.update({person(n) for n in names})
        for n in names:
            spellings[person(n)].add(n)
    expected = [{"spelling": n, "canonical_name": min(group, key=lambda s: (-films[s], s)), "films": films[n],
                 "person_films": person_films[p]} for p, group in spellings.items() for n in group]
    assert_same_rows(rows_of(jobs.person_identities(spark, tables)), expected)


def test_composed_and_decomposed_names_are_one_person():
    assert identities.folded_name("Zoé  Ray") == identities.folded_name("ZOÉ Ray") != identities.folded_name("Zoe Ray")
