"""Films matched by team and by title, against plain comparisons of all pairs."""

from __future__ import annotations

import os
import random

import pytest

from marquee.jobs import feeds
from marquee.plans.matching import misspelled_titles, same_team_films


def one_edit(a: str, b: str) -> bool:
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a != b and (replaced or b in edits or a in {b[:i] + b[i + 1:] for i in range(len(b))})


def pairs_by_team(films: list[tuple]) -> set[tuple]:
    teams = {(t, y): {x.strip(" ").lower() for v in (d, a) for x in (v or "").split("|")} - {""} for t, y, d, a in films}
    return {(*f, *g, len(p & q), round(len(p & q) / len(p | q), 9)) for f, p in teams.items() for g, q in teams.items()
            if f < g and len(p & q) >= 3 and 5 * len(p & q) >= 4 * len(p | q)}


def test_pairs_by_team(spark):
    rng = random.Random(2)
    names = [f"Person {i}" for i in range(12)]
    films = [(f"Film {i}", 2000 + i % 3, "ANN LEE" if i % 3 else None,
              " | ".join(rng.sample(names, rng.randrange(1, 7))) + rng.choice(["", "|", "| ann lee"])) for i in range(300)]
    films += [("Film 1", 1999, films[1][2], films[1][3]), ("Empty", 2000, None, None)]
    table = spark.createDataFrame(films, "movie_title string, release_year long, director_raw string, actors_raw string")
    got = [tuple(r) for r in same_team_films(table).collect()]
    assert len(got) == len(set(got)) and {(*r[:5], round(r[5], 9)) for r in got} == pairs_by_team(films)


def test_titles_one_edit_apart(spark):
    rng = random.Random(3)
    titles = {"".join(rng.choice("aé😀") for _ in range(rng.randrange(1, 6))) for _ in range(120)}
    films = [(t, y) for t in titles for y in (2000, 2001)] + [("A (DUP)", 2000), ("a", 1990)]
    got = misspelled_titles(spark.createDataFrame(films, "movie_title string, release_year long")).collect()
    want = {(y, a, b) for a in titles for b in titles for y in (2000, 2001) if a < b and one_edit(a, b)}
    assert len(got) == len(want) and {tuple(r)[:3] for r in got} == want
    assert all(r.films_a == 1 + (r.title_a == "a" and "a" in titles and r.release_year == 2000) for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_on_the_tables(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = feeds.same_team_films(spark, tables).collect()
    films = [tuple(r) for r in feeds._cleaned(spark, tables).select("movie_title", "release_year", "director_raw", "actors_raw").collect()]
    assert len(found) == len(pairs_by_team(films))
    assert all(one_edit(r.title_a, r.title_b) for r in feeds.misspelled_titles(spark, tables).collect())
