"""Most similar films against a comparison of all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from marquee.jobs import feeds
from marquee.plans import similarity


def best_scores(films: list[tuple], n: int) -> tuple[dict, dict]:
    """Per film the ``n`` best scores, and the score of every pair, by comparing films that share a trait."""
    traits = {f[:2]: {(k, x) for k, v in enumerate(f[2:]) for x in ((t.strip(" ")) for t in (v or "").split("|"))
                      if x not in ("", "Unknown")} for f in films}
    counts = Counter(t for ts in traits.values() for t in ts)
    holders, scores = defaultdict(list), defaultdict(float)
    for f, ts in traits.items():
        for t in ts:
            holders[t].append(f)
    for t, fs in holders.items():
        for a in fs:
            for b in fs:
                if a != b:
                    scores[a, b] += math.log(len(traits) / counts[t])
    of_film = defaultdict(list)
    for (a, _), s in scores.items():
        if s > 1e-12:
            of_film[a].append(s)
    return {a: sorted(s, reverse=True)[:n] for a, s in of_film.items()}, scores


def check(got, films, n=5):
    best, scores = best_scores(films, n)
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: r.place):
        a, b = (r.movie_title, r.release_year), (r.similar_title, r.similar_year)
        assert math.isclose(r.score, scores[a, b], rel_tol=1e-9)
        found[a].append((r.place, b, r.score))
    assert found.keys() == best.keys()
    for a, rows in found.items():
        assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1)) and len({b for _, b, _ in rows}) == len(rows)
        assert len(rows) == len(best[a])
        assert all(math.isclose(s, t, rel_tol=1e-9) for (_, _, s), t in zip(rows, best[a]))


@pytest.mark.parametrize("common,most", [(100, 8), (5, 8), (5, 2), (0, 3)])
def test_places_and_scores_are_exact_however_traits_are_divided(spark, monkeypatch, common, most):
    monkeypatch.setattr(similarity, "COMMON", common)
    rng = random.Random(common + most)
    people = [f"Person {i}" for i in range(40)] + ["Unknown", "", "Drama"]
    films = [(f"Film {i}", 2000 + i % 2, "|".join(rng.sample(["Drama", "Crime ", "War", "Noir"], rng.randrange(1, 4))),
              rng.choice(people[:6] + [None]), " | ".join(rng.choices(people, k=rng.randrange(5)))) for i in range(150)]
    films += [("Nothing", 2000, None, None, None), ("Alone", 2000, "Opera", "Nobody", "")]
    schema = "movie_title string, release_year long, genres_raw string, director_raw string, actors_raw string"
    check(similarity.similar_films(spark.createDataFrame(films, schema)).collect(), films)


def test_no_films(spark):
    schema = "movie_title string, release_year long, genres_raw string, director_raw string, actors_raw string"
    assert similarity.similar_films(spark.createDataFrame([], schema)).collect() == []


def test_job_on_the_tables(spark, sf0001):
    columns = ["movie_title", "release_year", *similarity.TRAIT_LISTS]
    films = [tuple(r) for r in feeds._cleaned(spark, sf0001, similarity.TRAIT_LISTS).select(*columns).collect()]
    check(feeds.similar_films(spark, sf0001).collect(), films)


def test_rows_exchanged_grow_with_the_films_not_with_their_pairs(spark):
    # 600 films of one person: each keeps its five best in a block, not the 599 that it is compared with.
    rows = [(7, c, [(600 << 32) + 1, (300 << 32) + 2 + c % 2]) for c in range(600)]
    found = similarity.best_in_blocks(spark.createDataFrame(rows, "key long, c long, traits array<long>"), 1000, 5).collect()
    assert len(found) == 600 and all(len(r.found) == 5 for r in found)
    assert all(o.other % 2 == r.c % 2 for r in found for o in r.found)
