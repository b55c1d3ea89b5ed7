"""Laws and stated bounds of queries whose exact output has freedom or no SQL statement."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from marquee.jobs import feeds, star

FOLDERS = ["sf0.01", "odd"]


def tables(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def tokens(s):
    return [t.strip(" ") for t in s.split("|") if t.strip(" ")] if s is not None else []


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaned_dropped_and_rejected_add_up(spark, folder):
    d = tables(folder)
    raw = spark.read.parquet(os.path.join(d, "film_feed.parquet"))
    cleaned = star.stg_movies_cleaned(spark, d).count()
    dropped = star.dedup_dropped_rows(spark, d)
    rejects = star.required_field_rejects(spark, d).count()
    assert cleaned + dropped.count() + rejects == raw.count()
    assert dropped.where("rank < kept_rank").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_bound(spark, folder):
    d = tables(folder)
    enriched = star.stg_movies_enriched(spark, d).collect()
    by_decade = defaultdict(list)
    for r in enriched:
        if r.imdb_rating is not None:
            by_decade[r.decade].append(r.imdb_rating)
    for r in feeds.approx_rating_quantiles_by_decade(spark, d).collect():
        values = sorted(by_decade[r.decade])
        n = len(values)
        assert r.n == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_actors_bounds(spark, folder):
    d = tables(folder)
    films = star.stg_movies_cleaned(spark, d).select("actors_raw").collect()
    n = len(films)
    counts = Counter(a for f in films for a in set(tokens(f.actors_raw)))
    got = {r.actor_name: r.est_films for r in feeds.approx_top_actors(spark, d).collect()}
    s, e = 0.001, 0.0002
    assert {a for a, c in counts.items() if c >= s * n} <= set(got)
    assert all(counts[a] >= (s - e) * n and abs(got[a] - counts[a]) <= e * n for a in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_people_exact(spark, folder):
    d = tables(folder)
    cleaned = star.stg_movies_cleaned(spark, d).select("release_year", "actors_raw", "director_raw").collect()
    films, actors, directors = Counter(), defaultdict(set), defaultdict(set)
    for f in cleaned:
        dec = (f.release_year // 10) * 10
        films[dec] += 1
        actors[dec].update(tokens(f.actors_raw))
        directors[dec].update(tokens(f.director_raw))
    for r in feeds.approx_distinct_people_by_decade(spark, d).collect():
        assert r.films == films[r.decade]
        assert abs(r.actors_est - len(actors[r.decade])) <= 0.05 * len(actors[r.decade])
        assert abs(r.directors_est - len(directors[r.decade])) <= 0.05 * len(directors[r.decade])


@pytest.mark.parametrize("folder", FOLDERS)
def test_list_hygiene_brute_force(spark, folder):
    d = tables(folder)
    raw = spark.read.parquet(os.path.join(d, "film_feed.parquet")).collect()
    expected = Counter()
    for r in raw:
        for c in ("genres", "director", "main_actors", "country", "language"):
            v = r[c]
            if v is None:
                expected[(c, "null")] += 1
                continue
            s = v.strip(" ")
            if s == "":
                expected[(c, "blank")] += 1
            else:
                if v != v.strip(" ") and (v.startswith(" ") or v.endswith(" ")):
                    expected[(c, "padded")] += 1
                if s.endswith("|"):
                    expected[(c, "trailing_pipe")] += 1
            if " |" in v or "| " in v:
                expected[(c, "spaced_separator")] += 1
            parts = [p.strip(" ") for p in v.split("|")]
            if any(p == "" for p in parts[:-1]):
                expected[(c, "empty_token")] += 1
            ne = [p for p in parts if p]
            if len(set(ne)) < len(ne):
                expected[(c, "repeated_token")] += 1
    got = {(r.column_name, r.issue): r.rows for r in feeds.list_hygiene_issues(spark, d).collect()}
    assert len(got) == 35
    assert all(got[k] == expected.get(k, 0) for k in got), {k: (got[k], expected.get(k, 0)) for k in got
                                                             if got[k] != expected.get(k, 0)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicate_titles_brute_force(spark, folder):
    d = tables(folder)
    rows = star.stg_movies_cleaned(spark, d).select("movie_title", "release_year").collect()
    groups = defaultdict(list)
    for r in rows:
        t = re.sub(r"[(\[][dD][uU][pP][0-9]*[)\]]", "", r.movie_title).lower()
        t = re.sub(r"[ \t\n\r\f\v]+", " ", t).strip(" ")
        groups[(t, r.release_year)].append(r.movie_title)
    expected = {k: (len(v), sorted(set(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r.folded_title, r.release_year): (r.films, list(r.titles))
           for r in feeds.near_duplicate_titles(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_gap_top_and_box_office_top(spark, folder):
    d = tables(folder)
    cleaned = star.stg_movies_cleaned(spark, d).collect()
    gaps = sorted((abs(r.imdb_rating * 10 - r.rotten_tomatoes_pct) for r in cleaned
                   if r.imdb_rating is not None and r.rotten_tomatoes_pct is not None), reverse=True)
    got = [r.gap for r in star.critic_audience_gap_top(spark, d).collect()]
    assert len(got) == min(20, len(gaps))
    assert all(math.isclose(a, b) for a, b in zip(sorted(got, reverse=True), gaps[:20]))
    fact = star.fact_movie_performance(spark, d).collect()
    top = sorted((r.box_office_millions for r in fact), reverse=True)[:10]
    got = [r.box_office_millions for r in star.top_movies_by_box_office(spark, d).collect()]
    assert got == top


def test_key_and_value_suites_pass_on_built_tables(spark, sf001):
    mk = feeds_or_star("mart_key_tests")(spark, sf001).collect()
    assert len(mk) == 26 and all(r.status == "PASS" for r in mk)
    rel = feeds_or_star("relationship_failures")(spark, sf001).collect()
    assert len(rel) == 13 and all(r.status == "PASS" and r.parent for r in rel)
    av = feeds_or_star("accepted_values_failures")(spark, sf001).collect()
    assert len(av) == 7 and all(r.status == "PASS" for r in av)
    assert feeds_or_star("assert_no_orphan_bridges")(spark, sf001).count() == 0


def test_all_declared_tests(spark, sf001):
    res = {(r.relation, r.column_name, r.test): r for r in star.run_data_tests(spark, sf001).collect()}
    assert len(res) == 97
    raw = spark.read.parquet(os.path.join(sf001, "film_feed.parquet"))
    assert res[("film_feed", "rank", "not_null")].failures == raw.where("rank is null").count()
    assert res[("assert_movie_count", None, "assertion")].status == "FAIL"
    assert res[("assert_rating_consistency", None, "assertion")].status == "PASS"
    marts = [r for k, r in res.items() if k[0].startswith(("dim_", "bridge_", "fact_"))]
    assert marts and all(r.status == "PASS" for r in marts)


def test_duplicate_bridge_links_brute_force(spark, sf001):
    got = {(r.bridge_table, r.movie_id, r.member_id): r.links
           for r in star.duplicate_bridge_links(spark, sf001).collect()}
    expected = {}
    for name, id_col in [("bridge_movie_genre", "genre_id"), ("bridge_movie_language", "language_id")]:
        counts = Counter((r.movie_id, r[id_col]) for r in getattr(star, name)(spark, sf001).collect())
        expected.update({(name, m, i): c for (m, i), c in counts.items() if c > 1})
    assert {k: v for k, v in got.items() if k[0] in ("bridge_movie_genre", "bridge_movie_language")} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_summary_brute_force(spark, folder):
    d = tables(folder)
    lines = spark.read.parquet(os.path.join(d, "feed_lines.parquet")).collect()
    header = ("Rank,Title,Year,Genre(s),Director,Main Actor(s),Country,IMDb Rating,Rotten Tomatoes %,"
              "Runtime (mins),Language,Oscars Won,Box Office ($M),Metacritic Score")
    per_file = defaultdict(lambda: [0, False])
    for r in lines:
        f = per_file[r.file_path]
        if r.line_no > 1:
            f[0] += 1
        elif r.line_no == 1:
            t = r.line[1:] if r.line.startswith("\ufeff") else r.line
            t = t[:-1] if t.endswith("\r") else t
            f[1] = t == header
    got = {r.file_path: (r.data_lines, r.header_ok, r.accepted + r.rejected)
           for r in feeds.ingest_file_summary(spark, d).collect()}
    assert got == {k: (v[0], v[1], v[0]) for k, v in per_file.items()}


def feeds_or_star(name):
    return getattr(star, name, None) or getattr(feeds, name)
