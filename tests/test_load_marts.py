"""Marts of single loads against the star schema built from each load alone."""

from __future__ import annotations

from datetime import datetime, timedelta

from helpers import assert_same_rows, rows_of
from marquee.plans import load_marts, star
from marquee.sources.feed import RAW_SCHEMA

AUDIT = {"dbt_updated_at", "dim_created_at", "bridge_created_at", "fact_created_at", "loaded_at"}
DAYS = [datetime(2024, 1, d, 6, 0, 0, 123) for d in (1, 2, 3)]


def films(spark):
    def row(day, **fields):
        return tuple(fields.get(f.name) for f in RAW_SCHEMA[:-1]) + (DAYS[day],)
    rows = [row(d, rank=r, title=f"Film {r % 7}", year=1990 + r % 3 * 10, genres="Drama|Crime| ärger" if r % 2 else "Drama",
                director=["ANN LEE", "Ann Lee|Bo", None][(r + d) % 3], main_actors=f"P{r * (d + 1)}|P1|Pa|P", country="Peru",
                imdb_rating=r / 2, runtime_mins=90 + r) for d in (0, 1) for r in range(1, 12)]
    return spark.createDataFrame([*rows, rows[3], row(2, rank=1, year=2000)], RAW_SCHEMA)


def test_every_load_is_built_from_its_rows_alone(spark, scratch):
    raw = films(spark)
    counts = load_marts.backfill(spark, raw, scratch).collect()
    assert len(counts) == 3 * 13 and {r.row_count for r in counts if r.loaded_at == DAYS[2]} == {0}
    for day in DAYS[:2]:
        alone = star.build(raw.where(f"loaded_at = timestamp_ntz'{day}'"))
        for name in load_marts.MARTS:
            mart = load_marts.read_mart(spark, scratch, name).where(f"loaded_at = timestamp_ntz'{day}'")
            want = rows_of(alone[name], drop=AUDIT)
            assert_same_rows(rows_of(mart, drop=AUDIT), want)
            assert [r.row_count for r in counts if (r.loaded_at, r.relation) == (day, name)] == [len(want)]


def test_a_range_replaces_its_loads_only(spark, scratch):
    raw = films(spark)
    load_marts.backfill(spark, raw, scratch)
    fewer = raw.where("rank <= 3 OR rank IS NULL")
    counts = load_marts.backfill(spark, fewer, scratch, from_load=DAYS[1], to_load=DAYS[1] + timedelta(hours=1)).collect()
    assert {r.loaded_at for r in counts} == {DAYS[1]}
    stored = load_marts.read_mart(spark, scratch, "dim_movies").groupBy("loaded_at").count().collect()
    assert {r.loaded_at: r["count"] for r in stored} == {DAYS[0]: 11, DAYS[1]: 3}
