"""The film table stored by bucket: small merges, withdrawn loads and stopped runs."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from helpers import assert_same_rows, rows_of
from marquee.jobs import feeds
from marquee.plans import incremental, staging
from marquee.sources.feed import RAW_SCHEMA, film_feed


def feed(spark, *rows):
    """Rows given as (title, rank, day of the load)."""
    return spark.createDataFrame([(rank, title, 2000, *[None] * 11, datetime(2024, 1, day)) for title, rank, day in rows],
                                 RAW_SCHEMA)


def load_of(spark, day):
    return spark.createDataFrame([(datetime(2024, 1, day),)], "loaded_at timestamp_ntz")


def ranks(films):
    return {r.movie_title: r.movie_id for r in films.collect()}


def test_small_load_rewrites_its_buckets_only(spark, scratch):
    rows = [(f"Film {i}", i + 10, 1) for i in range(200)]
    incremental.incremental_upsert(spark, feed(spark, *rows), f"{scratch}/t", buckets=50)
    before = incremental.film_table(spark, feed(spark), f"{scratch}/t").folders
    rows += [("Film 3", 1, 2), ("Film 4", 500, 2)]
    films = incremental.incremental_upsert(spark, feed(spark, *rows), f"{scratch}/t")
    assert_same_rows(rows_of(films, ["dbt_updated_at"]), rows_of(staging.stg_movies_cleaned(feed(spark, *rows)), ["dbt_updated_at"]))
    after = incremental.film_table(spark, feed(spark), f"{scratch}/t").folders
    assert before.keys() == after.keys() and 1 <= sum(before[b] != after[b] for b in before) <= 2


def test_withdrawn_load_stays_out(spark, scratch):
    rows = [("A", 1, 1), ("A", 4, 2), ("B", 2, 1), ("C", 3, 1), ("C", 3, 2), ("D", 5, 2), ("E", 7, 2), ("E", 9, 1)]
    raw, table = feed(spark, *rows), f"{scratch}/t"
    incremental.incremental_upsert(spark, raw, table)
    expected = {"A": 4, "C": 3, "D": 5, "E": 7}
    for _ in range(2):
        films = incremental.withdraw_load(spark, raw, table, load_of(spark, 1))
        assert ranks(films) == expected and {r.loaded_at.day for r in films.collect()} == {2}
        assert ranks(incremental.incremental_upsert(spark, raw, table)) == expected
    assert ranks(incremental.withdraw_load(spark, raw, table, load_of(spark, 9))) == expected
    more = feed(spark, *rows, ("B", 8, 3), ("F", 1, 1))  # the withdrawn load gains a row
    assert ranks(incremental.incremental_upsert(spark, more, table)) == expected | {"B": 8}
    report = incremental.withdrawal_report(raw, load_of(spark, 1)).orderBy("movie_title").collect()
    assert [tuple(r) for r in report] == [("A", 2000, "replaced", 1, 4), ("B", 2000, "removed", 2, None)]
    assert ranks(incremental.withdraw_load(spark, more, table, load_of(spark, 2))) == {"B": 8}
    assert ranks(incremental.withdraw_load(spark, more, table, load_of(spark, 3))) == {}


def test_unfinished_version_does_not_count(spark, scratch):
    raw, table = feed(spark, ("A", 5, 1)), f"{scratch}/t"
    incremental.incremental_upsert(spark, raw, table)
    feed(spark, ("A", 1, 2)).write.parquet(f"{table}/99999999/films/bucket=0")  # stopped before its list of buckets
    assert ranks(incremental.incremental_upsert(spark, raw, table)) == {"A": 5}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_withdrawal_equals_rebuild(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = film_feed(spark, tables)
    first = min(r.loaded_at for r in raw.select("loaded_at").where("loaded_at is not null").collect())
    report = rows_of(feeds.withdraw_load(spark, tables))
    kept = raw.where(f"not (loaded_at <=> timestamp_ntz'{first}')")
    before, after = (({(r.movie_title, r.release_year): r.movie_id for r in staging.film_keys(x).collect()}) for x in (raw, kept))
    expected = [{"movie_title": t, "release_year": y, "outcome": "replaced" if (t, y) in after else "removed",
                 "old_movie_id": old, "new_movie_id": after.get((t, y))}
                for (t, y), old in before.items() if after.get((t, y)) != old]
    assert_same_rows(report, expected)
    root = f"{feeds.shared_root(spark)}/without_withdrawn/{feeds.input_key(tables)}"
    stored = incremental.film_table(spark, raw, root).films()
    assert {(r.movie_title, r.release_year): r.movie_id for r in stored.collect()} == after
    assert stored.where(f"loaded_at <=> timestamp_ntz'{first}'").count() == 0
