"""Streams, merges and refreshes give the batch result whatever the stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.jobs import feeds, streams
from marquee.plans import build, ingest, profiling, staging
from marquee.plans.incremental import incremental_upsert
from marquee.sources.feed import FEED_LINES_SCHEMA, RAW_SCHEMA
from marquee.streaming import feed_streams as fs


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_into_files(df, folder, parts):
    """Write ``df`` as several files so that a stream sees several batches."""
    df.repartition(parts).write.parquet(folder)


def test_stream_cleaned_and_volume_survive_restart(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "film_feed.parquet"))
    src = f"{scratch}/src"
    _split_into_files(raw, src, 4)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    assert len(files) >= 2
    stream = fs.read_stream(spark, src, RAW_SCHEMA, "*.parquet", max_files_per_trigger=1)
    fs.stream_cleaned(stream, f"{scratch}/cleaned", f"{scratch}/ck_cleaned")
    fs.stream_cleaned(stream, f"{scratch}/cleaned", f"{scratch}/ck_cleaned")
    got = fs.cleaned_films(spark, f"{scratch}/cleaned").drop("dbt_updated_at")
    _same(got, staging.stg_movies_cleaned(raw).drop("dbt_updated_at"))
    fs.stream_load_volume(stream, f"{scratch}/vol", f"{scratch}/ck_vol")
    got = fs.latest_result(spark, f"{scratch}/vol", None)
    _same(got, profiling.load_volume_by_day(raw).select("load_date", "rows"))


def test_stream_ingest_matches_batch(spark, sf001, scratch):
    lines = spark.read.parquet(os.path.join(sf001, "feed_lines.parquet"))
    src = f"{scratch}/lines"
    _split_into_files(lines, src, 3)
    stream = fs.read_stream(spark, src, FEED_LINES_SCHEMA, "*.parquet", max_files_per_trigger=1)
    fs.stream_ingest(stream, f"{scratch}/raw", f"{scratch}/rej", f"{scratch}/ck")
    fs.stream_ingest(stream, f"{scratch}/raw", f"{scratch}/rej", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/raw").drop("loaded_at")
    _same(got, ingest.ingest_feed_lines(lines).drop("loaded_at"))
    _same(spark.read.parquet(f"{scratch}/rej"), ingest.feed_line_rejects(lines))


def test_incremental_upsert_resumes_and_equals_rebuild(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "film_feed.parquet"))
    table = f"{scratch}/cleaned"
    incremental_upsert(spark, raw, table, most_loads=50)
    incremental_upsert(spark, raw, table, most_loads=60)
    final = incremental_upsert(spark, raw, table).drop("dbt_updated_at")
    _same(final, staging.stg_movies_cleaned(raw).drop("dbt_updated_at"))
    again = incremental_upsert(spark, raw, table).drop("dbt_updated_at")
    _same(again, final)


def test_refresh_resumes_after_stop(spark, sf0001, scratch):
    lines = spark.read.parquet(os.path.join(sf0001, "feed_lines.parquet"))
    with pytest.raises(build.Stopped):
        build.daily_star_refresh(spark, lines, f"{scratch}/a", run_key="run1", stop_after=6)
    assert build.unfinished_runs(spark, f"{scratch}/a") == ["run1"]
    resumed = build.resume_star_refresh(spark, lines, f"{scratch}/a")
    assert build.unfinished_runs(spark, f"{scratch}/a") == []
    fresh = build.daily_star_refresh(spark, lines, f"{scratch}/b", run_key="run2")
    _same(resumed, fresh)
    counts = {r.relation: r.row_count for r in fresh.collect()}
    assert counts["raw"] + counts["rejected"] == ingest.data_lines(lines).count()
    assert len(counts) == 18

    def table(root, key, name):
        pub = build.Publisher(spark, root, key)
        return spark.read.parquet(pub.version_path(name))

    for name in ["dim_actors", "bridge_movie_director", "fact_movie_performance", "data_test_results"]:
        a = table(f"{scratch}/a", "run1", name)
        b = table(f"{scratch}/b", "run2", name)
        audit = [c for c in a.columns if c.endswith("_at") and c != "loaded_at"]
        _same(a.drop(*audit), b.drop(*audit))
    raw_a = table(f"{scratch}/a", "run1", "raw")
    assert raw_a.select(F.countDistinct("loaded_at")).first()[0] == 1


def _cleaned_keys(df):
    return {(r.movie_title, r.release_year, r.movie_id) for r in df.collect()}


def test_registered_merge_takes_up_late_loads(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "film_feed.parquet"))
    film = raw.where("rank is not null and title is not null and year is not null").limit(1)

    def load(rank, title, at):
        return film.select(*[F.lit(rank).alias(c) if c == "rank" else F.lit(title).alias(c) if c == "title" else
                             F.lit(2000).cast("long").alias(c) if c == "year" else
                             F.lit(at).cast("timestamp_ntz").alias(c) if c == "loaded_at" else F.col(c)
                             for c in film.columns])

    def call():
        return _cleaned_keys(feeds.incremental_feed_upsert(spark, scratch))

    # The second load falls into an hour that some time zones skip.
    path = f"{scratch}/film_feed.parquet"
    load(5, "A", "2024-03-01 06:00").write.parquet(path)
    load(9, "B", "2024-03-10 02:30").write.mode("append").parquet(path)
    assert call() == {("A", 2000, 5), ("B", 2000, 9)}
    load(3, "A", "2024-03-11 06:00").write.mode("append").parquet(path)
    load(4, "C", "2024-02-01 06:00").write.mode("append").parquet(path)
    load(8, "B", "2024-03-10 02:30").write.mode("append").parquet(path)
    assert call() == {("A", 2000, 3), ("B", 2000, 8), ("C", 2000, 4)}
    assert call() == {("A", 2000, 3), ("B", 2000, 8), ("C", 2000, 4)}


def test_registered_streams_read_folders_and_go_on(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "film_feed.parquet"))
    lines = spark.read.parquet(os.path.join(sf0001, "feed_lines.parquet"))
    early = F.col("loaded_at") < F.lit("2024-03-01").cast("timestamp_ntz")
    for part, some in ((early, F.col("line_no") % 2 == 0), (~early, F.col("line_no") % 2 == 1)):
        raw.where(part).write.mode("append").parquet(f"{scratch}/film_feed.parquet")
        lines.where(some).write.mode("append").parquet(f"{scratch}/feed_lines.parquet")
        films = spark.read.parquet(f"{scratch}/film_feed.parquet")
        _same(streams.stream_feed_to_cleaned(spark, scratch).drop("dbt_updated_at"),
              staging.stg_movies_cleaned(films).drop("dbt_updated_at"))
        _same(streams.stream_load_volume_by_day(spark, scratch),
              profiling.load_volume_by_day(films).select("load_date", "rows"))
        _same(streams.stream_ingest_feed_lines(spark, scratch).drop("loaded_at"),
              ingest.ingest_feed_lines(spark.read.parquet(f"{scratch}/feed_lines.parquet")).drop("loaded_at"))
