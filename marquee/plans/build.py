"""The nightly build and the daily refresh, with resumable, all-or-nothing publishing.

A run is identified by a run key.  Its manifest (the run timestamp shared by
every audit column, and the load time of the raw rows) is written once, before
any table; a rerun with the same key reads it back, so a resumed run stamps
exactly what an uninterrupted one would.  Every table of the run is published
as a version named after the run key: a version whose write finished is
reused by a rerun, a version that was cut off is never read and is written
again under a fresh attempt name.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import ingest, quality, star
from marquee.sources.storage import cut_lineage, new_run_id
from marquee.sources.tables import committed_versions, list_dirs, publish_view

RUNS = "_runs"


class Stopped(RuntimeError):
    """Raised when a run is told to stop after a number of published tables."""


def _manifest_path(root: str, run_key: str) -> str:
    return f"{root.rstrip('/')}/{RUNS}/{run_key}"


def open_run(spark: SparkSession, root: str, run_key: str, run_ts: datetime | None = None) -> datetime:
    """The run timestamp of ``run_key``: read from its manifest, or fixed now and recorded."""
    base = _manifest_path(root, run_key)
    for v in committed_versions(spark, base):
        return spark.read.parquet(f"{base}/{v}").first()["run_ts"]
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    (spark.createDataFrame([(run_ts,)], "run_ts timestamp_ntz").coalesce(1)
     .write.mode("errorifexists").parquet(f"{base}/{uuid.uuid4().hex}"))
    return open_run(spark, root, run_key)


def finish_run(spark: SparkSession, root: str, run_key: str) -> None:
    spark.createDataFrame([(run_key,)], "run_key string").coalesce(1).write.mode("errorifexists").parquet(
        f"{_manifest_path(root, run_key)}-done/{uuid.uuid4().hex}")


def unfinished_runs(spark: SparkSession, root: str) -> list[str]:
    """Run keys that opened a manifest but never finished, oldest first."""
    names = list_dirs(spark, f"{root.rstrip('/')}/{RUNS}")
    done = {n[: -len("-done")] for n in names if n.endswith("-done")}
    return [n for n in names if not n.endswith("-done") and n not in done
            and committed_versions(spark, f"{root.rstrip('/')}/{RUNS}/{n}")]


class Publisher:
    """Publishes the tables of one run, reusing any version a stopped attempt finished."""

    def __init__(self, spark: SparkSession, root: str, run_key: str, stop_after: int | None = None):
        self.spark, self.root, self.run_key = spark, root.rstrip("/"), run_key
        self.stop_after = stop_after
        self.published = 0
        self.paths: dict[str, str] = {}

    def version_path(self, name: str) -> str | None:
        table = f"{self.root}/{name}"
        mine = [v for v in committed_versions(self.spark, table) if v.startswith(self.run_key + "~")]
        return f"{table}/{mine[-1]}" if mine else None

    def table(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        path = self.version_path(name)
        if path is None:
            if self.stop_after is not None and self.published >= self.stop_after:
                raise Stopped(f"stopped before publishing {name}")
            path = f"{self.root}/{name}/{self.run_key}~{uuid.uuid4().hex[:8]}"
            out = df.sortWithinPartitions(*sort_by) if sort_by else df
            out.write.mode("errorifexists").parquet(path)
            self.published += 1
        self.paths[name] = path
        return self.spark.read.parquet(path)

    def view(self, name: str, df: DataFrame) -> DataFrame:
        """Register a staging relation as a view over rows stored once for this run."""
        return publish_view(cut_lineage(df), name)


def build_star_schema(raw: DataFrame, pub: Publisher, run_ts: datetime,
                      expected_rows: int = quality.DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """Build, publish and test all sixteen models; returns one row count per relation.

    Staging relations become views, marts become tables (dimensions first,
    then bridges and the fact), and the 97 data tests run last against the
    published tables.  Test failures are stored, not raised, and never
    unpublish a mart.
    """
    def store(name: str, df: DataFrame) -> DataFrame:
        if name in star.STAGING:
            return pub.view(name, df)
        return pub.table(name, df, star.SORT_KEYS.get(name))

    tables = star.build(raw, run_ts=run_ts, expected_rows=expected_rows, store=store)
    tests = dict(tables)
    tests["film_feed"] = raw
    pub.table("data_test_results", quality.run_data_tests(tests, expected_rows))
    counts = None
    for i, name in enumerate(star.ALL_RELATIONS):
        part = tables[name].agg(F.count("*").alias("row_count")).select(
            F.lit(i).alias("_i"), F.lit(name).alias("relation"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts.orderBy("_i").drop("_i")


def daily_star_refresh(spark: SparkSession, lines: DataFrame, root: str, run_key: str | None = None,
                       expected_rows: int = quality.DEFAULT_EXPECTED_ROWS,
                       stop_after: int | None = None) -> DataFrame:
    """Load landed lines into the raw table, then rebuild staging, marts and tests.

    Rerunning with the same ``run_key`` after a stop completes the run:
    finished tables are reused and the rest are written whole.
    """
    run_key = run_key or new_run_id()
    run_ts = open_run(spark, root, run_key)
    pub = Publisher(spark, root, run_key, stop_after=stop_after)
    parsed = ingest.parsed_lines(lines)
    raw = pub.table("raw", ingest.accepted_rows(parsed, run_ts))
    rejects = pub.table("raw_rejects", ingest.rejected_lines(parsed))
    counts = build_star_schema(raw, pub, run_ts, expected_rows)
    extra = (raw.agg(F.count("*").alias("row_count")).select(F.lit("raw").alias("relation"), "row_count")
             .unionByName(rejects.agg(F.count("*").alias("row_count"))
                          .select(F.lit("rejected").alias("relation"), "row_count")))
    result = pub.table("refresh_counts", counts.unionByName(extra))
    finish_run(spark, root, run_key)
    return result


def resume_star_refresh(spark: SparkSession, lines: DataFrame, root: str,
                        expected_rows: int = quality.DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """Complete the newest refresh under ``root`` that stopped part way, or run a new one."""
    pending = unfinished_runs(spark, root)
    return daily_star_refresh(spark, lines, root, run_key=pending[-1] if pending else None,
                              expected_rows=expected_rows)

