"""Merging daily loads into a persistent cleaned film table, and taking loads out again.

A load is all raw rows that share one ``loaded_at``.  The films are stored by
hash bucket of their title and year.  Every change writes a new version folder
that holds only the buckets it touches, and then a list that says which folder
holds each bucket now.  The version counts once this list is complete, so a
stopped run leaves the previous version in force and the next one starts with
the loads that are missing, whatever their stamps.  Beside the films a version
lists the loads it holds with their number of raw rows, and the withdrawn ones;
a load that has gained rows since is merged again, which changes nothing but
for those rows.

Merge rule: a new (title, year) key is inserted; an existing row is replaced
only by a row of strictly lower rank.  The merge is a union of the touched
buckets and the new rows followed by a partially aggregated keep-best group-by,
with the present row first among equal ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import strip_marker
from marquee.operators.cleaning import keep_best, require
from marquee.plans import staging
from marquee.sources.storage import new_run_id
from marquee.sources.tables import SUCCESS_MARKER, list_dirs, path_exists

STATE_COLUMNS = [c for c in staging.CLEANED_COLUMNS if c != "dbt_updated_at"]

#: Buckets of a new table.  A load much smaller than the table rewrites few of them if there are many more
#: buckets than films in a load; each should still hold some hundred megabytes.
BUCKETS = 64

LOADS = "loaded_at timestamp_ntz, rows long"
LAYOUT = "bucket int, folder string, buckets int"


def merge_rows(current: DataFrame | None, raw: DataFrame) -> DataFrame:
    """The table after merging raw rows of one or more loads into ``current``."""
    incoming, keys = staging.normalized(raw), staging.DEDUP_KEYS
    if current is None:
        return keep_best(incoming, keys, ["movie_id"]).select(*STATE_COLUMNS)
    union = (current.select(*STATE_COLUMNS).withColumn("_new", F.lit(0))
             .unionByName(incoming.select(*STATE_COLUMNS).withColumn("_new", F.lit(1))))
    rest = [c for c in STATE_COLUMNS if c not in [*keys, "movie_id"]]
    return keep_best(union.select(*keys, "movie_id", "_new", *rest), keys, ["movie_id", "_new"]).select(*STATE_COLUMNS)


def newest_version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest complete version; the list of buckets is written last."""
    done = [v for v in list_dirs(spark, table_path) if path_exists(spark, f"{table_path}/{v}/layout/{SUCCESS_MARKER}")]
    return f"{table_path}/{done[-1]}" if done else None


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*staging.DEDUP_KEYS), F.lit(buckets)).cast("int")


class FilmTable:
    """The newest version of a film table stored by bucket, and the way to write the next one."""

    def __init__(self, spark: SparkSession, path: str, schema, buckets: int = BUCKETS):
        self.spark, self.path, self.schema = spark, path, schema
        version = newest_version(spark, path)
        self.exists = version is not None
        # One row per bucket, so the layout is small whatever the table holds.
        layout = spark.read.schema(LAYOUT).parquet(f"{version}/layout").collect() if version else []
        self.folders = {r.bucket: r.folder for r in layout}
        self.buckets = layout[0].buckets if layout else buckets
        self.loads = self._listed(version, "loads")
        self.withdrawn = self._listed(version, "withdrawn")

    def _listed(self, version: str | None, name: str) -> DataFrame:
        return self.spark.read.schema(LOADS).parquet(f"{version}/{name}") if version else self.spark.createDataFrame([], LOADS)

    def films(self, only: set[int] | None = None) -> DataFrame:
        """All films, or those of the buckets in ``only``; no other bucket is read."""
        paths = [folder for bucket, folder in sorted(self.folders.items()) if only is None or bucket in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def touched(self, keys: DataFrame) -> set[int]:
        """Buckets in which films with these titles and years lie; at most ``buckets`` numbers."""
        return {r.bucket for r in keys.select(_bucket(self.buckets).alias("bucket")).distinct().collect()}

    def commit(self, version: str, films: DataFrame, touched: set[int], loads: DataFrame, withdrawn: DataFrame) -> FilmTable:
        """Store ``films`` in place of the ``touched`` buckets, with the lists of loads, as a new version."""
        new = f"{self.path}/{version}"
        loads.write.parquet(f"{new}/loads")
        withdrawn.write.parquet(f"{new}/withdrawn")
        (films.withColumn("bucket", _bucket(self.buckets)).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{new}/films"))
        written = {int(d.split("=")[1]): f"{new}/films/{d}" for d in list_dirs(self.spark, f"{new}/films") if "=" in d}
        folders = {b: f for b, f in self.folders.items() if b not in touched} | written
        self.spark.createDataFrame([(b, f, self.buckets) for b, f in folders.items()], LAYOUT).coalesce(1).write.parquet(f"{new}/layout")
        return FilmTable(self.spark, self.path, self.schema, self.buckets)


def film_table(spark: SparkSession, raw: DataFrame, table_path: str, buckets: int = BUCKETS) -> FilmTable:
    """The film table under ``table_path`` for loads like ``raw``; ``buckets`` counts for a new table only."""
    return FilmTable(spark, table_path, staging.normalized(raw).select(*STATE_COLUMNS).schema, buckets)


def _of_loads(rows: DataFrame, loads: DataFrame, how: str) -> DataFrame:
    return rows.join(loads, rows["loaded_at"].eqNullSafe(loads["loaded_at"]), how)


def incremental_upsert(spark: SparkSession, raw: DataFrame, table_path: str, most_loads: int | None = None,
                       buckets: int = BUCKETS) -> DataFrame:
    """Merge every load that the table under ``table_path`` lacks; return the table.

    Withdrawn loads stay out.  ``most_loads`` merges at most so many loads in
    this call, the earliest first.
    """
    table = film_table(spark, raw, table_path, buckets)
    held = table.loads
    loads = _of_loads(raw.groupBy("loaded_at").agg(F.count("*").alias("rows")), table.withdrawn, "left_anti")
    loads = loads.join(held, loads["loaded_at"].eqNullSafe(held["loaded_at"]) & (loads["rows"] == held["rows"]), "left_anti")
    if most_loads is not None:
        loads = loads.orderBy("loaded_at").limit(most_loads)
    if not table.exists or loads.limit(1).count():
        # Merging needs the same loads that the version lists, so the list is written first and read back.
        version = new_run_id()
        loads.write.parquet(f"{table_path}/{version}/new_loads")
        new = spark.read.schema(LOADS).parquet(f"{table_path}/{version}/new_loads")
        rows = _of_loads(raw, new, "left_semi")
        touched = table.touched(staging.film_keys(rows)) if table.folders else set()
        films = merge_rows(table.films(touched) if touched else None, rows)
        table = table.commit(version, films, touched, _of_loads(held, new, "left_anti").unionByName(new), table.withdrawn)
    return table.films().withColumn("dbt_updated_at", F.current_timestamp()).select(*staging.CLEANED_COLUMNS)


def withdraw_load(spark: SparkSession, raw: DataFrame, table_path: str, load: DataFrame) -> DataFrame:
    """Take a load out of the table under ``table_path`` and keep it out of later merges; return the table.

    ``load`` is one row (loaded_at).  Films whose kept row came from it fall
    back to the best row of the other loads that the table holds, or go; only
    their buckets are written.  A load that ``raw`` lacks or that was withdrawn
    before changes nothing.
    """
    table = film_table(spark, raw, table_path)
    new = _of_loads(_of_loads(raw, load, "left_semi").groupBy("loaded_at").agg(F.count("*").alias("rows")),
                    table.withdrawn, "left_anti")
    if new.limit(1).count():
        lost = _of_loads(table.films(), load, "left_semi").select(*staging.DEDUP_KEYS)
        touched = table.touched(lost)
        others = _of_loads(table.loads, load, "left_anti")
        best = merge_rows(None, _of_loads(raw, others, "left_semi")).join(lost, staging.DEDUP_KEYS, "left_semi")
        films = _of_loads(table.films(touched), load, "left_anti").unionByName(best.select(*STATE_COLUMNS))
        table = table.commit(new_run_id(), films, touched, others, table.withdrawn.unionByName(new))
    return table.films().withColumn("dbt_updated_at", F.current_timestamp()).select(*staging.CLEANED_COLUMNS)


def withdrawal_report(raw: DataFrame, load: DataFrame) -> DataFrame:
    """Films that withdrawing ``load`` removes or gives another rank, with the rank before and after.

    One pass: each film keeps its lowest rank over all rows and over those of
    the other loads.
    """
    marked = raw.join(F.broadcast(load.select(F.col("loaded_at").alias("_out"))),
                      F.col("loaded_at").eqNullSafe(F.col("_out")), "left").withColumn("_stays", F.col("_out").isNull())
    ranks = (require(marked, staging.REQUIRED)
             .select(strip_marker("title").alias("movie_title"), F.col("year").alias("release_year"), "rank", "_stays")
             .groupBy(*staging.DEDUP_KEYS).agg(F.min("rank").alias("old_movie_id"),
                                               F.min(F.when(F.col("_stays"), F.col("rank"))).alias("new_movie_id")))
    gone = F.col("new_movie_id").isNull()
    return ranks.where(~F.col("old_movie_id").eqNullSafe(F.col("new_movie_id"))).select(
        *staging.DEDUP_KEYS, F.when(gone, "removed").otherwise("replaced").alias("outcome"), "old_movie_id", "new_movie_id")
