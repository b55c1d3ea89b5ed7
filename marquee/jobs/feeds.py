"""Jobs over the landed lines, the upload log, the bucket listing and raw profiles.

Each job takes ``(spark, tables_dir)``.  Jobs that must leave tables behind
(the raw load, its quarantine, landed CSV) write under the session's shared
storage root in a folder of their own for this run.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.star import _cleaned, _enriched, _raw
from marquee.plans import (approximate, build, golden, incremental, ingest, load_marts, matching, named_tables, network,
                           profiling, similarity, staging, uploads)
from marquee.sources import feed as sources
from marquee.sources.landing import land, reconcile
from marquee.sources.feed import RAW_SCHEMA
from marquee.sources.storage import cut_lineage, input_key, new_run_id, shared_root
from marquee.sources.tables import ensure_table, publish_table, read_table

log = logging.getLogger(__name__)


def _lines(spark, tables_dir):
    return sources.feed_lines(spark, tables_dir)


# ------------------------------------------------------------------ ingest

def load_raw_table(spark: SparkSession, lines: DataFrame, root: str, loaded_at=None) -> dict:
    """Parse ``lines``, publish the raw table and its quarantine, and audit the load.

    The parsed lines are stored once; the accepted rows, the rejects and the
    counts are all read from that stored result, so the CSV text is parsed a
    single time.  Returns the published locations and the counts.
    """
    loaded_at = loaded_at or datetime.now()
    ensure_table(spark, root, "raw", RAW_SCHEMA)
    parsed = cut_lineage(ingest.parsed_lines(lines))
    version = new_run_id()
    raw_path = publish_table(ingest.accepted_rows(parsed, loaded_at), root, "raw", version)
    rej_path = publish_table(ingest.rejected_lines(parsed), root, "raw_rejects", version)
    audit = parsed.agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                       F.count_if(F.col("reason").isNotNull()).alias("rejected")).first()
    return {"raw": raw_path, "rejects": rej_path, "accepted": int(audit["accepted"]),
            "rejected": int(audit["rejected"]), "loaded_at": loaded_at}


def ingest_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed lines into a freshly published raw table and return it."""
    root = f"{shared_root(spark)}/ingest/{input_key(tables_dir)}"
    load = load_raw_table(spark, _lines(spark, tables_dir), root)
    log.info("loaded %d rows into %s, rejected %d lines into %s", load["accepted"], load["raw"],
             load["rejected"], load["rejects"])
    return read_table(spark, root, "raw")


def feed_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that cannot load, with the first failing reason."""
    return ingest.feed_line_rejects(_lines(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded, rejected and data line counts of the landed lines."""
    return ingest.load_audit(_lines(spark, tables_dir))


def ingest_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: header validity and loaded and rejected line counts."""
    return ingest.ingest_file_summary(_lines(spark, tables_dir))


def land_feed_csv(spark: SparkSession, tables_dir: str, add_timestamp: bool = False, root: str | None = None) -> DataFrame:
    """Land the raw table as CSV under ``root``, by default a new folder, and reconcile the landed rows."""
    raw = _raw(spark, tables_dir)
    root = root or f"{shared_root(spark)}/landing/{new_run_id()}"
    location = land(raw, root, add_timestamp=add_timestamp)
    return reconcile(raw, spark, location)


# ------------------------------------------------------------------ uploads and listing

def reconcile_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each uploaded key's latest logged size against the bucket listing."""
    return uploads.reconcile_uploads(sources.upload_log(spark, tables_dir), sources.landed_objects(spark, tables_dir))


def landed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files under the landing prefix with sizes in kilobytes, folder markers left out."""
    return uploads.landed_file_inventory(sources.landed_objects(spark, tables_dir))


def unlogged_landed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files that no logged upload wrote."""
    return uploads.unlogged_landed_objects(sources.landed_objects(spark, tables_dir),
                                           sources.upload_log(spark, tables_dir))


def upload_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads, bytes and keys per upload date, each upload counted once."""
    return uploads.upload_volume_by_day(sources.upload_log(spark, tables_dir))


def load_source_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload that every daily load read, its age, and the uploads overwritten before any load read them."""
    return uploads.load_source_uploads(_raw(spark, tables_dir), sources.upload_log(spark, tables_dir))


# ------------------------------------------------------------------ profiles

def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null count, nulls, minimum, maximum and mean of each measure of the cleaned films."""
    return profiling.column_profile(_cleaned(spark, tables_dir))


def null_rates_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rate of every chart field in every daily load."""
    return profiling.null_rates_by_load(_raw(spark, tables_dir))


def load_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ranks and rows missing required fields per load date."""
    return profiling.load_volume_by_day(_raw(spark, tables_dir))


def case_variant_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director names written in more than one letter case."""
    return profiling.case_variant_directors(_cleaned(spark, tables_dir, ["director_raw"]))


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films of one year whose titles differ only by case, spacing or leftover duplicate markers."""
    return profiling.near_duplicate_titles(staging.film_keys(_raw(spark, tables_dir)))


def same_team_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of films made by almost the same people."""
    return matching.same_team_films(_cleaned(spark, tables_dir, ["director_raw", "actors_raw"]))


def misspelled_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of titles of one year that a single typing error sets apart."""
    return matching.misspelled_titles(staging.film_keys(_raw(spark, tables_dir)))


def golden_film_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per film, each field from the best of its delivered copies that has a usable value."""
    return golden.golden_film_records(_raw(spark, tables_dir))


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every film the five most similar ones by shared genres, directors and actors."""
    return similarity.similar_films(_cleaned(spark, tables_dir, similarity.TRAIT_LISTS))


def unstripped_dup_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned films whose titles still carry a duplicate marker in another form."""
    return profiling.unstripped_dup_markers(staging.film_keys(_raw(spark, tables_dir)))


def list_hygiene_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with each kind of blemish in each list field."""
    return profiling.list_hygiene_issues(_raw(spark, tables_dir))


# ------------------------------------------------------------------ approximate and graphs

def approx_distinct_people_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films and distinct actors and directors per release decade."""
    cleaned = _cleaned(spark, tables_dir, ["director_raw", "actors_raw"])
    films = staging.stg_movies_enriched(cleaned, keep=["director_raw"])
    return approximate.approx_distinct_people_by_decade(films)


def approx_rating_quantiles_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile rating per decade."""
    return approximate.approx_rating_quantiles_by_decade(_enriched(spark, tables_dir, ["imdb_rating"]))


def approx_top_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actors on at least a given share of all films, with film counts."""
    return approximate.frequent_actors(_cleaned(spark, tables_dir, ["actors_raw"]))


def actor_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the actor co-appearance graph."""
    return network.actor_collaboration_components(_cleaned(spark, tables_dir, ["director_raw", "actors_raw"]))


def person_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees of separation of every person from the busiest director."""
    return network.person_separation(_cleaned(spark, tables_dir, ["director_raw", "actors_raw"]))


# ------------------------------------------------------------------ builds

def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly transform of the raw chart table into published staging views and marts."""
    root = f"{shared_root(spark)}/star/{input_key(tables_dir)}"
    run_key = new_run_id()
    run_ts = build.open_run(spark, root, run_key)
    pub = build.Publisher(spark, root, run_key)
    result = pub.table("build_counts", build.build_star_schema(_raw(spark, tables_dir), pub, run_ts))
    build.finish_run(spark, root, run_key)
    return result


def backfill_load_marts(spark: SparkSession, tables_dir: str, from_load: datetime | None = None,
                        to_load: datetime | None = None) -> DataFrame:
    """Build the star schema of every past load, or of a range of loads, from that load's rows alone."""
    root = f"{shared_root(spark)}/load_marts/{input_key(tables_dir)}"
    return load_marts.backfill(spark, _raw(spark, tables_dir), root, from_load, to_load)


def publish_star_tables(spark: SparkSession, tables_dir: str, namespace: str = "marquee") -> DataFrame:
    """Build the star schema and let its lasting table names in ``namespace`` stand for the new build."""
    root = f"{shared_root(spark)}/named/{input_key(tables_dir)}"
    return named_tables.publish_star_tables(_raw(spark, tables_dir), root, namespace)


def daily_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed lines, then rebuild and test the star schema from them."""
    root = f"{shared_root(spark)}/refresh/{input_key(tables_dir)}"
    return build.daily_star_refresh(spark, _lines(spark, tables_dir), root)


def resume_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish the newest daily refresh of these inputs that stopped part way, or run one."""
    root = f"{shared_root(spark)}/refresh/{input_key(tables_dir)}"
    return build.resume_star_refresh(spark, _lines(spark, tables_dir), root)


def incremental_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the daily loads that the lasting film table of this input lacks; return the table."""
    root = f"{shared_root(spark)}/incremental/{input_key(tables_dir)}"
    return incremental.incremental_upsert(spark, _raw(spark, tables_dir), root)


def withdraw_load(spark: SparkSession, tables_dir: str, load: datetime | None = None) -> DataFrame:
    """Take one load, by default the earliest, out of a film table of its own; return the films that change.

    The table keeps the load out of later merges.  It is not the one of
    ``incremental_feed_upsert``, which holds all loads.
    """
    raw = _raw(spark, tables_dir)
    root = f"{shared_root(spark)}/without_withdrawn/{input_key(tables_dir)}"
    # The text of the time is the same in every time zone.
    out = (raw.agg(F.min("loaded_at").alias("loaded_at")) if load is None else
           spark.range(1).select(F.lit(load.isoformat()).cast("timestamp_ntz").alias("loaded_at")))
    incremental.incremental_upsert(spark, raw, root)
    incremental.withdraw_load(spark, raw, root, out)
    return incremental.withdrawal_report(raw, out)


def rating_drift_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily load, rating level, spread and out-of-range share of the delivered rows."""
    return profiling.rating_drift_by_load(_raw(spark, tables_dir))


def dup_marker_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per duplicate-marker form in titles, and whether cleaning removes the form."""
    return profiling.dup_marker_forms(_raw(spark, tables_dir))
