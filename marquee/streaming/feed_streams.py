"""Structured Streaming over the chart feed.

Three continuous jobs:

* ``stream_ingest`` parses landed lines as they arrive and appends accepted
  rows to the raw table and rejected lines to the quarantine.  Both sinks are
  Spark's file sink, whose commit log gives exactly-once output across
  restarts; the source offsets live in the query checkpoint.
* ``stream_cleaned`` keeps the cleaned, deduplicated film table up to date.
  The keep-best rule is a streaming aggregation (a ``min`` over a struct led
  by the rank) whose per-key state lives in the state store; no watermark is
  set, because a late row must still win if its rank is lower.
* ``stream_load_volume`` keeps per-date row counts, late rows included.

Each batch of an aggregating stream is published as a new table version named
by the batch id; a batch replayed after a restart finds its version already
committed and skips the write, so output is idempotent.  The cleaned films
publish only the keys that a batch has changed, and readers keep the best row
of each key; the counts, one row per date, are published in full.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import keep_best
from marquee.plans import ingest, staging
from marquee.sources.csv_lines import parse_lines
from marquee.sources.tables import committed_versions, is_dir, latest_version_path


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """Table ``name`` as a stream, whether it is stored as one file or as a folder of part files."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_dir(spark, path):
        return read_stream(spark, path, schema)
    return read_stream(spark, tables_dir, schema, f"{name}.parquet")


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _publish_batch(table_path: str):
    """A foreachBatch sink writing each batch's result as version ``b<batch id>``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prefix = f"b{batch_id:012d}"
        if any(v.startswith(prefix) for v in committed_versions(spark, table_path)):
            return
        batch.write.mode("errorifexists").parquet(f"{table_path}/{prefix}-{uuid.uuid4().hex[:8]}")
    return sink


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_ingest(lines: DataFrame, raw_path: str, rejects_path: str, checkpoint: str) -> None:
    """Append parsed lines to the raw table and the quarantine until the source is drained."""
    parsed = parse_lines(ingest.data_lines(lines))
    accepted = ingest.accepted_rows(parsed, None)
    rejected = ingest.rejected_lines(parsed)
    _run(accepted.writeStream.format("parquet").option("path", raw_path).outputMode("append"),
         f"{checkpoint}/raw")
    _run(rejected.writeStream.format("parquet").option("path", rejects_path).outputMode("append"),
         f"{checkpoint}/rejects")


def stream_cleaned(raw: DataFrame, table_path: str, checkpoint: str, run_ts=None) -> None:
    """Maintain the cleaned films from a stream of raw rows."""
    best = keep_best(staging.normalized(raw), staging.DEDUP_KEYS, ["movie_id"])
    out = best.withColumn("dbt_updated_at", staging.run_timestamp(run_ts)).select(*staging.CLEANED_COLUMNS)
    _run(out.writeStream.outputMode("update").foreachBatch(_publish_batch(table_path)), checkpoint)


def cleaned_films(spark: SparkSession, table_path: str) -> DataFrame:
    """The cleaned films that a stream has published so far."""
    versions = [f"{table_path}/{v}" for v in committed_versions(spark, table_path)]
    if not versions:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in staging.CLEANED_COLUMNS))
    return keep_best(spark.read.parquet(*versions), staging.DEDUP_KEYS, ["movie_id"]).select(*staging.CLEANED_COLUMNS)


def stream_load_volume(raw: DataFrame, table_path: str, checkpoint: str) -> None:
    counts = raw.groupBy(F.to_date("loaded_at").alias("load_date")).agg(F.count("*").alias("rows"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_publish_batch(table_path)), checkpoint)


def latest_result(spark: SparkSession, table_path: str, schema) -> DataFrame:
    path = latest_version_path(spark, table_path)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)

