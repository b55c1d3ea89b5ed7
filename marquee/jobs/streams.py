"""Streaming jobs, each taking ``(spark, tables_dir)``.

Each call drains what has arrived in the source table (``availableNow``) and
returns the resulting table.  Progress and output lie in a folder per input
table under the shared storage root, so the next call, after a stop or after
new files have arrived, goes on where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.feed import FEED_LINES_SCHEMA, RAW_SCHEMA
from marquee.sources.storage import input_key, shared_root
from marquee.streaming import feed_streams as fs


def _state_root(spark: SparkSession, name: str, tables_dir: str) -> str:
    return f"{shared_root(spark)}/streams/{name}/{input_key(tables_dir)}"


def stream_ingest_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest landed lines as a stream into the raw table and the quarantine, then return the raw table."""
    root = _state_root(spark, "ingest", tables_dir)
    lines = fs.read_table_stream(spark, tables_dir, "feed_lines", FEED_LINES_SCHEMA)
    fs.stream_ingest(lines, f"{root}/raw", f"{root}/raw_rejects", f"{root}/_checkpoints")
    return spark.read.parquet(f"{root}/raw")


def stream_feed_to_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the cleaned films from the raw table read as a stream, then return them."""
    root = _state_root(spark, "cleaned", tables_dir)
    raw = fs.read_table_stream(spark, tables_dir, "film_feed", RAW_SCHEMA)
    fs.stream_cleaned(raw, f"{root}/stg_movies_cleaned", f"{root}/_checkpoint")
    return fs.cleaned_films(spark, f"{root}/stg_movies_cleaned")


def stream_load_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep per-date row counts of the raw table read as a stream, then return them."""
    root = _state_root(spark, "load_volume", tables_dir)
    raw = fs.read_table_stream(spark, tables_dir, "film_feed", RAW_SCHEMA)
    fs.stream_load_volume(raw, f"{root}/load_volume", f"{root}/_checkpoint")
    return fs.latest_result(spark, f"{root}/load_volume", "load_date date, rows bigint")
