"""Schemas and readers for the chart's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The typed raw chart table: 14 chart fields by position, then the load time.
RAW_FIELDS = [
    ("rank", T.LongType()),
    ("title", T.StringType()),
    ("year", T.LongType()),
    ("genres", T.StringType()),
    ("director", T.StringType()),
    ("main_actors", T.StringType()),
    ("country", T.StringType()),
    ("imdb_rating", T.DoubleType()),
    ("rotten_tomatoes_pct", T.LongType()),
    ("runtime_mins", T.LongType()),
    ("language", T.StringType()),
    ("oscars_won", T.LongType()),
    ("box_office_millions", T.DoubleType()),
    ("metacritic_score", T.LongType()),
]
RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_FIELDS]
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)
CHART_COLUMNS = [n for n, _ in RAW_FIELDS]
LIST_COLUMNS = ["genres", "director", "main_actors", "country", "language"]

# Header line of a landed chart CSV file, in field order.
CHART_HEADER = ("Rank,Title,Year,Genre(s),Director,Main Actor(s),Country,IMDb Rating,"
                "Rotten Tomatoes %,Runtime (mins),Language,Oscars Won,Box Office ($M),"
                "Metacritic Score")

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def film_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "film_feed")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "feed_lines")


def upload_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "upload_log")


def landed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "landed_objects")
