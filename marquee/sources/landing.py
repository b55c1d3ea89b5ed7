"""Landing a table as header-bearing CSV, reconciling it and listing landed files.

The CSV text of each row is built with built-in expressions (quoting a field
only when it holds a comma, a quote or outer spaces, doubling inner quotes,
NULL as an empty field) and written by every task in parallel.  Each part
file starts with the header line.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.feed import CHART_COLUMNS, CHART_HEADER
from marquee.sources.tables import path_exists

FIXED_NAME = "raw/top_films_full_best_effort.csv"
TIMESTAMPED_NAME = "raw/top_films_{ts}.csv"

# Separator and quote characters handed to Spark's CSV writer.  The line is
# already CSV text, so the writer must neither split nor quote it; control
# characters that never occur in chart text keep it untouched.
_WRITER_SEP = "\u001f"
_WRITER_QUOTE = "\u001e"


def csv_field(c: Column, data_type: T.DataType) -> Column:
    """CSV text of one value."""
    if isinstance(data_type, T.StringType):
        needs_quotes = c.contains(",") | c.contains('"') | c.startswith(" ") | c.endswith(" ")
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(needs_quotes, quoted).otherwise(c)
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        plain = c.cast("string")
        text = F.when(plain.contains("E"), _spelled_out(plain)).otherwise(plain)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def _spelled_out(number: Column) -> Column:
    """A number in E notation, such as ``-1.5E-20``, with all its digits."""
    digits = F.regexp_replace(F.regexp_extract(number, r"([\d.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(number, r"E(.+)$", 1).try_cast("int")
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    large = F.concat_ws(".", F.substr(whole, F.lit(1), power + 1), F.nullif(F.substr(whole, power + 2, F.length(whole)), F.lit("")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.concat(F.regexp_extract(number, "^-?", 0), F.when(power < 0, small).otherwise(large))


def csv_line(df: DataFrame, columns: list[str]) -> Column:
    return F.concat_ws(",", *[csv_field(F.col(c), df.schema[c].dataType) for c in columns])


def landing_location(root: str, add_timestamp: bool = False, now: datetime | None = None) -> str:
    name = FIXED_NAME
    if add_timestamp:
        name = TIMESTAMPED_NAME.format(ts=(now or datetime.now()).strftime("%Y%m%d_%H%M%S"))
    return f"{root.rstrip('/')}/{name}"


def land(df: DataFrame, root: str, add_timestamp: bool = False, header: str = CHART_HEADER,
         columns: list[str] | None = None) -> str:
    """Write ``df`` as CSV files with ``header`` and return the location.

    The location must not exist yet; nothing already landed is replaced.
    """
    location = landing_location(root, add_timestamp)
    cols = columns or CHART_COLUMNS
    (df.select(csv_line(df, cols).alias(header))
       .write.mode("errorifexists")
       .option("header", True)
       .option("sep", _WRITER_SEP)
       .option("quote", _WRITER_QUOTE)
       .option("escapeQuotes", False)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(location))
    return location


def landed_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every physical line of the landed files, with the file it came from."""
    return spark.read.text(location).select(F.col("_metadata.file_path").alias("file_path"),
                                             F.col("value").alias("line"))


def reconcile(source: DataFrame, spark: SparkSession, location: str, header: str = CHART_HEADER) -> DataFrame:
    """One row comparing source rows with landed data rows; a mismatch is reported, not raised."""
    src = source.agg(F.count("*").alias("source_rows"))
    landed = landed_lines(spark, location).where(F.col("line") != header).agg(F.count("*").alias("landed_rows"))
    return (src.select(F.lit(location).alias("location"), "source_rows",
                       landed.select("landed_rows").scalar().alias("landed_rows"))
            .withColumn("status", F.when(F.col("source_rows") == F.col("landed_rows"), F.lit("MATCH"))
                        .otherwise(F.lit("MISMATCH"))))


INVENTORY_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("size_kb", T.DoubleType()),
    T.StructField("last_modified", T.TimestampType()),
])


def file_inventory(spark: SparkSession, prefix: str) -> DataFrame:
    """Files under ``prefix`` (recursively) with sizes; empty when nothing is there.

    Only file metadata is read: the content column of the binary file source
    is pruned away.
    """
    if not path_exists(spark, prefix):
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(prefix)
             .select("path", "length", "modificationTime"))
    return files.select(F.col("path").alias("object_key"), F.col("length").alias("size_bytes"),
                        (F.col("length") / 1024.0).alias("size_kb"),
                        F.col("modificationTime").alias("last_modified"))
