"""Upload log and bucket listing: reconciliation, inventory and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PREFIX = "raw/"

#: The object that every daily load reads and every upload of the chart overwrites.
CHART_KEY = "raw/top_films_full_best_effort.csv"


def _upload_time(c: str = "upload_timestamp") -> F.Column:
    """ISO-8601 local time, with or without fractional seconds."""
    return F.to_timestamp_ntz(F.col(c))


def distinct_uploads(upload_log: DataFrame) -> DataFrame:
    """The upload log with exact repeated rows counted once."""
    return upload_log.dropDuplicates()


def reconcile_uploads(upload_log: DataFrame, landed_objects: DataFrame) -> DataFrame:
    """Per uploaded key: the latest logged upload against the listed object size.

    The latest upload per key is a partially aggregated ``max`` over
    (time, upload_id, size), so a key uploaded very many times is reduced
    before the shuffle.  The listing is joined by exact key.
    """
    ups = distinct_uploads(upload_log)
    per_key = ups.groupBy("s3_key").agg(
        F.count_distinct("upload_id").alias("uploads"),
        F.max(F.struct(_upload_time().alias("t"), F.col("upload_id"), F.col("file_size"))).alias("_last"),
    )
    listing = landed_objects.select(F.col("object_key").alias("s3_key"), F.col("size_bytes").alias("landed_size"))
    joined = per_key.join(listing, on="s3_key", how="left")
    size = F.col("_last.file_size")
    status = (F.when(F.col("landed_size").isNull(), F.lit("MISSING"))
              .when(F.col("landed_size") == size, F.lit("MATCH"))
              .otherwise(F.lit("MISMATCH")))
    return joined.select("s3_key", "uploads", F.col("_last.upload_id").alias("upload_id"),
                         size.alias("file_size"), "landed_size", status.alias("status"))


def landed_file_inventory(landed_objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Listed objects under ``prefix`` that are not folder markers, with sizes in KB."""
    key = F.col("object_key")
    return (landed_objects.where(key.startswith(prefix) & ~key.endswith("/"))
            .select("object_key", "size_bytes", (F.col("size_bytes") / 1024.0).alias("size_kb"),
                    "last_modified"))


def unlogged_landed_objects(landed_objects: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Listed files whose key no logged upload wrote."""
    keys = upload_log.select(F.col("s3_key").alias("object_key")).distinct()
    files = landed_objects.where(~F.col("object_key").endswith("/"))
    return files.join(keys, on="object_key", how="left_anti").select("object_key", "size_bytes",
                                                                       "last_modified")


def upload_volume_by_day(upload_log: DataFrame) -> DataFrame:
    """Per upload date: distinct uploads, their bytes and distinct keys.

    Each upload is first reduced to one row (exact repeats collapse), then
    counted under its own date.
    """
    ups = distinct_uploads(upload_log).select(
        F.to_date(_upload_time()).alias("upload_date"), "upload_id", "file_size", "s3_key")
    per_upload = ups.groupBy("upload_date", "upload_id").agg(F.first("file_size").alias("file_size"),
                                                              F.first("s3_key").alias("s3_key"))
    return per_upload.groupBy("upload_date").agg(
        F.count("*").alias("uploads"),
        F.sum("file_size").cast("bigint").alias("bytes"),
        F.count_distinct("s3_key").alias("keys"),
    )


def load_source_uploads(raw: DataFrame, upload_log: DataFrame, s3_key: str = CHART_KEY) -> DataFrame:
    """Per load: the upload of ``s3_key`` that it read, its age, and how many uploads nobody read before it.

    A load reads the newest upload up to its own time.  Uploads meet only the
    loads of their days, and each task counts its uploads before the shuffle.
    """
    ups = (upload_log.where(F.col("s3_key") == s3_key).groupBy("upload_id").agg(F.min(_upload_time()).alias("at"))
           .select("at", "upload_id"))
    # Windows without a partition go over one small row per load.
    in_order = Window.orderBy("loaded_at")
    loads = raw.groupBy("loaded_at").agg(F.count("*").alias("rows")).withColumn("before", F.lag("loaded_at").over(in_order))
    first_day = F.to_date(F.coalesce("before", ups.agg(F.min("at")).scalar()))
    last_day = F.to_date("loaded_at")
    days = loads.where(first_day <= last_day).select("loaded_at", "before", F.explode(F.sequence(first_day, last_day)).alias("day"))
    since = (ups.withColumn("day", F.to_date("at")).join(days, "day")
             .where("at <= loaded_at AND (before IS NULL OR at > before)")
             .groupBy("loaded_at").agg(F.count("*").alias("uploads"), F.max(F.struct("at", "upload_id")).alias("newest")))
    read = F.max("newest").over(in_order)
    age = (F.col("loaded_at") - F.col("read.at")).cast("interval second").cast("decimal(18,6)").cast("double") / 3600
    return (loads.join(since, "loaded_at", "left").withColumn("read", read)
            .select("loaded_at", "rows", "read.upload_id", F.col("read.at").alias("uploaded_at"), age.alias("age_hours"),
                    F.coalesce(F.col("uploads") - 1, F.lit(0)).alias("overwritten_unread")))


# ---------------------------------------------------------------- DuckDB oracles
# Independent DuckDB statements over ``upload_log`` and ``landed_objects`` views.

RECONCILE_UPLOADS_SQL = """
WITH u AS (SELECT DISTINCT * FROM upload_log),
last AS (SELECT s3_key, count(DISTINCT upload_id) AS uploads,
                arg_max(upload_id, (CAST(upload_timestamp AS TIMESTAMP), upload_id)) AS upload_id,
                arg_max(file_size, (CAST(upload_timestamp AS TIMESTAMP), upload_id)) AS file_size
         FROM u GROUP BY s3_key)
SELECT l.s3_key, uploads, upload_id, file_size, o.size_bytes AS landed_size,
       CASE WHEN o.size_bytes IS NULL THEN 'MISSING' WHEN o.size_bytes = file_size THEN 'MATCH'
            ELSE 'MISMATCH' END AS status
FROM last l LEFT JOIN landed_objects o ON o.object_key = l.s3_key"""

LANDED_FILE_INVENTORY_SQL = """
SELECT object_key, size_bytes, size_bytes / 1024.0 AS size_kb, last_modified FROM landed_objects
WHERE starts_with(object_key, 'raw/') AND NOT ends_with(object_key, '/')"""

UNLOGGED_LANDED_OBJECTS_SQL = """
SELECT object_key, size_bytes, last_modified FROM landed_objects
WHERE NOT ends_with(object_key, '/') AND object_key NOT IN (SELECT s3_key FROM upload_log)"""

UPLOAD_VOLUME_BY_DAY_SQL = """
WITH u AS (SELECT DISTINCT * FROM upload_log)
SELECT CAST(CAST(upload_timestamp AS TIMESTAMP) AS DATE) AS upload_date, count(DISTINCT upload_id) AS uploads,
       CAST(sum(file_size) AS BIGINT) AS bytes, count(DISTINCT s3_key) AS keys
FROM u GROUP BY 1"""

LOAD_SOURCE_UPLOADS_SQL = f"""
WITH ups AS (SELECT DISTINCT upload_id, CAST(upload_timestamp AS TIMESTAMP) AS uploaded FROM upload_log
             WHERE s3_key = '{CHART_KEY}'),
loads AS (SELECT loaded_at, count(*) AS n, lag(loaded_at) OVER (ORDER BY loaded_at) AS before
          FROM film_feed GROUP BY loaded_at),
met AS (SELECT loaded_at, n, max({{'t': uploaded, 'id': upload_id}}) AS newest,
               count(*) FILTER (WHERE uploaded > coalesce(before, TIMESTAMP '0001-01-01')) AS since
        FROM loads LEFT JOIN ups ON uploaded <= loaded_at GROUP BY loaded_at, n)
SELECT loaded_at, n AS "rows", newest.id AS upload_id, newest.t AS uploaded_at,
       (epoch_us(loaded_at) - epoch_us(newest.t)) / 3600e6 AS age_hours, greatest(since - 1, 0) AS overwritten_unread
FROM met"""
