"""How films change from load to load: chart positions, versions, monthly charts and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import strip_marker
from marquee.functions.tokens import split_tokens
from marquee.operators.cleaning import require
from marquee.plans.staging import DEDUP_KEYS, REQUIRED

MEASURES = ["imdb_rating", "rotten_tomatoes_pct", "metacritic_score", "runtime_mins", "oscars_won",
            "box_office_millions"]


def director_rank_stability(raw: DataFrame) -> DataFrame:
    """Per director, how the best chart position of each film moves between the loads that hold it.

    Rows are reduced to one per director, film and load before the window, so
    a window holds at most one row per load, however often a film is delivered.
    """
    named = require(raw, REQUIRED).select(
        F.explode(F.array_distinct(split_tokens("director"))).alias("director_name"),
        strip_marker("title").alias("movie_title"), F.col("year").alias("release_year"), "loaded_at", "rank")
    film = ["director_name", *DEDUP_KEYS]
    best = named.groupBy(*film, "loaded_at").agg(F.min("rank").alias("best"))
    before = F.lag("best").over(Window.partitionBy(*film).orderBy("loaded_at"))
    shift = F.col("shift")
    return best.select("director_name", (F.col("best") - before).alias("shift")).groupBy("director_name").agg(
        F.count_if(shift.isNull()).alias("films"),  # the first load of each film has nothing before it
        F.count(shift).alias("moves"),
        F.count_if(shift < 0).alias("improved"),
        F.count_if(shift > 0).alias("worsened"),
        F.count_if(shift == 0).alias("unchanged"),
        F.avg(F.abs(shift)).alias("mean_shift"),
        F.max(F.abs(shift)).alias("max_shift"))


def film_version_history(raw: DataFrame) -> DataFrame:
    """Every film's rank and measures over time, one row per version with its period of validity.

    A film's state in a load is its row of lowest rank.  A new version starts
    with each load whose state differs from the film's state in the load before.
    """
    states = (require(raw, REQUIRED)
              .select(strip_marker("title").alias("movie_title"), F.col("year").alias("release_year"), "loaded_at",
                      F.struct(F.col("rank").alias("movie_id"), *MEASURES).alias("state"))
              .groupBy(*DEDUP_KEYS, "loaded_at").agg(F.min("state").alias("state")))
    by_load = Window.partitionBy(*DEDUP_KEYS).orderBy("loaded_at")
    starts = states.withColumn("before", F.lag("state").over(by_load)).where(~F.col("state").eqNullSafe(F.col("before")))
    valid_to = F.lead("loaded_at").over(by_load)
    return starts.select(
        *DEDUP_KEYS, F.row_number().over(by_load).cast("long").alias("version"), "state.*",
        F.col("loaded_at").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def chart_months(raw: DataFrame) -> list:
    """First days of the calendar months in which any row is stamped, ascending; twelve a year at most."""
    months = raw.select(F.trunc("loaded_at", "month").alias("month")).where("month IS NOT NULL").distinct()
    return sorted(r.month for r in months.collect())


def monthly_box_office_chart(versions: DataFrame, months: list, size: int = 100) -> DataFrame:
    """The ``size`` films of highest box office as known at the end of each of ``months``, ties included.

    A version stands in every chart from its month to the one before its
    successor's.  It is copied to these months where it is stored, and each task
    keeps its own leaders of a month only, so the exchange carries about
    ``size`` rows per task and month, however many films there are.
    """
    box = F.col("box_office_millions")
    chart = F.array(*[F.struct(F.lit(i).alias("nth"), F.lit(m).alias("month")) for i, m in enumerate(months)])
    if not months:
        chart = chart.cast("array<struct<nth:int,month:date>>")
    first, successor = F.trunc("valid_from", "month"), F.trunc("valid_to", "month")
    valid = F.filter(chart, lambda m: (m["month"] >= first) & (successor.isNull() | (m["month"] < successor)))
    position = F.rank().over(Window.partitionBy("month").orderBy(F.desc("box_office_millions")))
    leaders = (versions.where(box.isNotNull() & ~F.isnan(box))
               .select(*DEDUP_KEYS, "movie_id", "box_office_millions", F.inline(valid))
               .withColumn("position", position).where(F.col("position") <= size))
    before = F.lag(F.struct("nth", "position")).over(Window.partitionBy(*DEDUP_KEYS).orderBy("nth"))
    return leaders.withColumn("before", before).select(
        "month", F.col("position").cast("long").alias("position"), *DEDUP_KEYS, "movie_id", "box_office_millions",
        F.when(F.col("before.nth") == F.col("nth") - 1, F.col("before.position")).cast("long").alias("previous_position"))


def arrivals(journal: DataFrame) -> DataFrame:
    """Each arrival once, with ``days_late``: by how much its load stamp precedes its delivery, else NULL."""
    once = (journal.groupBy("arrival_id").agg(F.min(F.struct("loaded_at", "delivered_at", "rank")).alias("a"))
            .select("arrival_id", "a.*"))
    seconds = (F.col("delivered_at") - F.col("loaded_at")).cast("interval second").cast("decimal(18,6)").cast("double")
    return once.withColumn("days_late", F.when(F.col("loaded_at") < F.col("delivered_at"), seconds / 86400))


def late_rows(arrived: DataFrame) -> DataFrame:
    """The arrivals stamped with an earlier time than that of the load that brought them."""
    return arrived.where(F.col("days_late").isNotNull())


def late_row_report(arrived: DataFrame) -> DataFrame:
    """Per stamped date with late rows: all rows, late rows, and how many days late they are."""
    late = F.col("days_late")
    return (arrived.groupBy(F.to_date("loaded_at").alias("load_date"))
            .agg(F.count("*").alias("rows"), F.count(late).alias("late_rows"), F.avg(late).alias("mean_days_late"),
                 F.max(late).alias("max_days_late"))
            .where("late_rows > 0"))


# ---------------------------------------------------------------- DuckDB statements of the same results

DIRECTOR_RANK_STABILITY_SQL = r"""
WITH named AS (
  SELECT DISTINCT trim(regexp_replace(title, ' \(dup[0-9]*\)', '', 'g')) AS t, year, loaded_at, rank,
         unnest(list_transform(string_split(director, '|'), lambda x: trim(x))) AS director_name
  FROM film_feed WHERE rank IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL),
best AS (SELECT director_name, t, year, loaded_at, min(rank) AS best FROM named WHERE director_name <> '' GROUP BY ALL),
moved AS (SELECT *, best - lag(best) OVER (PARTITION BY director_name, t, year ORDER BY loaded_at) AS shift FROM best)
SELECT director_name, count(DISTINCT (t, year)) AS films, count(shift) AS moves,
       count(*) FILTER (WHERE shift < 0) AS improved, count(*) FILTER (WHERE shift > 0) AS worsened,
       count(*) FILTER (WHERE shift = 0) AS unchanged, avg(abs(shift)) AS mean_shift, max(abs(shift)) AS max_shift
FROM moved GROUP BY director_name"""

FILM_VERSION_HISTORY_SQL = r"""
WITH ranked AS (
  SELECT trim(regexp_replace(title, ' \(dup[0-9]*\)', '', 'g')) AS movie_title, year AS release_year, loaded_at,
         rank AS movie_id, imdb_rating, rotten_tomatoes_pct, metacritic_score, runtime_mins, oscars_won,
         box_office_millions,
         row_number() OVER (PARTITION BY movie_title, release_year, loaded_at
           ORDER BY rank, imdb_rating NULLS FIRST, rotten_tomatoes_pct NULLS FIRST, metacritic_score NULLS FIRST,
                    runtime_mins NULLS FIRST, oscars_won NULLS FIRST, box_office_millions NULLS FIRST) AS place
  FROM film_feed WHERE rank IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL),
states AS (
  SELECT *, concat_ws('/', movie_id, coalesce(imdb_rating::text, '-'), coalesce(rotten_tomatoes_pct::text, '-'),
                      coalesce(metacritic_score::text, '-'), coalesce(runtime_mins::text, '-'),
                      coalesce(oscars_won::text, '-'), coalesce(box_office_millions::text, '-')) AS state
  FROM ranked WHERE place = 1),
starts AS (
  SELECT * FROM states
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY movie_title, release_year ORDER BY loaded_at))
SELECT movie_title, release_year, row_number() OVER w AS version, movie_id, imdb_rating, rotten_tomatoes_pct,
       metacritic_score, runtime_mins, oscars_won, box_office_millions, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY movie_title, release_year ORDER BY loaded_at)"""

LATE_ROW_REPORT_SQL = """
WITH once AS (SELECT arrival_id, min(loaded_at) AS loaded_at, min(delivered_at) AS delivered_at
              FROM feed_arrivals GROUP BY arrival_id),
late AS (SELECT *, CASE WHEN loaded_at < delivered_at
                        THEN (epoch_us(delivered_at) - epoch_us(loaded_at)) / 86400e6 END AS days FROM once)
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows, count(days) AS late_rows,
       avg(days) AS mean_days_late, max(days) AS max_days_late
FROM late GROUP BY 1 HAVING count(days) > 0"""

MONTHLY_BOX_OFFICE_CHART_SQL = f"""
WITH months AS (SELECT month, row_number() OVER (ORDER BY month) AS nth
                FROM (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM film_feed)),
versions AS ({FILM_VERSION_HISTORY_SQL}),
known AS (SELECT month, nth, v.* FROM months JOIN versions v ON date_trunc('month', valid_from) <= month
          QUALIFY row_number() OVER (PARTITION BY month, movie_title, release_year ORDER BY version DESC) = 1),
charts AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY box_office_millions DESC) AS position
           FROM known WHERE box_office_millions IS NOT NULL AND NOT isnan(box_office_millions) QUALIFY position <= 100)
SELECT c.month, c.position, c.movie_title, c.release_year, c.movie_id, c.box_office_millions,
       b.position AS previous_position
FROM charts c LEFT JOIN charts b
  ON b.nth = c.nth - 1 AND b.movie_title = c.movie_title AND b.release_year = c.release_year"""
