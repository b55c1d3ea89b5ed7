"""Jobs over the history of the feed and the people in it, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.star import _cleaned, _enriched, publish_mart
from marquee.plans import drilldown, history, identities, load_summaries, member_keys
from marquee.plans.staging import TOTALS
from marquee.sources.feed import film_feed, read_named
from marquee.sources.storage import cut_lineage


def director_rank_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per director, how the best chart position of their films moves from load to load."""
    return history.director_rank_stability(film_feed(spark, tables_dir))


def film_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every film's rank and measures over time, so the chart can be read as of any load."""
    return publish_mart(spark, "film_version_history", history.film_version_history(film_feed(spark, tables_dir)))


def monthly_box_office_chart(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """The films of highest box office as known at the end of each month, with their position a month earlier."""
    raw = film_feed(spark, tables_dir)
    return history.monthly_box_office_chart(history.film_version_history(raw), history.chart_months(raw), size)


def rolling_distinct_people(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Publish one summary of the named people per load date; answer every span of dates from the summaries."""
    summaries = publish_mart(spark, "people_summaries", load_summaries.people_summaries(film_feed(spark, tables_dir)))
    return load_summaries.rolling_distinct_people(summaries, days)


def measure_distribution_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the distribution of each measure per load date; compare each date with all earlier ones."""
    summaries = publish_mart(spark, "measure_summaries", load_summaries.measure_summaries(film_feed(spark, tables_dir)))
    return load_summaries.measure_distribution_shift(summaries)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rows that arrived after the load they are stamped with; return their counts per date."""
    arrived = cut_lineage(history.arrivals(read_named(spark, tables_dir, "feed_arrivals")))
    publish_mart(spark, "late_rows", history.late_rows(arrived))
    return history.late_row_report(arrived)


def film_performance_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film totals for every combination of decade, genre and country, with all subtotals."""
    return drilldown.film_performance_cube(_enriched(spark, tables_dir, [*TOTALS, "genres_raw", "country_raw"]))


def person_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a director's or actor's name mapped to one person."""
    return identities.person_identities(_cleaned(spark, tables_dir, ["director_raw", "actors_raw"]))


def stable_member_keys(spark: SparkSession, tables_dir: str, known_keys: DataFrame | None = None) -> DataFrame:
    """Publish lasting keys of all list members; keys of an earlier run, given as ``known_keys``, stay."""
    keys = member_keys.stable_member_keys(film_feed(spark, tables_dir), known_keys)
    return publish_mart(spark, "stable_member_keys", keys)
