"""Column helpers on hand-made edge rows, both sides of every threshold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from marquee.functions import buckets as B
from marquee.functions.measures import completeness, flag, present_count, safe_ratio, scaled_mean
from marquee.functions.text import blank_to_null, strip_marker
from marquee.functions.tokens import distinct_tokens, split_tokens, unordered_pairs
from marquee.plans import marts, staging
from marquee.sources.feed import RAW_SCHEMA


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strip_marker(spark):
    df = one_col(spark, ["A (dup)", "A (dup12)", "A (dup) (dup2)", "A(dup)", "A (DUP)", "  B  ", None], "string")
    got = [r[0] for r in df.select(strip_marker("v")).collect()]
    assert got == ["A", "A", "A", "A(dup)", "A (DUP)", "B", None]


def test_blank_to_null_keeps_tabs(spark):
    df = one_col(spark, ["", "   ", " a ", "\ta", None], "string")
    assert [r[0] for r in df.select(blank_to_null("v")).collect()] == [None, None, "a", "\ta", None]


def test_split_tokens(spark):
    df = one_col(spark, ["Drama | Crime|", " | ", None, "a||a", "x.y|z"], "string")
    got = [r[0] for r in df.select(split_tokens("v")).collect()]
    assert got == [["Drama", "Crime"], [], None, ["a", "a"], ["x.y", "z"]]
    got = [r[0] for r in df.select(distinct_tokens("v")).collect()]
    assert got == [["Crime", "Drama"], [], [], ["a"], ["x.y", "z"]]


def test_unordered_pairs(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    got = [[(p["a"], p["b"]) for p in r[0]] for r in df.select(unordered_pairs(F.col("t"))).collect()]
    assert got == [[("a", "b"), ("a", "c"), ("b", "c")], [], []]


def test_rating_buckets(spark):
    df = one_col(spark, [None, 7.4, 7.5, 7.9, 8.0, 8.4, 8.5, 8.9, 9.0], "double")
    got = [r[0] for r in df.select(B.rating_category("v")).collect()]
    assert got == ["No Rating", "Average", "Good", "Good", "Very Good", "Very Good", "Excellent", "Excellent",
                   "Masterpiece"]


def test_box_office_buckets(spark):
    df = one_col(spark, [None, -1.0, 0.0, 0.1, 99.9, 100.0, 499.9, 500.0, 999.9, 1000.0], "double")
    got = [r[0] for r in df.select(B.box_office_category("v")).collect()]
    assert got == ["Unknown", "Unknown", "Unknown", "Modest", "Modest", "Hit", "Hit", "Major Hit", "Major Hit",
                   "Blockbuster"]


def test_award_and_runtime_buckets(spark):
    df = one_col(spark, [0, 1, 2, 3, 4, 5], "bigint")
    assert [r[0] for r in df.select(B.oscar_category("v")).collect()] == [
        "No Oscar", "Oscar Winner (1-2)", "Oscar Winner (1-2)", "Oscar Winner (3-4)", "Oscar Winner (3-4)",
        "Oscar Winner (5+)"]
    df = one_col(spark, [-1, 0, 1, 89, 90, 119, 120, 149, 150, 179, 180], "bigint")
    assert [r[0] for r in df.select(B.runtime_category("v")).collect()] == [
        "Unknown", "Unknown", "Very Short (<1.5 hours)", "Very Short (<1.5 hours)", "Short (1.5-2 hours)",
        "Short (1.5-2 hours)", "Standard (2-2.5 hours)", "Standard (2-2.5 hours)", "Long (2.5-3 hours)",
        "Long (2.5-3 hours)", "Epic (3+ hours)"]


def test_year_buckets(spark):
    years = [1929, 1930, 1949, 1950, 1959, 1960, 1979, 1980, 1999, 2000, 2009, 2010]
    df = one_col(spark, years, "bigint")
    rows = df.select(B.floor_bucket("v", 10), B.film_era("v"), B.time_era("v"), B.century("v"),
                     B.decade_label("v")).collect()
    assert [r[0] for r in rows] == [1920, 1930, 1940, 1950, 1950, 1960, 1970, 1980, 1990, 2000, 2000, 2010]
    assert [r[1] for r in rows] == ["Classic Era (<1930)", "1930s", "1940s", "1950s", "1950s", "1960s", "1970s",
                                    "1980s", "1990s", "2000s", "2000s", "Modern Era (2010s+)"]
    assert [r[2] for r in rows] == ["Classic Era"] * 5 + ["New Hollywood Era"] * 2 + ["Blockbuster Era"] * 2 + [
        "Modern Era"] * 3
    assert [r[3] for r in rows] == ["20th Century"] * 9 + ["21st Century"] * 3
    assert [r[4] for r in rows] == ["Pre-1950s"] * 3 + ["1950s", "1950s", "1960s", "1970s", "1980s", "1990s",
                                                        "2000s", "2000s", "2010s+"]


def test_measures(spark):
    df = spark.createDataFrame([(8.0, 90, 70, 100.0, 0, 120), (None, 90, 70, None, 2, None)],
                               "i double, r bigint, m bigint, b double, o bigint, t bigint")
    rows = df.select(scaled_mean(["i", "r", "m"], [10, 1, 1]), safe_ratio("b", "t"), safe_ratio("b", "o"),
                     present_count(["i", "r", "m"]), flag(F.col("i") >= 9.0),
                     completeness(["i", "r", "m", "b", "t"], [20] * 5)).collect()
    assert rows[0][0] == 80.0 and abs(rows[0][1] - 100 / 120) < 1e-12 and rows[0][2] is None
    assert rows[0][3] == 3 and rows[0][4] == 0 and rows[0][5] == 100.0
    assert rows[1][0] is None and rows[1][1] is None and rows[1][3] == 2 and rows[1][4] == 0
    assert rows[1][5] == 40.0


def test_all_measures_missing_scores_forty(spark):
    ts = datetime(2024, 1, 1)
    raw = spark.createDataFrame(
        [(1, "Only Title", 1999, None, None, None, None, None, None, None, None, None, None, None, ts)], RAW_SCHEMA)
    cleaned = staging.stg_movies_cleaned(raw)
    fact = marts.fact_movie_performance(marts.dim_movies(staging.stg_movies_enriched(cleaned))).first()
    assert fact["data_quality_score"] == 40.0
    assert fact["revenue_per_minute"] is None and fact["box_office_per_oscar"] is None
    assert (fact["is_masterpiece"], fact["is_blockbuster"], fact["has_oscars"]) == (0, 0, 0)


def test_dedup_keeps_lowest_rank_and_both_years(spark):
    ts = datetime(2024, 1, 1)
    base = [None] * 11 + [ts]
    rows = [
        (5, "Film (dup)", 2000, *base),
        (3, "Film", 2000, *base),
        (7, "Film", 2001, *base),
        (None, "Film", 2000, *base),
        (3, "Film", 2000, *base),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = sorted((r.movie_id, r.release_year) for r in staging.stg_movies_cleaned(raw).collect())
    assert got == [(3, 2000), (7, 2001)]
    dropped = staging.dedup_dropped_rows(raw).collect()
    assert sorted((r.rank, r.kept_rank) for r in dropped) == [(3, 3), (5, 3)]
    assert staging.required_field_rejects(raw).first()["missing"] == "rank"
