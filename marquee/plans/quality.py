"""Quality report, singular assertions and the declared data test suite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import buckets as B
from marquee.operators.quality import DataTest, evaluate, relationship_orphans
from marquee.plans.staging import STAGING_SQL_CTES

DEFAULT_EXPECTED_ROWS = 95

# Report categories in report order.
REPORT_CATEGORIES = ["Row Counts", "NULL Checks", "Duplicates", "Range Checks", "Statistics", "Enrichment"]
REPORT_STATUSES = ["PASS", "FAIL", "INFO"]

IMDB_RANGE = "IMDb Range (0-10)"
RT_RANGE = "RT Range (0-100)"


def _report_row(seq, category, check, value, expected, info=False):
    value = value.cast("double")
    expected = F.lit(expected).cast("double")
    status = F.lit("INFO") if info else F.when(value == expected, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return F.struct(F.lit(seq).alias("seq"), F.lit(category).alias("category"),
                    F.lit(check).alias("check_name"), value.alias("value"), expected.alias("expected"),
                    status.alias("status"))


def data_quality_report(cleaned: DataFrame, enriched: DataFrame,
                        expected_rows: int = DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """Thirteen advisory checks, one aggregate pass over each input."""
    imdb, rt = F.col("imdb_rating"), F.col("rotten_tomatoes_pct")
    c = cleaned.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("movie_id").isNull()).alias("null_id"),
        F.count_if(F.col("movie_title").isNull()).alias("null_title"),
        F.count_if(F.col("release_year").isNull()).alias("null_year"),
        F.count_distinct("movie_id").alias("distinct_id"),
        F.count_if(imdb.isNotNull() & ((imdb < 0) | (imdb > 10))).alias("imdb_bad"),
        F.count_if(rt.isNotNull() & ((rt < 0) | (rt > 100))).alias("rt_bad"),
        F.round(F.min(imdb), 2).alias("min_imdb"),
        F.round(F.max(imdb), 2).alias("max_imdb"),
        F.round(F.avg(imdb), 2).alias("avg_imdb"),
    )
    e = enriched.agg(
        F.count("*").alias("rows"),
        F.count("rating_category").alias("rating_filled"),
        F.count("decade").alias("decade_filled"),
    )
    c_rows = c.select(F.inline(F.array(
        _report_row(1, "Row Counts", "Total Rows (Cleaned)", F.col("rows"), expected_rows),
        _report_row(3, "NULL Checks", "NULL movie_id", F.col("null_id"), 0),
        _report_row(4, "NULL Checks", "NULL movie_title", F.col("null_title"), 0),
        _report_row(5, "NULL Checks", "NULL release_year", F.col("null_year"), 0),
        _report_row(6, "Duplicates", "Duplicate movie_id", F.col("rows") - F.col("distinct_id"), 0),
        _report_row(7, "Range Checks", IMDB_RANGE, F.col("imdb_bad"), 0),
        _report_row(8, "Range Checks", RT_RANGE, F.col("rt_bad"), 0),
        _report_row(9, "Statistics", "Min IMDb", F.col("min_imdb"), 7.0, info=True),
        _report_row(10, "Statistics", "Max IMDb", F.col("max_imdb"), 10.0, info=True),
        _report_row(11, "Statistics", "Avg IMDb", F.col("avg_imdb"), 8.0, info=True),
    )))
    e_rows = e.select(F.inline(F.array(
        _report_row(2, "Row Counts", "Total Rows (Enriched)", F.col("rows"), expected_rows),
        _report_row(12, "Enrichment", "Rating Category", F.col("rating_filled"), expected_rows),
        _report_row(13, "Enrichment", "Decade Populated", F.col("decade_filled"), expected_rows),
    )))
    return (c_rows.unionByName(e_rows).orderBy("seq")
            .select("category", "check_name", "value", "expected", "status"))


def quality_failures(report: DataFrame) -> DataFrame:
    return report.where(F.col("status") == "FAIL")


def quality_summary(report: DataFrame) -> DataFrame:
    return (report.where(F.col("status") != "INFO").groupBy("category")
            .agg(F.count_if(F.col("status") == "PASS").alias("passed"),
                 F.count_if(F.col("status") == "FAIL").alias("failed")))


def assert_movie_count(movies: DataFrame, expected_rows: int = DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """Empty when ``movies`` has ``expected_rows`` rows, else one row with the count."""
    return movies.agg(F.count("*").alias("movie_count")).where(F.col("movie_count") != expected_rows)


def assert_no_orphan_bridges(bridges: dict[str, DataFrame], movies: DataFrame,
                             names=("bridge_movie_genre", "bridge_movie_actor",
                                    "bridge_movie_director")) -> DataFrame:
    """Per bridge, links whose movie_id is NULL or not a film; only bridges with orphans."""
    parts = []
    for i, name in enumerate(names):
        b = bridges[name]
        nulls = b.where(F.col("movie_id").isNull()).agg(F.count("*").alias("n"))
        missing = relationship_orphans(b, "movie_id", movies, "movie_id").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
        parts.append(nulls.unionByName(missing).agg(F.sum("n").cast("bigint").alias("orphan_count"))
                     .select(F.lit(i).alias("seq"), F.lit(name).alias("bridge_table"), "orphan_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("orphan_count") > 0).orderBy("seq").select("bridge_table", "orphan_count")


def assert_rating_consistency(fact: DataFrame) -> DataFrame:
    imdb, flag = F.col("imdb_rating"), F.col("is_masterpiece")
    high = (imdb >= 9.0) & (flag == 0)
    low = ((imdb < 9.0) | imdb.isNull()) & (flag == 1)
    issue = F.when(high, F.lit("Rating >= 9.0 but flag = 0")).when(low, F.lit("Rating < 9.0 but flag = 1"))
    return (fact.where(high | low)
            .select("movie_id", "movie_title", "imdb_rating", "is_masterpiece", issue.alias("issue")))


def out_of_range_rows(cleaned: DataFrame) -> DataFrame:
    """One row per cleaned film and failed range check."""
    imdb, rt = F.col("imdb_rating"), F.col("rotten_tomatoes_pct")
    checks = F.array(
        F.when(imdb.isNotNull() & ((imdb < 0) | (imdb > 10)), F.lit(IMDB_RANGE)),
        F.when(rt.isNotNull() & ((rt < 0) | (rt > 100)), F.lit(RT_RANGE)),
    )
    return (cleaned.select("movie_id", "movie_title", "release_year", "imdb_rating", "rotten_tomatoes_pct",
                           F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("check_name")))


BRIDGE_MEMBER_IDS = {
    "bridge_movie_genre": "genre_id",
    "bridge_movie_actor": "actor_id",
    "bridge_movie_director": "director_id",
    "bridge_movie_country": "country_id",
    "bridge_movie_language": "language_id",
}


def duplicate_bridge_links(bridges: dict[str, DataFrame]) -> DataFrame:
    """Film-member pairs that occur on more than one row of a bridge."""
    parts = []
    for name, id_col in BRIDGE_MEMBER_IDS.items():
        parts.append(bridges[name].groupBy("movie_id", F.col(id_col).alias("member_id"))
                     .agg(F.count("*").alias("links")).where(F.col("links") > 1)
                     .select(F.lit(name).alias("bridge_table"), "movie_id", "member_id", "links"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- test suites

def _nn(rel, *cols):
    return [DataTest(rel, c, "not_null") for c in cols]


SOURCE_TESTS = [
    DataTest("film_feed", "rank", "not_null"),
    DataTest("film_feed", "title", "not_null"),
    DataTest("film_feed", "year", "not_null"),
    DataTest("film_feed", "loaded_at", "not_null"),
    DataTest("film_feed", "rank", "unique"),
]

STAGING_TESTS = (
    [DataTest("stg_movies_cleaned", "movie_id", "not_null"), DataTest("stg_movies_cleaned", "movie_id", "unique")]
    + _nn("stg_movies_cleaned", "movie_title", "release_year", "loaded_at", "dbt_updated_at")
    + [DataTest("stg_movies_enriched", "movie_id", "not_null"), DataTest("stg_movies_enriched", "movie_id", "unique")]
    + _nn("stg_movies_enriched", "movie_title", "release_year", "director", "country", "language",
          "runtime_mins", "oscars_won", "box_office_millions", "rating_category")
    + [DataTest("stg_movies_enriched", "rating_category", "accepted_values", tuple(B.RATING_LABELS))]
    + _nn("stg_movies_enriched", "box_office_category")
    + [DataTest("stg_movies_enriched", "box_office_category", "accepted_values", tuple(B.BOX_OFFICE_LABELS))]
    + _nn("stg_movies_enriched", "oscar_category")
    + [DataTest("stg_movies_enriched", "oscar_category", "accepted_values", tuple(B.OSCAR_LABELS))]
    + _nn("stg_movies_enriched", "decade", "era", "runtime_category", "loaded_at", "dbt_updated_at")
    + _nn("data_quality_report", "category")
    + [DataTest("data_quality_report", "category", "accepted_values", tuple(REPORT_CATEGORIES))]
    + _nn("data_quality_report", "check_name", "value", "expected", "status")
    + [DataTest("data_quality_report", "status", "accepted_values", tuple(REPORT_STATUSES))]
)

LOOKUPS = [("dim_genres", "genre"), ("dim_actors", "actor"), ("dim_directors", "director"),
           ("dim_countries", "country"), ("dim_languages", "language")]
BRIDGE_DIMS = [("bridge_movie_genre", "dim_genres", "genre_id"), ("bridge_movie_actor", "dim_actors", "actor_id"),
               ("bridge_movie_director", "dim_directors", "director_id"),
               ("bridge_movie_country", "dim_countries", "country_id"),
               ("bridge_movie_language", "dim_languages", "language_id")]


def _key(rel, col):
    return [DataTest(rel, col, "not_null"), DataTest(rel, col, "unique")]


MART_TESTS = (
    _key("dim_movies", "movie_id")
    + _nn("dim_movies", "movie_title", "release_year")
    + [DataTest("dim_movies", "release_year", "relationships", parent=("dim_time", "time_id"))]
    + [t for dim, x in LOOKUPS for t in _key(dim, f"{x}_id") + _key(dim, f"{x}_name")]
    + _key("dim_time", "time_id") + _nn("dim_time", "year")
    + [t for b, dim, idc in BRIDGE_DIMS for t in (
        DataTest(b, "movie_id", "not_null"),
        DataTest(b, "movie_id", "relationships", parent=("dim_movies", "movie_id")),
        DataTest(b, idc, "not_null"),
        DataTest(b, idc, "relationships", parent=(dim, idc)))]
    + _key("fact_movie_performance", "movie_id")
    + [DataTest("fact_movie_performance", "movie_id", "relationships", parent=("dim_movies", "movie_id")),
       DataTest("fact_movie_performance", "time_id", "not_null"),
       DataTest("fact_movie_performance", "time_id", "relationships", parent=("dim_time", "time_id")),
       DataTest("fact_movie_performance", "is_masterpiece", "accepted_values", (0, 1)),
       DataTest("fact_movie_performance", "is_blockbuster", "accepted_values", (0, 1))]
)

ASSERTION_TESTS = [DataTest(name, None, "assertion") for name in
                   ("assert_movie_count", "assert_no_orphan_bridges", "assert_rating_consistency")]

ALL_TESTS = SOURCE_TESTS + STAGING_TESTS + MART_TESTS + ASSERTION_TESTS


def source_tests(raw: DataFrame) -> DataFrame:
    res = evaluate(SOURCE_TESTS, {"film_feed": raw})
    return res.select("column_name", "test", "failures", "status")


def mart_key_tests(tables: dict[str, DataFrame]) -> DataFrame:
    keyed = [("dim_movies", "movie_id")] + [
        (dim, f"{x}_{part}") for dim, x in LOOKUPS for part in ("id", "name")] + [
        ("dim_time", "time_id"), ("fact_movie_performance", "movie_id")]
    tests = [t for rel, col in keyed for t in _key(rel, col)]
    return evaluate(tests, tables)


def accepted_values_failures(tables: dict[str, DataFrame]) -> DataFrame:
    tests = [t for t in ALL_TESTS if t.kind == "accepted_values"]
    return evaluate(tests, tables).select("relation", "column_name", "failures", "status")


def relationship_failures(tables: dict[str, DataFrame]) -> DataFrame:
    tests = [t for t in ALL_TESTS if t.kind == "relationships"]
    parent = None
    for t in tests:
        cond = (F.col("relation") == t.relation) & (F.col("column_name") == t.column)
        label = F.lit(f"{t.parent[0]}.{t.parent[1]}")
        parent = F.when(cond, label) if parent is None else parent.when(cond, label)
    return evaluate(tests, tables).select("relation", "column_name", parent.alias("parent"),
                                          "failures", "status")


def run_data_tests(tables: dict[str, DataFrame], expected_rows: int = DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """All 97 declared tests: 94 generic tests plus the three singular assertions."""
    bridges = {b: tables[b] for b, _, _ in BRIDGE_DIMS}
    assertions = {
        "assert_movie_count": assert_movie_count(tables["dim_movies"], expected_rows),
        "assert_no_orphan_bridges": assert_no_orphan_bridges(bridges, tables["dim_movies"]),
        "assert_rating_consistency": assert_rating_consistency(tables["fact_movie_performance"]),
    }
    return evaluate(ALL_TESTS, tables, assertions)



# ---------------------------------------------------------------- DuckDB oracles
# Independent DuckDB statements over a ``film_feed`` view, used by tests.

DATA_QUALITY_REPORT_SQL = f"""WITH {STAGING_SQL_CTES},
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE movie_id IS NULL) AS nid,
             count(*) FILTER (WHERE movie_title IS NULL) AS nt, count(*) FILTER (WHERE release_year IS NULL) AS ny,
             count(DISTINCT movie_id) AS d,
             count(*) FILTER (WHERE imdb_rating < 0 OR imdb_rating > 10) AS bi,
             count(*) FILTER (WHERE rotten_tomatoes_pct < 0 OR rotten_tomatoes_pct > 100) AS br,
             round(CAST(min(imdb_rating) AS DECIMAL(38, 10)), 2) AS mn,
             round(CAST(max(imdb_rating) AS DECIMAL(38, 10)), 2) AS mx,
             round(CAST(avg(imdb_rating) AS DECIMAL(38, 10)), 2) AS av FROM cleaned),
e AS (SELECT count(*) AS n, count(rating_category) AS rc, count(decade) AS dc FROM enriched),
r AS (
  SELECT 1 AS s, 'Row Counts' AS category, 'Total Rows (Cleaned)' AS check_name, n AS value, {{rows}} AS expected FROM c
  UNION ALL SELECT 2, 'Row Counts', 'Total Rows (Enriched)', n, {{rows}} FROM e
  UNION ALL SELECT 3, 'NULL Checks', 'NULL movie_id', nid, 0 FROM c
  UNION ALL SELECT 4, 'NULL Checks', 'NULL movie_title', nt, 0 FROM c
  UNION ALL SELECT 5, 'NULL Checks', 'NULL release_year', ny, 0 FROM c
  UNION ALL SELECT 6, 'Duplicates', 'Duplicate movie_id', n - d, 0 FROM c
  UNION ALL SELECT 7, 'Range Checks', 'IMDb Range (0-10)', bi, 0 FROM c
  UNION ALL SELECT 8, 'Range Checks', 'RT Range (0-100)', br, 0 FROM c
  UNION ALL SELECT 9, 'Statistics', 'Min IMDb', mn, 7.0 FROM c
  UNION ALL SELECT 10, 'Statistics', 'Max IMDb', mx, 10.0 FROM c
  UNION ALL SELECT 11, 'Statistics', 'Avg IMDb', av, 8.0 FROM c
  UNION ALL SELECT 12, 'Enrichment', 'Rating Category', rc, {{rows}} FROM e
  UNION ALL SELECT 13, 'Enrichment', 'Decade Populated', dc, {{rows}} FROM e)
SELECT category, check_name, CAST(value AS DOUBLE) AS value, CAST(expected AS DOUBLE) AS expected,
       CASE WHEN category = 'Statistics' THEN 'INFO' WHEN value = expected THEN 'PASS' ELSE 'FAIL' END AS status
FROM r ORDER BY s""".replace("{rows}", str(DEFAULT_EXPECTED_ROWS))

QUALITY_FAILURES_SQL = f"SELECT * FROM ({DATA_QUALITY_REPORT_SQL}) WHERE status = 'FAIL'"
QUALITY_SUMMARY_SQL = f"""SELECT category, count(*) FILTER (WHERE status = 'PASS') AS passed,
       count(*) FILTER (WHERE status = 'FAIL') AS failed
FROM ({DATA_QUALITY_REPORT_SQL}) WHERE status <> 'INFO' GROUP BY category"""

OUT_OF_RANGE_ROWS_SQL = f"""WITH {STAGING_SQL_CTES}
SELECT movie_id, movie_title, release_year, imdb_rating, rotten_tomatoes_pct, 'IMDb Range (0-10)' AS check_name
FROM cleaned WHERE imdb_rating < 0 OR imdb_rating > 10
UNION ALL
SELECT movie_id, movie_title, release_year, imdb_rating, rotten_tomatoes_pct, 'RT Range (0-100)'
FROM cleaned WHERE rotten_tomatoes_pct < 0 OR rotten_tomatoes_pct > 100"""

ASSERT_MOVIE_COUNT_SQL = f"""WITH {STAGING_SQL_CTES}
SELECT count(*) AS movie_count FROM enriched HAVING count(*) <> {DEFAULT_EXPECTED_ROWS}"""

ASSERT_RATING_CONSISTENCY_SQL = f"""WITH {STAGING_SQL_CTES}
SELECT movie_id, movie_title, imdb_rating, is_masterpiece,
       CASE WHEN imdb_rating >= 9.0 THEN 'Rating >= 9.0 but flag = 0' ELSE 'Rating < 9.0 but flag = 1' END AS issue
FROM fact WHERE (imdb_rating >= 9.0 AND is_masterpiece = 0)
             OR ((imdb_rating < 9.0 OR imdb_rating IS NULL) AND is_masterpiece = 1)"""

SOURCE_TESTS_SQL = """
SELECT 'rank' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE rank IS NULL) AS failures FROM film_feed
UNION ALL SELECT 'title', 'not_null', count(*) FILTER (WHERE title IS NULL) FROM film_feed
UNION ALL SELECT 'year', 'not_null', count(*) FILTER (WHERE year IS NULL) FROM film_feed
UNION ALL SELECT 'loaded_at', 'not_null', count(*) FILTER (WHERE loaded_at IS NULL) FROM film_feed
UNION ALL SELECT 'rank', 'unique', count(*) FROM (SELECT rank FROM film_feed WHERE rank IS NOT NULL
                                                  GROUP BY rank HAVING count(*) > 1)"""
SOURCE_TESTS_SQL = f"""SELECT column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM ({SOURCE_TESTS_SQL})"""
