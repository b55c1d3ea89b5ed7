"""Analytical queries over the staging relations and the star schema.

Every query is a declarative plan: projections, partially aggregated
group-bys, windows partitioned by a grouping key and equi-joins.  Per-film
lists are expanded on the row that holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.tokens import cross_pairs, distinct_tokens, unordered_pairs
from marquee.operators.dimensional import member_rollup
from marquee.plans.marts import films_with_measures
from marquee.plans.staging import STAGING_SQL_CTES


def box_office_by_decade(movies: DataFrame) -> DataFrame:
    """Per decade: total box office (0 for missing), mean IMDb rating, total awards."""
    fact = films_with_measures(movies, ["decade"])
    return (fact.groupBy("decade")
            .agg(F.sum("box_office_millions").alias("total_box_office"),
                 F.avg("imdb_rating").alias("avg_rating"),
                 F.sum("oscars_won").cast("bigint").alias("total_oscars"))
            .orderBy("decade"))


def top_movies_by_box_office(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest earners; ties broken by ``movie_id`` so the result is stable."""
    fact = films_with_measures(movies, [])
    return (fact.orderBy(F.desc("box_office_millions"), F.asc("movie_id"))
            .limit(k)
            .select("movie_title", "box_office_millions", "imdb_rating", "oscars_won"))


def _rollup(movies: DataFrame, list_col: str, name_col: str, extra=()) -> DataFrame:
    fact = films_with_measures(movies, ["release_year", list_col])
    return member_rollup(fact, list_col, name_col, extra)


def genre_performance(movies: DataFrame) -> DataFrame:
    return _rollup(movies, "genres_raw", "genre_name")


def actor_filmography_stats(movies: DataFrame) -> DataFrame:
    return _rollup(movies, "actors_raw", "actor_name")


def country_performance(movies: DataFrame) -> DataFrame:
    return _rollup(movies, "country_list", "country_name")


def director_performance(movies: DataFrame) -> DataFrame:
    """Per exact director token, with first and last release year.

    Tokens come from the cleaned ``director_raw`` (carried on ``movies``), so a
    film without directors is not counted under the 'Unknown' default.
    """
    return _rollup(movies, "director_raw", "director_name",
                   [F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year")])


def language_share_by_decade(enriched: DataFrame) -> DataFrame:
    """Share of each decade's films that list each language."""
    decade_films = enriched.groupBy("decade").agg(F.count("*").alias("decade_films"))
    per_lang = (enriched.select("decade", F.explode(distinct_tokens("language_list")).alias("language_name"))
                .groupBy("decade", "language_name").agg(F.count("*").alias("films")))
    return (per_lang.join(decade_films, on="decade", how="inner")
            .select("decade", "language_name", "films", "decade_films",
                    (F.col("films") / F.col("decade_films")).alias("share")))


def rating_category_by_decade(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("decade", "rating_category").agg(F.count("*").alias("films"))


def runtime_category_by_era(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("era", "runtime_category").agg(
        F.count("*").alias("films"),
        F.avg("runtime_mins").alias("avg_runtime"),
        F.avg("imdb_rating").alias("avg_imdb"),
    )


def oscar_category_box_office(movies: DataFrame) -> DataFrame:
    box = F.col("box_office_millions")
    return movies.groupBy("oscar_category").agg(
        F.count("*").alias("films"),
        F.sum(box).alias("total_box_office"),
        F.avg(F.when(box > 0, box)).alias("avg_known_box_office"),
    )


def top_movies_per_decade(movies: DataFrame, places: int = 3) -> DataFrame:
    """Films whose place (1 + strictly better films in the decade) is within ``places``.

    ``rank()`` gives exactly that place.  Spark limits each window group to
    the leading rows before and after the shuffle, so a decade holding many
    films ships only its top rows.
    """
    w = Window.partitionBy("decade").orderBy(F.desc("imdb_rating"))
    rated = movies.where(F.col("imdb_rating").isNotNull())
    return (rated.withColumn("place", F.rank().over(w).cast("int"))
            .where(F.col("place") <= places)
            .select("decade", "place", "movie_id", "movie_title", "release_year", "imdb_rating"))


def _film_tokens(cleaned: DataFrame, col: str, out: str) -> DataFrame:
    return cleaned.select("movie_title", "release_year", distinct_tokens(col).alias(out))


def actor_coappearance_pairs(cleaned: DataFrame, min_films: int = 2) -> DataFrame:
    """Actor pairs sharing at least ``min_films`` films.

    Pairs are formed from each film's own distinct actors, then counted with a
    partially aggregated group-by on the pair.
    """
    pairs = _film_tokens(cleaned, "actors_raw", "t").select(F.explode(unordered_pairs(F.col("t"))).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias("actor_a"), F.col("p.b").alias("actor_b"))
            .agg(F.count("*").alias("films"))
            .where(F.col("films") >= min_films))


def director_actor_pairs(cleaned: DataFrame, min_films: int = 2) -> DataFrame:
    films = cleaned.select(distinct_tokens("director_raw").alias("d"), distinct_tokens("actors_raw").alias("a"))
    pairs = films.select(F.explode(cross_pairs(F.col("d"), F.col("a"))).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias("director_name"), F.col("p.b").alias("actor_name"))
            .agg(F.count("*").alias("films"))
            .where(F.col("films") >= min_films))


def genre_pair_cooccurrence(cleaned: DataFrame) -> DataFrame:
    """Genre pairs on the same film, with lift = films * N / (films_a * films_b)."""
    films = _film_tokens(cleaned, "genres_raw", "g").where(F.size("g") > 0)
    n_films = films.select(F.count("*")).scalar()
    singles = (films.select(F.explode("g").alias("genre")).groupBy("genre")
               .agg(F.count("*").alias("n")))
    pairs = (films.select(F.explode(unordered_pairs(F.col("g"))).alias("p"))
             .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
             .agg(F.count("*").alias("films")))
    a = singles.select(F.col("genre").alias("genre_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("genre").alias("genre_b"), F.col("n").alias("n_b"))
    return (pairs.join(a, "genre_a").join(b, "genre_b")
            .select("genre_a", "genre_b", "films",
                    (F.col("films").cast("double") * n_films / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def rating_source_correlation_by_decade(enriched: DataFrame) -> DataFrame:
    both = enriched.where(F.col("imdb_rating").isNotNull() & F.col("rotten_tomatoes_pct").isNotNull())
    x = F.col("imdb_rating") * 10
    y = F.col("rotten_tomatoes_pct").cast("double")
    agg = both.groupBy("decade").agg(
        F.count("*").alias("n"),
        F.corr(x, y).alias("_r"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
        F.avg(x - y).alias("mean_gap"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("decade", "n", F.when(ok, F.col("_r")).alias("pearson"), "mean_gap")


def critic_audience_gap_top(cleaned: DataFrame, k: int = 20) -> DataFrame:
    both = cleaned.where(F.col("imdb_rating").isNotNull() & F.col("rotten_tomatoes_pct").isNotNull())
    gap = F.abs(F.col("imdb_rating") * 10 - F.col("rotten_tomatoes_pct"))
    return (both.select("movie_id", "movie_title", "release_year", "imdb_rating", "rotten_tomatoes_pct",
                        gap.alias("gap"))
            .orderBy(F.desc("gap"), F.asc("movie_id"), F.asc("movie_title"))
            .limit(k))


def box_office_running_total_by_year(movies: DataFrame) -> DataFrame:
    """Per release year: films, box office and the running total.

    The per-year rows are few (one per year that occurs), so the running sum
    runs over that small aggregate rather than over films.
    """
    fact = films_with_measures(movies, [])
    per_year = fact.groupBy(F.col("time_id").alias("year")).agg(
        F.count("*").alias("films"), F.sum("box_office_millions").alias("total_box_office"))
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.withColumn("cumulative_box_office", F.sum("total_box_office").over(w))


def film_profile_wide(movies: DataFrame) -> DataFrame:
    fact = films_with_measures(movies, ["release_year", "decade", "rating_category", "genres_raw",
                                        "actors_raw", "primary_director", "country_list",
                                        "language_list"])
    return fact.select(
        "movie_id", "movie_title", "release_year", "decade", "rating_category", "imdb_rating",
        "box_office_millions", "oscars_won", "data_quality_score",
        distinct_tokens("genres_raw").alias("genres"),
        distinct_tokens("actors_raw").alias("actors"),
        distinct_tokens("primary_director").alias("directors"),
        distinct_tokens("country_list").alias("countries"),
        distinct_tokens("language_list").alias("languages"),
    )


def remake_titles(cleaned: DataFrame) -> DataFrame:
    return (cleaned.groupBy("movie_title").agg(
        F.count_distinct("release_year").alias("versions"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"))
        .where(F.col("versions") >= 2))


def year_coverage_gaps(time_dim: DataFrame) -> DataFrame:
    """Years strictly inside the covered span that are not in the year dimension.

    Each year is compared with the next year present; the missing years
    between them are generated from that pair, so the work is proportional to
    the span and no task sees more than one gap.
    """
    w = Window.orderBy("time_id")
    years = time_dim.select("time_id").distinct()
    nxt = years.withColumn("_next", F.lead("time_id").over(w)).where(F.col("_next") > F.col("time_id") + 1)
    return nxt.select(F.explode(F.sequence(F.col("time_id") + 1, F.col("_next") - 1)).alias("year"))


# ---------------------------------------------------------------- DuckDB oracles
# Independent DuckDB statements of the queries above, over a ``film_feed``
# view; tests compare each Spark plan with its statement.

def _sql_tokens(col: str) -> str:
    return f"list_filter(list_transform(string_split({col}, '|'), lambda t: trim(t)), lambda t: t <> '')"


def _sql_distinct(col: str) -> str:
    return f"list_sort(list_distinct(coalesce({_sql_tokens(col)}, [])))"


def _with(body: str) -> str:
    return f"WITH {STAGING_SQL_CTES} {body}"


BOX_OFFICE_BY_DECADE_SQL = _with("""
SELECT decade, sum(box_office_millions) AS total_box_office, avg(imdb_rating) AS avg_rating,
       CAST(sum(oscars_won) AS BIGINT) AS total_oscars
FROM fact GROUP BY decade ORDER BY decade""")

TOP_MOVIES_BY_BOX_OFFICE_SQL = _with("""
SELECT movie_title, box_office_millions, imdb_rating, oscars_won
FROM fact ORDER BY box_office_millions DESC, movie_id LIMIT 10""")


def _rollup_sql(col: str, name: str, extra: str = "") -> str:
    return _with(f"""
, members AS (SELECT *, unnest({_sql_distinct(col)}) AS {name} FROM fact)
SELECT {name}, count(*) AS films, avg(imdb_rating) AS avg_imdb, sum(box_office_millions) AS total_box_office,
       CAST(sum(oscars_won) AS BIGINT) AS total_oscars, CAST(sum(is_masterpiece) AS BIGINT) AS masterpieces
       {extra}
FROM members GROUP BY {name}""")


GENRE_PERFORMANCE_SQL = _rollup_sql("genres_raw", "genre_name")
ACTOR_FILMOGRAPHY_STATS_SQL = _rollup_sql("actors_raw", "actor_name")
COUNTRY_PERFORMANCE_SQL = _rollup_sql("country_list", "country_name")
DIRECTOR_PERFORMANCE_SQL = _rollup_sql("director_raw", "director_name",
                                       ", min(release_year) AS first_year, max(release_year) AS last_year")

LANGUAGE_SHARE_BY_DECADE_SQL = _with(f"""
, per AS (SELECT decade, unnest({_sql_distinct('language_list')}) AS language_name FROM enriched),
  tot AS (SELECT decade, count(*) AS decade_films FROM enriched GROUP BY decade)
SELECT p.decade, p.language_name, count(*) AS films, t.decade_films, count(*) / t.decade_films AS share
FROM per p JOIN tot t USING (decade) GROUP BY p.decade, p.language_name, t.decade_films""")

RATING_CATEGORY_BY_DECADE_SQL = _with("""
SELECT decade, rating_category, count(*) AS films FROM enriched GROUP BY ALL""")

RUNTIME_CATEGORY_BY_ERA_SQL = _with("""
SELECT era, runtime_category, count(*) AS films, avg(runtime_mins) AS avg_runtime, avg(imdb_rating) AS avg_imdb
FROM enriched GROUP BY ALL""")

OSCAR_CATEGORY_BOX_OFFICE_SQL = _with("""
SELECT oscar_category, count(*) AS films, sum(box_office_millions) AS total_box_office,
       avg(CASE WHEN box_office_millions > 0 THEN box_office_millions END) AS avg_known_box_office
FROM enriched GROUP BY ALL""")

TOP_MOVIES_PER_DECADE_SQL = _with("""
SELECT * FROM (
  SELECT decade, CAST(rank() OVER (PARTITION BY decade ORDER BY imdb_rating DESC) AS INT) AS place,
         movie_id, movie_title, release_year, imdb_rating
  FROM enriched WHERE imdb_rating IS NOT NULL) WHERE place <= 3""")

ACTOR_COAPPEARANCE_PAIRS_SQL = _with(f"""
, t AS (SELECT movie_title, release_year, unnest({_sql_distinct('actors_raw')}) AS actor FROM cleaned)
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*) AS films
FROM t a JOIN t b ON a.movie_title = b.movie_title AND a.release_year = b.release_year AND a.actor < b.actor
GROUP BY ALL HAVING count(*) >= 2""")

DIRECTOR_ACTOR_PAIRS_SQL = _with(f"""
, d AS (SELECT movie_title, release_year, unnest({_sql_distinct('director_raw')}) AS director_name FROM cleaned),
  a AS (SELECT movie_title, release_year, unnest({_sql_distinct('actors_raw')}) AS actor_name FROM cleaned)
SELECT director_name, actor_name, count(*) AS films
FROM d JOIN a USING (movie_title, release_year) GROUP BY ALL HAVING count(*) >= 2""")

GENRE_PAIR_COOCCURRENCE_SQL = _with(f"""
, t AS (SELECT movie_title, release_year, unnest({_sql_distinct('genres_raw')}) AS genre FROM cleaned),
  n AS (SELECT count(DISTINCT (movie_title, release_year)) AS n FROM t),
  s AS (SELECT genre, count(*) AS c FROM t GROUP BY genre),
  p AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS films FROM t a JOIN t b
        ON a.movie_title = b.movie_title AND a.release_year = b.release_year AND a.genre < b.genre GROUP BY ALL)
SELECT genre_a, genre_b, films, films * (SELECT n FROM n) / (sa.c * sb.c) AS lift
FROM p JOIN s sa ON sa.genre = genre_a JOIN s sb ON sb.genre = genre_b""")

RATING_SOURCE_CORRELATION_BY_DECADE_SQL = _with("""
SELECT decade, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(imdb_rating * 10) > 0 AND var_samp(rotten_tomatoes_pct) > 0
            THEN corr(imdb_rating * 10, rotten_tomatoes_pct) END AS pearson,
       avg(imdb_rating * 10 - rotten_tomatoes_pct) AS mean_gap
FROM enriched WHERE imdb_rating IS NOT NULL AND rotten_tomatoes_pct IS NOT NULL GROUP BY decade""")

BOX_OFFICE_RUNNING_TOTAL_BY_YEAR_SQL = _with("""
SELECT time_id AS year, count(*) AS films, sum(box_office_millions) AS total_box_office,
       sum(sum(box_office_millions)) OVER (ORDER BY time_id) AS cumulative_box_office
FROM fact GROUP BY time_id""")

FILM_PROFILE_WIDE_SQL = _with(f"""
SELECT movie_id, movie_title, release_year, decade, rating_category, imdb_rating, box_office_millions,
       oscars_won, data_quality_score, {_sql_distinct('genres_raw')} AS genres,
       {_sql_distinct('actors_raw')} AS actors, {_sql_distinct('director')} AS directors,
       {_sql_distinct('country_list')} AS countries, {_sql_distinct('language_list')} AS languages
FROM fact""")

REMAKE_TITLES_SQL = _with("""
SELECT movie_title, count(DISTINCT release_year) AS versions, min(release_year) AS first_year,
       max(release_year) AS last_year
FROM cleaned GROUP BY movie_title HAVING count(DISTINCT release_year) >= 2""")

YEAR_COVERAGE_GAPS_SQL = _with("""
, y AS (SELECT DISTINCT release_year AS y FROM enriched)
SELECT CAST(g AS BIGINT) AS year FROM range((SELECT min(y) FROM y), (SELECT max(y) FROM y)) t(g)
WHERE g NOT IN (SELECT y FROM y)""")

CRITIC_AUDIENCE_GAP_TOP_SQL = _with("""
SELECT movie_id, movie_title, release_year, imdb_rating, rotten_tomatoes_pct,
       abs(imdb_rating * 10 - rotten_tomatoes_pct) AS gap
FROM cleaned WHERE imdb_rating IS NOT NULL AND rotten_tomatoes_pct IS NOT NULL
ORDER BY gap DESC, movie_id, movie_title LIMIT 20""")
