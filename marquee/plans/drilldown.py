"""Film totals for every combination of decade, genre and country, subtotals included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.tokens import distinct_tokens
from marquee.plans.staging import STAGING_SQL_CTES


def _and_all(members: Column) -> Column:
    """The members and NULL, which stands for all films."""
    return F.concat(members, F.array(F.lit(None).cast("string")))


def film_performance_cube(films: DataFrame) -> DataFrame:
    """Films, mean rating, takings and awards per decade, genre and country; NULL means all.

    Each enriched film is sent once to every combination that holds it, so
    subtotals count it once however many of its genres and countries they
    cover, and all levels come from one partially aggregated pass.
    """
    cells = (films
             .withColumn("decade", F.explode(F.array("decade", F.lit(None).cast("long"))))
             .withColumn("genre_name", F.explode(_and_all(distinct_tokens("genres_raw"))))
             .withColumn("country_name", F.explode(_and_all(distinct_tokens("country_list")))))
    return cells.groupBy("decade", "genre_name", "country_name").agg(
        F.count("*").alias("films"), F.avg("imdb_rating").alias("avg_imdb"),
        F.sum("box_office_millions").alias("total_box_office"), F.sum("oscars_won").alias("total_oscars"))


def _members_sql(column: str) -> str:
    tokens = f"list_transform(string_split(coalesce({column}, ''), '|'), lambda x: trim(x))"
    return f"list_distinct(list_filter({tokens}, lambda x: x <> ''))"


#: DuckDB statement of the cube, one grouping of distinct films per level.
FILM_PERFORMANCE_CUBE_SQL = f"""WITH {STAGING_SQL_CTES},
f AS (SELECT *, {_members_sql('genres_raw')} AS genres, {_members_sql('country_list')} AS countries FROM enriched)
""" + "\nUNION ALL\n".join(
    f"""SELECT {'decade' if d else 'NULL'} AS decade, {'g.x' if g else 'NULL'} AS genre_name,
       {'c.x' if c else 'NULL'} AS country_name, count(*) AS films, avg(imdb_rating) AS avg_imdb,
       sum(box_office_millions) AS total_box_office, sum(oscars_won) AS total_oscars
FROM f {', unnest(f.genres) AS g(x)' if g else ''} {', unnest(f.countries) AS c(x)' if c else ''}
GROUP BY ALL HAVING count(*) > 0"""
    for d in (True, False) for g in (True, False) for c in (True, False))
