"""Films that are probably one film delivered twice: by the same team, or under a misspelled title.

Neither compares all films with each other.  Both give every film a few keys of
which any two films that match share one, join on these and verify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.tokens import split_tokens
from marquee.plans.profiling import LOOSE_MARKER
from marquee.sources.storage import cut_lineage

LEAST_SHARED = 3


def same_team_films(cleaned: DataFrame) -> DataFrame:
    """Pairs of films that share at least three people and four in five of all people of either.

    Two such films share one of their rarest names, so a film is looked up by
    these only: one name for a team of up to four, two for up to nine.  A name
    on a large part of all films is hardly ever among them.
    """
    none = F.array().cast("array<string>")
    people = F.concat(*[F.coalesce(split_tokens(c), none) for c in ("director_raw", "actors_raw")])
    team = F.array_distinct(F.transform(people, F.lower))
    films = cut_lineage(cleaned.select(F.struct("movie_title", "release_year").alias("film"), team.alias("team"))
                        .where(F.size("team") >= LEAST_SHARED))
    names = films.select("film", F.explode("team").alias("name"))
    counts = cut_lineage(names.groupBy("name").agg(F.count("*").alias("films")))
    ranked = names.join(counts, "name").groupBy("film").agg(F.array_sort(F.collect_list(F.struct("films", "name"))).alias("team"))
    n = F.size("team")
    rare = F.transform(F.slice("team", 1, n - F.ceil(n * 4 / 5).cast("int") + 1), lambda x: x["name"])
    keyed = cut_lineage(ranked.select("film", F.transform("team", lambda x: x["name"]).alias("team"), rare.alias("rare")))
    keyed = keyed.withColumn("key", F.explode("rare"))
    a, b = keyed.alias("a"), keyed.toDF(*keyed.columns).alias("b")
    fits = (F.size("a.team") * 5 >= F.size("b.team") * 4) & (F.size("b.team") * 5 >= F.size("a.team") * 4)
    # A pair that shares several rare names is taken up at the first of them.
    first = F.get(F.array_intersect("a.rare", "b.rare"), F.lit(0)) == F.col("a.key")
    shared = F.size(F.array_intersect("a.team", "b.team"))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.film") < F.col("b.film")) & fits & first).select(
        F.col("a.film").alias("a"), F.col("b.film").alias("b"), shared.cast("long").alias("shared_people"),
        (F.size("a.team") + F.size("b.team") - shared).alias("all_people"))
    return (pairs.where((F.col("shared_people") >= LEAST_SHARED) & (F.col("shared_people") * 5 >= F.col("all_people") * 4))
            .select(F.col("a.movie_title").alias("title_a"), F.col("a.release_year").alias("year_a"),
                    F.col("b.movie_title").alias("title_b"), F.col("b.release_year").alias("year_b"),
                    "shared_people", (F.col("shared_people") / F.col("all_people")).alias("similarity")))


def misspelled_titles(cleaned: DataFrame) -> DataFrame:
    """Pairs of folded titles of one year that one inserted, deleted, replaced or swapped character turns into each other.

    Titles one edit apart become equal when each loses one character at most,
    so they are looked up by all texts that are left after such a loss.
    """
    no_marker = F.regexp_replace(F.col("movie_title"), LOOSE_MARKER, "")
    folded = F.trim(F.regexp_replace(F.lower(no_marker), r"\s+", " "))
    titles = cut_lineage(cleaned.groupBy("release_year", folded.alias("title")).agg(F.count("*").alias("films")))
    length = F.length("title")
    # At place 0 nothing is lost.
    left = F.transform(F.sequence(F.lit(0), length), lambda i: F.when(i == 0, F.xxhash64("title")).otherwise(F.xxhash64(F.concat(
        F.substr("title", F.lit(1), i - 1), F.substr("title", i + 1, length)))))
    keyed = titles.select("*", F.posexplode(left).alias("at", "key"))
    a, b = keyed.alias("a"), keyed.toDF(*keyed.columns).alias("b")
    x, y, i = F.col("a.title"), F.col("b.title"), F.least("a.at", "b.at")
    swapped = F.concat(F.substr(x, F.lit(1), i - 1), F.substr(x, i + 1, F.lit(1)), F.substr(x, i, F.lit(1)),
                       F.substr(x, i + 2, F.length(x)))
    one_edit = (F.levenshtein(x, y) <= 1) | ((i > 0) & (swapped == y))
    same = (F.col("a.release_year") == F.col("b.release_year")) & (F.col("a.key") == F.col("b.key"))
    return a.join(b, same & (x < y) & one_edit).select(
        "a.release_year", x.alias("title_a"), y.alias("title_b"), F.col("a.films").alias("films_a"),
        F.col("b.films").alias("films_b")).distinct()
