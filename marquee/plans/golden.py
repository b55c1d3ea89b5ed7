"""One record per film, merged field by field from all its delivered copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import strip_marker, trim_spaces
from marquee.operators.cleaning import require
from marquee.plans.staging import DEDUP_KEYS, REQUIRED, UNKNOWN

#: Valid range of each measure; None where every number counts.
MEASURE_RANGES = {"imdb_rating": (0, 10), "rotten_tomatoes_pct": (0, 100), "metacritic_score": None,
                  "runtime_mins": None, "oscars_won": None, "box_office_millions": None}
TEXTS = {"genres_raw": "genres", "director_raw": "director", "actors_raw": "main_actors", "country_raw": "country",
         "language_raw": "language"}


def golden_film_records(raw: DataFrame) -> DataFrame:
    """Every field from the film's best-ranked copy that has a usable value for it.

    Of copies tied on the rank the latest load counts, then the greatest value.
    ``filled_fields`` names the fields that the best copy itself could not give.
    Each field is a maximum of its own, so copies are reduced before the shuffle.
    """
    def measure(name: str) -> Column:
        usable = ~F.isnan(name)
        if MEASURE_RANGES[name]:
            usable = usable & F.col(name).between(*MEASURE_RANGES[name])
        return F.when(usable, F.col(name))

    def text(name: str) -> Column:
        value = trim_spaces(name)
        return F.when(~value.isin("", UNKNOWN), value)

    fields = {m: measure(m) for m in MEASURE_RANGES} | {out: text(c) for out, c in TEXTS.items()}
    rows = require(raw, REQUIRED).select(
        strip_marker("title").alias("movie_title"), F.col("year").alias("release_year"), "rank", "loaded_at",
        *[value.alias(name) for name, value in fields.items()])
    # Inverting the bits turns the order of ranks round.
    best = [F.max(F.when(F.col(f).isNotNull(), F.struct(F.bitwise_not("rank").alias("rank"), "loaded_at", F.col(f).alias("value"))))
            .alias(f) for f in fields]
    films = rows.groupBy(*DEDUP_KEYS).agg(F.min("rank").alias("movie_id"), *best)
    filled = [F.when(F.bitwise_not(f"{f}.rank") > F.col("movie_id"), F.lit(f)) for f in fields]
    return films.select(*DEDUP_KEYS, "movie_id", *[F.col(f"{f}.value").alias(f) for f in fields],
                        F.array_compact(F.array(*filled)).alias("filled_fields"))


def _best_sql(name: str, value: str, usable: str) -> str:
    return f"max({{'r': -rank, 'l': loaded_at, 'v': {value}}}) FILTER (WHERE {usable}) AS {name}"


_FIELDS = [*MEASURE_RANGES, *TEXTS]
_BEST = [_best_sql(m, m, f"{m} IS NOT NULL AND NOT isnan({m}::DOUBLE)" + (f" AND {m} BETWEEN {r[0]} AND {r[1]}" if r else ""))
         for m, r in MEASURE_RANGES.items()]
_BEST += [_best_sql(out, f"trim({c}, ' ')", f"trim({c}, ' ') NOT IN ('', 'Unknown')") for out, c in TEXTS.items()]

#: DuckDB statement of the same records over a ``film_feed`` view.
GOLDEN_FILM_RECORDS_SQL = rf"""
WITH films AS (
  SELECT trim(regexp_replace(title, ' \(dup[0-9]*\)', '', 'g')) AS movie_title, year AS release_year,
         min(rank) AS movie_id, {', '.join(_BEST)}
  FROM film_feed WHERE rank IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)
SELECT movie_title, release_year, movie_id, {', '.join(f'{f}.v AS {f}' for f in _FIELDS)},
       list_filter([{', '.join(f"CASE WHEN -{f}.r > movie_id THEN '{f}' END" for f in _FIELDS)}],
                   lambda x: x IS NOT NULL) AS filled_fields
FROM films"""
