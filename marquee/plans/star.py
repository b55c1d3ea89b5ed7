"""Composition of the sixteen models from a raw chart table.

``build`` makes every model in dependency order and hands each to a
``store`` callback (publishing it, for example), so later models read what was
stored instead of recomputing the lineage.  ``Relations`` builds models on
first use, for checks that need only some of them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from marquee.plans import marts, quality, staging

STAGING = ["stg_movies_cleaned", "stg_movies_enriched", "data_quality_report"]
DIMENSIONS = ["dim_movies", "dim_time", "dim_genres", "dim_actors", "dim_directors", "dim_countries",
              "dim_languages"]
BRIDGES = ["bridge_movie_genre", "bridge_movie_actor", "bridge_movie_director", "bridge_movie_country",
           "bridge_movie_language"]
FACTS = ["fact_movie_performance"]
ALL_RELATIONS = STAGING + DIMENSIONS + BRIDGES + FACTS

# Output order inside each published mart (rows are sorted within files only).
SORT_KEYS = {
    "dim_movies": ["movie_id"], "dim_time": ["time_id"], "dim_genres": ["genre_id"],
    "dim_actors": ["actor_id"], "dim_directors": ["director_id"], "dim_countries": ["country_id"],
    "dim_languages": ["language_id"], "fact_movie_performance": ["movie_id"],
    "bridge_movie_genre": ["movie_id", "genre_id"], "bridge_movie_actor": ["movie_id", "actor_id"],
    "bridge_movie_director": ["movie_id", "director_id"], "bridge_movie_country": ["movie_id", "country_id"],
    "bridge_movie_language": ["movie_id", "language_id"],
}


def build(raw: DataFrame, run_ts=None, expected_rows: int = quality.DEFAULT_EXPECTED_ROWS,
          store: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every model as a DataFrame, built in dependency order.

    ``store(name, df)`` is called on each model as soon as it is built and
    returns the DataFrame that downstream models read (for example the
    published table read back).  Without it the models stay lazy.
    """
    keep = store or (lambda _name, df: df)
    out: dict[str, DataFrame] = {}
    out["stg_movies_cleaned"] = keep("stg_movies_cleaned", staging.stg_movies_cleaned(raw, run_ts))
    cleaned = out["stg_movies_cleaned"]
    out["stg_movies_enriched"] = keep("stg_movies_enriched", staging.stg_movies_enriched(cleaned))
    enriched = out["stg_movies_enriched"]
    out["data_quality_report"] = keep("data_quality_report",
                                      quality.data_quality_report(cleaned, enriched, expected_rows))
    out["dim_movies"] = keep("dim_movies", marts.dim_movies(enriched, run_ts))
    out["dim_time"] = keep("dim_time", marts.dim_time(enriched, run_ts))
    for name in DIMENSIONS[2:]:
        out[name] = keep(name, marts.lookup_dimension(name, cleaned, enriched, run_ts))
    films = {"dim_movies": out["dim_movies"], "cleaned": cleaned}
    for name in BRIDGES:
        out[name] = keep(name, marts.bridge(name, films, out, run_ts))
    out["fact_movie_performance"] = keep("fact_movie_performance",
                                         marts.fact_movie_performance(out["dim_movies"], run_ts))
    return out


class Relations(Mapping):
    """The models of one raw table, each built on first use and stored once.

    Checks often need a handful of models; building only those (and what they
    depend on) avoids computing the whole schema.  ``store`` decides how a
    built model is kept, for example a lineage-cutting checkpoint.
    """

    def __init__(self, raw: DataFrame, store: Callable[[str, DataFrame], DataFrame],
                 run_ts=None, expected_rows: int = quality.DEFAULT_EXPECTED_ROWS):
        self.raw, self.store, self.run_ts, self.expected_rows = raw, store, run_ts, expected_rows
        self._built: dict[str, DataFrame] = {}

    def _make(self, name: str) -> DataFrame:
        ts = self.run_ts
        if name == "film_feed":
            return self.raw
        if name == "stg_movies_cleaned":
            return staging.stg_movies_cleaned(self.raw, ts)
        if name == "stg_movies_enriched":
            return staging.stg_movies_enriched(self["stg_movies_cleaned"])
        if name == "data_quality_report":
            return quality.data_quality_report(self["stg_movies_cleaned"], self["stg_movies_enriched"],
                                               self.expected_rows)
        if name == "dim_movies":
            return marts.dim_movies(self["stg_movies_enriched"], ts)
        if name == "dim_time":
            return marts.dim_time(self["stg_movies_enriched"], ts)
        if name in marts.LOOKUP_DIMENSIONS:
            return marts.lookup_dimension(name, self["stg_movies_cleaned"], self["stg_movies_enriched"], ts)
        if name in marts.BRIDGES:
            source, _, dim_name, _ = marts.BRIDGES[name]
            films = {source: self["dim_movies"] if source == "dim_movies" else self["stg_movies_cleaned"]}
            return marts.bridge(name, films, {dim_name: self[dim_name]}, ts)
        if name == "fact_movie_performance":
            return marts.fact_movie_performance(self["dim_movies"], ts)
        raise KeyError(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            df = self._make(name)
            self._built[name] = df if name == "film_feed" else self.store(name, df)
        return self._built[name]

    def __iter__(self):
        return iter(["film_feed"] + ALL_RELATIONS)

    def __len__(self) -> int:
        return len(ALL_RELATIONS) + 1


def movies_with_director_list(raw: DataFrame, run_ts=None, columns: Sequence[str] | None = None) -> DataFrame:
    """``dim_movies`` rows that also carry the cleaned ``director_raw`` list; ``columns`` as for cleaned films."""
    cleaned = staging.stg_movies_cleaned(raw, run_ts, columns)
    enriched = staging.stg_movies_enriched(cleaned, keep=["director_raw"])
    return marts.dim_movies(enriched, run_ts, keep=["director_raw"])
