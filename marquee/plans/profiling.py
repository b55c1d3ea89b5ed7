"""Profiles of the raw feed and the cleaned films: nulls, volumes, blemishes, variants.

Wide checks are computed in one aggregate pass and turned into rows with
``inline``, so a table is scanned once however many columns are profiled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.tokens import split_tokens
from marquee.plans.staging import STAGING_SQL_CTES
from marquee.sources.feed import CHART_COLUMNS, LIST_COLUMNS

MEASURES = ["imdb_rating", "rotten_tomatoes_pct", "metacritic_score", "runtime_mins", "oscars_won",
            "box_office_millions"]

LIST_ISSUES = ["null", "blank", "padded", "trailing_pipe", "spaced_separator", "empty_token", "repeated_token"]

# Duplicate markers in any form: '(' or '[', 'dup' in any case, optional digits, ')' or ']'.
LOOSE_MARKER = r"(?i)[(\[]dup[0-9]*[)\]]"


def column_profile(cleaned: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__n"), F.count_if(F.col(c).isNull()).alias(f"{c}__z"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__avg")]
    wide = cleaned.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"),
                              F.col(f"{c}__z").cast("bigint").alias("nulls"),
                              F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
                              F.col(f"{c}__avg").alias("mean_value")) for c in columns])
    return wide.select(F.inline(rows))


def null_rates_by_load(raw: DataFrame, columns: list[str] = CHART_COLUMNS) -> DataFrame:
    """Per load (rows sharing one ``loaded_at``) and chart field: rows, nulls, null rate."""
    per_load = raw.groupBy("loaded_at").agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}__z") for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__z").alias("nulls")) for c in columns])
    return (per_load.select("loaded_at", "rows", F.inline(rows))
            .select("loaded_at", "column_name", "rows", "nulls",
                    (F.col("nulls") / F.col("rows")).alias("null_rate")))


def load_volume_by_day(raw: DataFrame) -> DataFrame:
    missing = F.col("rank").isNull() | F.col("title").isNull() | F.col("year").isNull()
    return raw.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("rows"),
        F.count_distinct("rank").alias("distinct_ranks"),
        F.count_if(missing).cast("bigint").alias("missing_required"),
    )


def case_variant_directors(cleaned: DataFrame) -> DataFrame:
    """Director names that occur in more than one letter case."""
    tokens = cleaned.select("movie_title", "release_year",
                            F.explode(F.array_distinct(split_tokens("director_raw"))).alias("name"))
    per_film = tokens.withColumn("folded_name", F.lower("name"))
    groups = per_film.groupBy("folded_name").agg(
        F.array_sort(F.collect_set("name")).alias("spellings"),
        F.count_distinct("movie_title", "release_year").alias("films"))
    return groups.where(F.size("spellings") >= 2)


def near_duplicate_titles(cleaned: DataFrame) -> DataFrame:
    """Cleaned films of one year whose titles fold to the same text."""
    no_marker = F.regexp_replace(F.col("movie_title"), LOOSE_MARKER, "")
    folded = F.trim(F.regexp_replace(F.lower(no_marker), r"\s+", " "))
    groups = cleaned.groupBy(folded.alias("folded_title"), "release_year").agg(
        F.count("*").alias("films"), F.array_sort(F.collect_set("movie_title")).alias("titles"))
    return groups.where(F.col("films") >= 2)


def unstripped_dup_markers(cleaned: DataFrame) -> DataFrame:
    t = F.lower(F.col("movie_title"))
    return (cleaned.where(t.contains("(dup") | t.contains("[dup"))
            .select("movie_id", "movie_title", "release_year"))


def _list_issue_flags(c: str) -> list:
    col = F.col(c)
    stripped = F.trim(col)
    blank = col.isNotNull() & (stripped == "")
    not_blank = col.isNotNull() & (stripped != "")
    tokens = split_tokens(col)
    return [
        col.isNull(),
        blank,
        not_blank & (col.startswith(" ") | col.endswith(" ")),
        not_blank & stripped.endswith("|"),
        col.contains(" |") | col.contains("| "),
        # A token other than the last is empty: only spaces between the start or a pipe and the next pipe.
        col.rlike(r"(^|\|) *\|"),
        col.isNotNull() & (F.size(F.array_distinct(tokens)) < F.size(tokens)),
    ]


def list_hygiene_issues(raw: DataFrame, columns: list[str] = LIST_COLUMNS) -> DataFrame:
    """Rows with each kind of blemish in each list field; all pairs, zeros included."""
    aggs = []
    for c in columns:
        for issue, cond in zip(LIST_ISSUES, _list_issue_flags(c)):
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias(f"{c}__{issue}"))
    wide = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("issue"),
                              F.col(f"{c}__{i}").alias("rows")) for c in columns for i in LIST_ISSUES])
    return wide.select(F.inline(rows))


# ---------------------------------------------------------------- DuckDB oracles
# Independent DuckDB statements over ``film_feed``, used by tests.

LOAD_VOLUME_BY_DAY_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows, count(DISTINCT rank) AS distinct_ranks,
       count(*) FILTER (WHERE rank IS NULL OR title IS NULL OR year IS NULL) AS missing_required
FROM film_feed GROUP BY 1"""

NULL_RATES_BY_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT loaded_at, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_rate FROM film_feed GROUP BY loaded_at"
    for c in CHART_COLUMNS)

UNSTRIPPED_DUP_MARKERS_SQL = f"""WITH {STAGING_SQL_CTES}
SELECT movie_id, movie_title, release_year FROM cleaned
WHERE contains(lower(movie_title), '(dup') OR contains(lower(movie_title), '[dup')"""

COLUMN_PROFILE_SQL = f"WITH {STAGING_SQL_CTES} " + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"avg(CAST({c} AS DOUBLE)) AS mean_value FROM cleaned" for c in MEASURES)

CASE_VARIANT_DIRECTORS_SQL = f"""WITH {STAGING_SQL_CTES},
t AS (SELECT DISTINCT movie_title, release_year,
             unnest(list_filter(list_transform(string_split(director_raw, '|'), lambda x: trim(x)),
                                lambda x: x <> '')) AS name FROM cleaned)
SELECT lower(name) AS folded_name, list_sort(list_distinct(list(name))) AS spellings,
       count(DISTINCT (movie_title, release_year)) AS films
FROM t GROUP BY 1 HAVING count(DISTINCT name) >= 2"""


def rating_drift_by_load(raw: DataFrame) -> DataFrame:
    """Per daily load: rows, mean and spread of audience and critic ratings, out-of-range share.

    A load whose ratings move away from the others, or that brings many
    out-of-range values, points at a feed problem before it reaches the marts.
    """
    imdb, rt = F.col("imdb_rating"), F.col("rotten_tomatoes_pct").cast("double")
    bad = (imdb.isNotNull() & ((imdb < 0) | (imdb > 10))) | (rt.isNotNull() & ((rt < 0) | (rt > 100)))
    return raw.groupBy("loaded_at").agg(
        F.count("*").alias("rows"),
        F.avg(imdb).alias("avg_imdb"),
        F.stddev_samp(imdb).alias("stddev_imdb"),
        F.avg(rt).alias("avg_rotten_tomatoes"),
        F.stddev_samp(rt).alias("stddev_rotten_tomatoes"),
        (F.count_if(bad) / F.count("*")).alias("out_of_range_share"),
    )


RATING_DRIFT_BY_LOAD_SQL = """
SELECT loaded_at, count(*) AS rows, avg(imdb_rating) AS avg_imdb, stddev_samp(imdb_rating) AS stddev_imdb,
       avg(rotten_tomatoes_pct) AS avg_rotten_tomatoes, stddev_samp(rotten_tomatoes_pct) AS stddev_rotten_tomatoes,
       count(*) FILTER (WHERE (imdb_rating < 0 OR imdb_rating > 10)
                          OR (rotten_tomatoes_pct < 0 OR rotten_tomatoes_pct > 100)) / count(*) AS out_of_range_share
FROM film_feed GROUP BY loaded_at"""

NEAR_DUPLICATE_TITLES_SQL = f"""WITH {STAGING_SQL_CTES},
f AS (SELECT trim(regexp_replace(lower(regexp_replace(movie_title, '(?i)[(\\[]dup[0-9]*[)\\]]', '', 'g')),
                                 '\\s+', ' ', 'g')) AS folded_title, release_year, movie_title FROM cleaned)
SELECT folded_title, release_year, count(*) AS films, list_sort(list_distinct(list(movie_title))) AS titles
FROM f GROUP BY folded_title, release_year HAVING count(*) >= 2"""


def _hygiene_sql(c: str) -> list[str]:
    toks = f"list_filter(list_transform(string_split({c}, '|'), lambda t: trim(t)), lambda t: t <> '')"
    conds = {
        "null": f"{c} IS NULL",
        "blank": f"{c} IS NOT NULL AND trim({c}) = ''",
        "padded": f"trim({c}) <> '' AND (starts_with({c}, ' ') OR ends_with({c}, ' '))",
        "trailing_pipe": f"trim({c}) <> '' AND ends_with(trim({c}), '|')",
        "spaced_separator": f"contains({c}, ' |') OR contains({c}, '| ')",
        "empty_token": f"regexp_matches({c}, '(^|\\|) *\\|')",
        "repeated_token": f"len(list_distinct({toks})) < len({toks})",
    }
    return [f"SELECT '{c}' AS column_name, '{i}' AS issue, count(*) FILTER (WHERE {conds[i]}) AS rows FROM film_feed"
            for i in LIST_ISSUES]


LIST_HYGIENE_ISSUES_SQL = "\nUNION ALL\n".join(q for c in LIST_COLUMNS for q in _hygiene_sql(c))


# First duplicate marker of a title, in any case and bracket, with an optional leading space.
MARKER_FORM = r"(?i)( ?[(\[]dup[0-9]*[)\]])"


def dup_marker_forms(raw: DataFrame) -> DataFrame:
    """Raw rows per form of duplicate marker in the title, and whether cleaning removes that form.

    Digits are shown as ``N`` so ' (dup2)' and ' (dup17)' count as one form.
    Forms that cleaning keeps (no leading space, other case or brackets)
    explain titles that survive as near duplicates.
    """
    marker = F.regexp_extract(F.col("title"), MARKER_FORM, 1)
    form = F.regexp_replace(marker, "[0-9]+", "N")
    marked = raw.where(F.col("title").isNotNull()).select(form.alias("marker_form")).where(F.col("marker_form") != "")
    return (marked.groupBy("marker_form").agg(F.count("*").alias("rows"))
            .withColumn("removed_by_cleaning", F.col("marker_form").rlike(r"^ \(dupN?\)$")))


DUP_MARKER_FORMS_SQL = r"""
SELECT marker_form, count(*) AS rows, regexp_matches(marker_form, '^ \(dupN?\)$') AS removed_by_cleaning
FROM (SELECT regexp_replace(regexp_extract(title, '(?i)( ?[(\[]dup[0-9]*[)\]])', 1), '[0-9]+', 'N', 'g')
             AS marker_form FROM film_feed WHERE title IS NOT NULL)
WHERE marker_form <> '' GROUP BY marker_form"""
