"""Every query with a DuckDB statement matches it on the test tables."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck, rows_of
from marquee.jobs import feeds, star
from marquee.plans import analytics as A
from marquee.plans import golden as G
from marquee.plans import profiling as P
from marquee.plans import quality as Q
from marquee.plans import staging as S
from marquee.plans import uploads as U

AUDIT = {"dbt_updated_at", "dim_created_at", "bridge_created_at", "fact_created_at"}

CASES = [
    ("stg_movies_cleaned", star.stg_movies_cleaned, S.STG_MOVIES_CLEANED_SQL, False),
    ("stg_movies_enriched", star.stg_movies_enriched, S.STG_MOVIES_ENRICHED_SQL, False),
    ("required_field_rejects", star.required_field_rejects, S.REQUIRED_FIELD_REJECTS_SQL, False),
    ("box_office_by_decade", star.box_office_by_decade, A.BOX_OFFICE_BY_DECADE_SQL, True),
    ("genre_performance", star.genre_performance, A.GENRE_PERFORMANCE_SQL, False),
    ("actor_filmography_stats", star.actor_filmography_stats, A.ACTOR_FILMOGRAPHY_STATS_SQL, False),
    ("country_performance", star.country_performance, A.COUNTRY_PERFORMANCE_SQL, False),
    ("director_performance", star.director_performance, A.DIRECTOR_PERFORMANCE_SQL, False),
    ("language_share_by_decade", star.language_share_by_decade, A.LANGUAGE_SHARE_BY_DECADE_SQL, False),
    ("rating_category_by_decade", star.rating_category_by_decade, A.RATING_CATEGORY_BY_DECADE_SQL, False),
    ("runtime_category_by_era", star.runtime_category_by_era, A.RUNTIME_CATEGORY_BY_ERA_SQL, False),
    ("oscar_category_box_office", star.oscar_category_box_office, A.OSCAR_CATEGORY_BOX_OFFICE_SQL, False),
    ("top_movies_per_decade", star.top_movies_per_decade, A.TOP_MOVIES_PER_DECADE_SQL, False),
    ("actor_coappearance_pairs", star.actor_coappearance_pairs, A.ACTOR_COAPPEARANCE_PAIRS_SQL, False),
    ("director_actor_pairs", star.director_actor_pairs, A.DIRECTOR_ACTOR_PAIRS_SQL, False),
    ("genre_pair_cooccurrence", star.genre_pair_cooccurrence, A.GENRE_PAIR_COOCCURRENCE_SQL, False),
    ("rating_source_correlation_by_decade", star.rating_source_correlation_by_decade,
     A.RATING_SOURCE_CORRELATION_BY_DECADE_SQL, False),
    ("box_office_running_total_by_year", star.box_office_running_total_by_year,
     A.BOX_OFFICE_RUNNING_TOTAL_BY_YEAR_SQL, False),
    ("film_profile_wide", star.film_profile_wide, A.FILM_PROFILE_WIDE_SQL, False),
    ("remake_titles", star.remake_titles, A.REMAKE_TITLES_SQL, False),
    ("year_coverage_gaps", star.year_coverage_gaps, A.YEAR_COVERAGE_GAPS_SQL, False),
    ("data_quality_report", star.data_quality_report, Q.DATA_QUALITY_REPORT_SQL, True),
    ("quality_failures", star.quality_failures, Q.QUALITY_FAILURES_SQL, False),
    ("quality_summary", star.quality_summary, Q.QUALITY_SUMMARY_SQL, False),
    ("out_of_range_rows", star.out_of_range_rows, Q.OUT_OF_RANGE_ROWS_SQL, False),
    ("assert_movie_count", star.assert_movie_count, Q.ASSERT_MOVIE_COUNT_SQL, False),
    ("assert_rating_consistency", star.assert_rating_consistency, Q.ASSERT_RATING_CONSISTENCY_SQL, False),
    ("source_tests", star.source_tests, Q.SOURCE_TESTS_SQL, False),
    ("load_volume_by_day", feeds.load_volume_by_day, P.LOAD_VOLUME_BY_DAY_SQL, False),
    ("null_rates_by_load", feeds.null_rates_by_load, P.NULL_RATES_BY_LOAD_SQL, False),
    ("unstripped_dup_markers", feeds.unstripped_dup_markers, P.UNSTRIPPED_DUP_MARKERS_SQL, False),
    ("column_profile", feeds.column_profile, P.COLUMN_PROFILE_SQL, False),
    ("case_variant_directors", feeds.case_variant_directors, P.CASE_VARIANT_DIRECTORS_SQL, False),
    ("rating_drift_by_load", feeds.rating_drift_by_load, P.RATING_DRIFT_BY_LOAD_SQL, False),
    ("dup_marker_forms", feeds.dup_marker_forms, P.DUP_MARKER_FORMS_SQL, False),
    ("near_duplicate_titles", feeds.near_duplicate_titles, P.NEAR_DUPLICATE_TITLES_SQL, False),
    ("list_hygiene_issues", feeds.list_hygiene_issues, P.LIST_HYGIENE_ISSUES_SQL, False),
    ("reconcile_uploads", feeds.reconcile_uploads, U.RECONCILE_UPLOADS_SQL, False),
    ("landed_file_inventory", feeds.landed_file_inventory, U.LANDED_FILE_INVENTORY_SQL, False),
    ("unlogged_landed_objects", feeds.unlogged_landed_objects, U.UNLOGGED_LANDED_OBJECTS_SQL, False),
    ("golden_film_records", feeds.golden_film_records, G.GOLDEN_FILM_RECORDS_SQL, False),
    ("load_source_uploads", feeds.load_source_uploads, U.LOAD_SOURCE_UPLOADS_SQL, False),
    ("upload_volume_by_day", feeds.upload_volume_by_day, U.UPLOAD_VOLUME_BY_DAY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb(spark, folder, name, job, sql, ordered):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    actual = rows_of(job(spark, tables), drop=AUDIT)
    expected = duck(tables, sql)
    assert_same_rows(actual, expected, ordered=ordered)
