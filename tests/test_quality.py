"""Data tests catch each injected defect and pass on clean tables."""

from __future__ import annotations

from marquee.operators.quality import DataTest, evaluate
from marquee.plans import quality


def test_range_checks(spark):
    df = spark.createDataFrame(
        [(1, "a", 2000, 10.1, 50), (2, "b", 2000, -0.1, 50), (3, "c", 2000, 5.0, 101), (4, "d", 2000, 0.0, 0),
         (5, "e", 2000, 10.0, 100), (6, "f", 2000, None, None)],
        "movie_id bigint, movie_title string, release_year bigint, imdb_rating double, rotten_tomatoes_pct bigint")
    rows = quality.out_of_range_rows(df).collect()
    assert sorted((r.movie_id, r.check_name) for r in rows) == [
        (1, "IMDb Range (0-10)"), (2, "IMDb Range (0-10)"), (3, "RT Range (0-100)")]


def test_not_null_unique_accepted_relationships(spark):
    child = spark.createDataFrame([(1, 1), (None, 2), (1, 99), (3, None)], "movie_id bigint, genre_id bigint")
    parent = spark.createDataFrame([(1,), (2,)], "genre_id bigint")
    labels = spark.createDataFrame([("Good",), ("Nope",), (None,)], "rating_category string")
    tests = [DataTest("c", "movie_id", "not_null"), DataTest("c", "movie_id", "unique"),
             DataTest("c", "genre_id", "relationships", parent=("p", "genre_id")),
             DataTest("l", "rating_category", "accepted_values", ("Good", "Average"))]
    res = {(r.relation, r.column_name, r.test): r.failures
           for r in evaluate(tests, {"c": child, "p": parent, "l": labels}).collect()}
    assert res == {("c", "movie_id", "not_null"): 1, ("c", "movie_id", "unique"): 1,
                   ("c", "genre_id", "relationships"): 1, ("l", "rating_category", "accepted_values"): 1}


def test_movie_count_assertion(spark):
    movies = spark.createDataFrame([(i,) for i in range(94)], "movie_id bigint")
    assert quality.assert_movie_count(movies, 95).first()["movie_count"] == 94
    assert quality.assert_movie_count(movies, 94).count() == 0


def test_orphan_bridges(spark):
    movies = spark.createDataFrame([(1,), (2,)], "movie_id bigint")
    ok = spark.createDataFrame([(1,), (2,)], "movie_id bigint")
    bad = spark.createDataFrame([(1,), (3,), (None,)], "movie_id bigint")
    bridges = {"bridge_movie_genre": ok, "bridge_movie_actor": bad, "bridge_movie_director": ok}
    rows = quality.assert_no_orphan_bridges(bridges, movies).collect()
    assert [(r.bridge_table, r.orphan_count) for r in rows] == [("bridge_movie_actor", 2)]


def test_rating_consistency(spark):
    fact = spark.createDataFrame([(1, "a", 9.0, 0), (2, "b", 8.9, 1), (3, "c", None, 1), (4, "d", 9.5, 1)],
                                 "movie_id bigint, movie_title string, imdb_rating double, is_masterpiece int")
    rows = quality.assert_rating_consistency(fact).collect()
    assert sorted((r.movie_id, r.issue) for r in rows) == [
        (1, "Rating >= 9.0 but flag = 0"), (2, "Rating < 9.0 but flag = 1"), (3, "Rating < 9.0 but flag = 1")]


def test_report_on_empty_input(spark):
    from marquee.plans import staging
    from marquee.sources.feed import RAW_SCHEMA
    raw = spark.createDataFrame([], RAW_SCHEMA)
    cleaned = staging.stg_movies_cleaned(raw)
    report = quality.data_quality_report(cleaned, staging.stg_movies_enriched(cleaned)).collect()
    assert len(report) == 13
    stats = [r for r in report if r.category == "Statistics"]
    assert all(r.value is None and r.status == "INFO" for r in stats)
    assert [r.category for r in report][:2] == ["Row Counts", "Row Counts"]


def test_suite_has_97_tests():
    assert len(quality.ALL_TESTS) == 97
    kinds = [t.kind for t in quality.ALL_TESTS]
    assert (kinds.count("not_null"), kinds.count("unique"), kinds.count("accepted_values"),
            kinds.count("relationships"), kinds.count("assertion")) == (58, 16, 7, 13, 3)


def test_keys_of_all_children_are_counted_in_one_pass(spark):
    tables = {"p": spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long"),
              "a": spark.createDataFrame([(1,), (3,), (3,), (None,)], "p_id long"),
              "b": spark.createDataFrame([(2,), (3,), (4,)], "p_id int"), "c": spark.createDataFrame([], "p_id long")}
    found = evaluate([DataTest(t, "p_id", "relationships", parent=("p", "id")) for t in "abc"], tables)
    assert [(r.relation, r.failures, r.status) for r in found.collect()] == [("a", 2, "FAIL"), ("b", 2, "FAIL"), ("c", 0, "PASS")]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_each_group_of_tests_is_computed_in_tasks_of_its_own(spark):
    names = spark.range(1000).selectExpr("id", "cast(id as string) as name").repartition(1)
    tests = [DataTest(rel, "name", kind) for rel in ("a", "b") for kind in ("not_null", "unique")]
    plan = evaluate(tests, {"a": names, "b": names})._jdf.queryExecution().executedPlan().toString()
    union = plan[plan.index("Union"):]
    assert union.count("Exchange SinglePartition, REPARTITION_BY_NUM") >= len(tests)
