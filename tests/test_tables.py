"""Versioned publishing: a stopped write is never read, and nothing is replaced in place."""

from __future__ import annotations

import os

import pytest

from marquee.sources.feed import RAW_SCHEMA
from marquee.sources.tables import committed_versions, ensure_table, publish_table, read_table


def test_partial_version_is_ignored(spark, scratch):
    first = publish_table(spark.createDataFrame([(1,)], "x int"), scratch, "t", "v1")
    # A version folder without a commit marker, as a stopped write leaves it.
    os.makedirs(os.path.join(scratch, "t", "v2"))
    with open(os.path.join(scratch, "t", "v2", "part-0.parquet"), "w") as f:
        f.write("not parquet")
    assert committed_versions(spark, f"{scratch}/t") == ["v1"]
    assert [r.x for r in read_table(spark, scratch, "t").collect()] == [1]
    publish_table(spark.createDataFrame([(2,)], "x int"), scratch, "t", "v3")
    assert [r.x for r in read_table(spark, scratch, "t").collect()] == [2]
    assert os.path.isdir(first)
    with pytest.raises(Exception):
        publish_table(spark.createDataFrame([(3,)], "x int"), scratch, "t", "v3")


def test_ensure_table_creates_once(spark, scratch):
    path = ensure_table(spark, scratch, "raw", RAW_SCHEMA)
    assert read_table(spark, scratch, "raw").schema == RAW_SCHEMA
    assert ensure_table(spark, scratch, "raw", RAW_SCHEMA) == path
