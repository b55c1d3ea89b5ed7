"""Line parsing checked against a straightforward Python parser, and landing round trips."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from marquee.plans import ingest
from marquee.sources.feed import CHART_COLUMNS, CHART_HEADER, RAW_FIELDS
from marquee.sources.landing import csv_field, file_inventory, land, reconcile
from marquee.sources.storage import new_run_id

INTS = {n for n, t in RAW_FIELDS if t.typeName() == "long"}
DOUBLES = {n for n, t in RAW_FIELDS if t.typeName() == "double"}
LIMITS = {"title": 500, "main_actors": 500, "genres": 200, "director": 200, "country": 200, "language": 200}


def split_fields(text):
    """Character-by-character CSV split; None when a quote is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            value, i = "".join(buf), j + 1
            if i < n and text[i] != ",":
                return None
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            value, i = text[i:j].strip(" "), j
        fields.append(None if value in ("", "NULL", "null") else value)
        if i >= n:
            return fields
        i += 1


def brute_force(line):
    text = line[:-1] if line.endswith("\r") else line
    fields = split_fields(text)
    if fields is None:
        return "bad_quote", None
    if len(fields) != 14:
        return "field_count", None
    rec = dict(zip(CHART_COLUMNS, fields))
    nums = {k: (rec[k].strip(" ") if rec[k] is not None else None) for k in INTS | DOUBLES}
    if any(v is not None and re.fullmatch(r"[+-]?(nan|inf|infinity)", v, re.I) for v in nums.values()):
        return "non_finite", None
    if any(v is not None and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v) for v in nums.values()):
        return "bad_number", None
    if any(rec[k] is not None and len(rec[k]) > lim for k, lim in LIMITS.items()):
        return "too_long", None
    out = {}
    for k in CHART_COLUMNS:
        v = rec[k]
        if k in INTS and v is not None:
            from decimal import ROUND_HALF_UP, Decimal
            out[k] = int(Decimal(nums[k]).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        elif k in DOUBLES and v is not None:
            out[k] = float(nums[k])
        else:
            out[k] = v
    return None, out


# Made-up lines for the test, covering quoting, padding, NULL tokens and each reject reason.
ODD_LINES = [
    '1,"A, quoted ""title""",2001,Drama,Ann Lee,B Cole,US,8.5,90,120,English,1,10.5,70',
    '2,  padded  , 2002 ,Drama,,NULL,null,7.0,,95,English,0,,',
    '3,Short,2003,Drama,X,Y,US,8,90,120,English,1,10',
    '4,Long,2004,Drama,X,Y,US,8,90,120,English,1,10,70,extra',
    '5,Bad,2005,Drama,X,Y,US,n/a,90,120,English,1,10,70',
    '6,Nan,2006,Drama,X,Y,US,NaN,90,120,English,1,10,70',
    '7,Inf,2007,Drama,X,Y,US,8,90,120,English,1,-Infinity,70',
    '8,' + "T" * 501 + ',2008,Drama,X,Y,US,8,90,120,English,1,10,70',
    '9,"unterminated,2009,Drama,X,Y,US,8,90,120,English,1,10,70',
    '10,"closed"x,2010,Drama,X,Y,US,8,90,120,English,1,10,70',
    '',
    '11,Half,2011,Drama,X,Y,US,8,90,9.5,English,-2.5,10,70\r',
    '12," spaced ",2012,Drama,X,Y,US," 8.5 ",90,120,English,1,10,70',
    '13,Ab"c,2013,Drama,X,Y,US,8,90,120,English,1,10,70',
    ',,,,,,,,,,,,,',
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_brute_force(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = spark.read.parquet(os.path.join(tables, "feed_lines.parquet")).where("line_no > 1")
    odd = spark.createDataFrame([("odd.csv", i + 2, t) for i, t in enumerate(ODD_LINES)],
                                "file_path string, line_no bigint, line string")
    parsed = ingest.parse_lines(lines.unionByName(odd)).collect()
    for r in parsed:
        reason, rec = brute_force(r["line"])
        assert r["reason"] == reason, (r["line"], r["reason"], reason)
        if rec is not None:
            for k in CHART_COLUMNS:
                a, b = r[k], rec[k]
                if isinstance(b, float):
                    assert math.isclose(a, b), (k, a, b)
                else:
                    assert a == b, (k, a, b, r["line"])


def test_reject_reasons_on_odd_lines(spark):
    odd = spark.createDataFrame([("odd.csv", i + 2, t) for i, t in enumerate(ODD_LINES)],
                                "file_path string, line_no bigint, line string")
    reasons = [r["reason"] for r in ingest.parse_lines(odd).orderBy("line_no").collect()]
    assert reasons == [None, None, "field_count", "field_count", "bad_number", "non_finite", "non_finite",
                       "too_long", "bad_quote", "bad_quote", "field_count", None, None, None, None]
    half = ingest.parse_lines(odd).where("line_no = 13").first()
    assert half["runtime_mins"] == 10 and half["oscars_won"] == -3


def test_audit_law(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "feed_lines.parquet"))
    a = ingest.load_audit(lines).first()
    assert a["total_records"] + a["rejected_records"] == a["data_lines"]
    summary = ingest.ingest_file_summary(lines).collect()
    assert sum(r["accepted"] for r in summary) == a["total_records"]
    assert all(r["accepted"] + r["rejected"] == r["data_lines"] for r in summary)


def test_land_round_trip(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "film_feed.parquet"))
    location = land(raw, scratch)
    status = reconcile(raw, spark, location).first()
    assert status["status"] == "MATCH" and status["landed_rows"] == raw.count()
    text = spark.read.text(location).select(F.col("value").alias("line"))
    data = text.where(F.col("line") != CHART_HEADER).withColumn("line_no", F.lit(2).cast("bigint")) \
        .withColumn("file_path", F.lit("x"))
    back = ingest.accepted_rows(ingest.parse_lines(data), None).drop("loaded_at")

    def norm(c):
        return F.when(~F.col(c).isin("", "NULL", "null"), F.col(c)) if dict(raw.dtypes)[c] == "string" else F.col(c)

    expected = raw.select(*[norm(c).alias(c) for c in CHART_COLUMNS])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert text.where(F.col("line") == CHART_HEADER).count() >= 1


def test_land_refuses_to_replace(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "film_feed.parquet")).limit(5)
    land(raw, scratch)
    with pytest.raises(Exception):
        land(raw, scratch)


def test_file_inventory(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "film_feed.parquet"))
    location = land(raw, scratch, add_timestamp=True)
    files = file_inventory(spark, scratch).collect()
    assert files and all(f["object_key"].startswith("file:") or f["object_key"].startswith("/") for f in files)
    assert any(location.split("/")[-1] in f["object_key"] for f in files)
    assert file_inventory(spark, os.path.join(scratch, "missing-" + new_run_id())).count() == 0


def test_numbers_at_the_edge_of_rounding_and_notation(spark):
    line = "1,T,{},G,D,A,C,{},80,100,L,0,1,50"
    rows = [("0.4999999999999999999", "1"), ("0.5", "2"), ("-0.5", "3"), ("1.49", "4")]
    lines = spark.createDataFrame([("f", 2 + i, line.format(*r)) for i, r in enumerate(rows)], "file_path string, line_no long, line string")
    assert sorted((r.imdb_rating, r.year) for r in ingest.accepted_rows(ingest.parsed_lines(lines), None).collect()) == [
        (1.0, 0), (2.0, 1), (3.0, -1), (4.0, 1)]
    values = [1e21, 1.5e-20, -1.25e-5, 12345678.9, 1.234567890123e7, 1e7, 0.1, -2.5e300, 5e-324, 0.0]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in table.select(csv_field(F.col("v"), table.schema["v"].dataType)).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)
