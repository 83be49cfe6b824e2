"""Column functions on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.functions import calendar_parts, parse_iso_timestamp, text_key, utc_date
from tidepool.functions.keys import weighted_choice

UTC = dt.timezone.utc


@pytest.mark.parametrize("text,want", [
    ("2024-01-07T10:00:00", dt.datetime(2024, 1, 7, 10, tzinfo=UTC)),
    ("2024-01-07 10:00:00.5", dt.datetime(2024, 1, 7, 10, 0, 0, 500000, tzinfo=UTC)),
    ("2024-01-14T23:59:59.999999", dt.datetime(2024, 1, 14, 23, 59, 59, 999999, tzinfo=UTC)),
    ("2024-01-07T01:00:00+02:00", dt.datetime(2024, 1, 6, 23, tzinfo=UTC)),
    ("2024-01-07T01:00:00-05:00", dt.datetime(2024, 1, 7, 6, tzinfo=UTC)),
    ("2024-01-07T01:00:00Z", dt.datetime(2024, 1, 7, 1, tzinfo=UTC)),
    ("not a time", None),
    ("", None),
    ("2026-02-31T10:00:00", None),
    ("1771200000", None),
    (" 2024-01-07T10:00:00", None),
    ("2024-01-07T10:00:00.1234567", None),
    ("2024-01-07", None),
    ("2024-01-07T10:00:00Z\n", None),
    ("2024-01-07T10:00:00\n", None),
    (None, None),
])
def test_parse_iso_timestamp(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.unix_micros(parse_iso_timestamp(F.col("t"))).alias("m")).collect()[0].m
    expect = None if want is None else int(want.timestamp() * 1_000_000)
    if want is not None:
        expect = int((want - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
    assert got == expect


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-01-07T23:30:00",)], "t string")
    expr = utc_date(parse_iso_timestamp(F.col("t")))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = df.select(expr.alias("d")).collect()[0].d
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = df.select(expr.alias("d")).collect()[0].d
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ny == tokyo == dt.date(2024, 1, 7)


@pytest.mark.parametrize("day,year,dow,week", [
    ("2021-01-01", 2021, 6, 53),
    ("2023-01-01", 2023, 1, 52),
    ("2024-01-06", 2024, 7, 1),
    ("2024-01-07", 2024, 1, 1),
    ("2024-02-29", 2024, 5, 9),
    ("2024-12-30", 2024, 2, 1),
])
def test_calendar_parts(spark, day, year, dow, week):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    r = calendar_parts(df, "d").collect()[0]
    assert (r.year, r.day_of_week, r.week_of_year) == (year, dow, week)


def test_text_key_known_value_and_null(spark):
    df = spark.createDataFrame([("Chrome",), (None,)], "b string")
    got = [r.k for r in df.select(text_key(F.col("b")).alias("k")).collect()]
    assert got == [686450898363347394, None]


def test_weighted_choice_never_picks_zero_weight(spark):
    df = spark.range(5000).select(
        weighted_choice(F.abs(F.xxhash64("id")), ["a", "b", "c"], [0, 1, 3]).alias("v"))
    counts = {r.v: r["count"] for r in df.groupBy("v").count().collect()}
    assert "a" not in counts
    assert 0.65 < counts["c"] / 5000 < 0.85


def test_last_microsecond_of_a_day_in_any_year(spark):
    from tidepool.functions.time import utc_date, utc_hour

    years = ["1900", "1969", "2300", "9999"]
    rows = (spark.createDataFrame([(f"{y}-12-31T23:59:59.999999Z",) for y in years], "t string")
            .select(F.col("t").cast("timestamp").alias("ts")).select(utc_date("ts").cast("string").alias("d"), utc_hour("ts").alias("h")))
    assert [tuple(r) for r in rows.collect()] == [(f"{y}-12-31", 23) for y in years]
