from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareline.functions import minutes_crossed, percent, ratio_of_sums, round_half_away, surrogate_key
from fareline.plans.trips import TRIP_KEY_COLUMNS
from fareline.schemas import RAW_SCHEMA
from tests.conftest import raw_rows


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ((10, 0, 0), (10, 10, 0), 10),
        ((10, 0, 0), (10, 0, 59), 0),
        ((10, 0, 59), (10, 1, 0), 1),
        ((10, 0, 0), (15, 0, 59), 300),
        ((10, 0, 59), (15, 1, 0), 301),
    ],
)
def test_minutes_crossed_counts_boundaries(spark, start, end, expected):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 10, *start), datetime(2024, 1, 10, *end))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(minutes_crossed("a", "b")).first()[0] == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_minutes_crossed_ignores_session_zone_across_dst_gap(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(datetime(2024, 3, 10, 1, 50, 30), datetime(2024, 3, 10, 2, 30, 10))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(minutes_crossed("a", "b")).first()[0] == 40
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_trip_key_of_base_row(spark):
    import hashlib

    df = raw_rows(spark, {})
    got = df.select(surrogate_key(TRIP_KEY_COLUMNS, RAW_SCHEMA)).first()[0]
    text = "2024-01-10 10:00:00|2024-01-10 10:10:00|1|2|1|13.5"
    assert got == hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "total,text",
    [
        (13.5, "13.5"),
        (12.0, "12.0"),
        (None, "_"),
        (-7.25, "-7.25"),
        (1e7, "10000000.0"),
        (12345678.9, "12345678.9"),
        (0.0001, "0.0001"),
        (-0.0, "-0.0"),
        (float("nan"), "nan"),
        (float("inf"), "inf"),
        (3e25, "3.0E25"),
    ],
)
def test_trip_key_text_of_amounts(spark, total, text):
    import hashlib

    df = raw_rows(spark, {"total_amount": total})
    got = df.select(surrogate_key(TRIP_KEY_COLUMNS, RAW_SCHEMA)).first()[0]
    expect = f"2024-01-10 10:00:00|2024-01-10 10:10:00|1|2|1|{text}"
    assert got == hashlib.md5(expect.encode()).hexdigest()


def test_null_key_parts_keep_their_position(spark):
    a = raw_rows(spark, {"dropoff_location_id": None, "vendor_id": 2})
    b = raw_rows(spark, {"dropoff_location_id": 2, "vendor_id": None})
    ka = a.select(surrogate_key(TRIP_KEY_COLUMNS, RAW_SCHEMA)).first()[0]
    kb = b.select(surrogate_key(TRIP_KEY_COLUMNS, RAW_SCHEMA)).first()[0]
    assert ka != kb


def test_round_half_away_matches_binary_value(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.0, 2.5, -2.5, 0.13, None]
    got0 = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert got0[1:3] == [3.0, -3.0]


def test_ratio_of_sums_is_null_on_zero_or_no_rows(spark):
    df = spark.createDataFrame([(1.0, 0.0, True), (2.0, 0.0, True), (5.0, 4.0, False)], "n double, d double, p boolean")
    r = df.agg(
        ratio_of_sums("n", "d", F.col("p")).alias("a"),
        ratio_of_sums("n", "d", F.lit(False)).alias("b"),
        ratio_of_sums("n", "d").alias("c"),
        percent(F.lit(1), F.lit(3), 4).alias("pct"),
    ).first()
    assert r.a is None and r.b is None and r.c == 2.0 and r.pct == 33.3333
