"""Results do not depend on the session time zone."""

import pytest

from fareline.jobs import marts, reports


@pytest.mark.parametrize(
    "job",
    [marts.daily_metrics, reports.late_and_junk_pickups, reports.trip_minutes_percentiles, reports.hourly_zone_demand],
)
def test_same_result_in_any_session_zone(spark, data_dir, job):
    folder = f"{data_dir}/sf0.001"
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
