"""Audits and reports over seven trips, with the results worked out by hand."""

from datetime import date
from datetime import datetime as D

import pytest

from fareline.plans import audits, lookups, reports, restatement
from fareline.plans.marts import daily_metrics
from fareline.plans.trips import fact_trip, for_month, quarantine_trips, silver_trips, with_trip_key
from tests.conftest import dims_for, raw_rows, zone_lookup

JAN, FEB = "2024-01", "2024-02"
CREATIVE, CURB = "Creative Mobile Technologies, LLC", "Curb Mobility, LLC"
# Wednesday 10 January, ten o'clock, zone 1 to 2, unless said otherwise.
TRIPS = [
    {},
    dict(pickup_datetime=D(2024, 1, 10, 11), dropoff_datetime=D(2024, 1, 10, 11, 10), vendor_id=2, fare_amount=20.0, total_amount=24.0, payment_type=2, tip_amount=0.0),
    dict(source_month=FEB, pickup_datetime=D(2024, 2, 1, 10), dropoff_datetime=D(2024, 2, 1, 10, 20), pickup_location_id=264, dropoff_location_id=1, trip_distance=0.0),
    {},  # the first trip again
    dict(source_month=FEB),  # and once more, in the next month's file
    dict(pickup_location_id=999, payment_type=9),
    dict(fare_amount=0.0),
]


class Tables:
    def __init__(self, spark):
        self.raw, self.dims = raw_rows(spark, *TRIPS), dims_for(spark)
        self.silver = silver_trips(self.raw, self.dims).cache()
        self.fact, self.quarantine = fact_trip(self.silver), quarantine_trips(self.raw, self.dims)


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark)


EXPECTED = {
    "vendor_share_by_month": (lambda t: reports.vendor_share_by_month(t.fact, t.dims), [(JAN, CREATIVE, 1, 50.0), (JAN, CURB, 1, 50.0), (FEB, CREATIVE, 1, 100.0)]),
    "fare_per_mile_by_borough_month": (lambda t: reports.fare_per_mile_by_borough_month(t.fact, t.dims), [(JAN, "Alpha", 2, 7.5), (FEB, "Unknown", 1, None)]),
    "weekday_hour_heatmap": (lambda t: reports.weekday_hour_heatmap(t.fact, t.dims), [(3, 10, "Wednesday", 1, 13.5), (3, 11, "Wednesday", 1, 24.0), (4, 10, "Thursday", 1, 13.5)]),
    "sentinel_zone_usage": (lambda t: reports.sentinel_zone_usage(t.fact, t.dims), [(JAN, 2, 0, 0.0), (FEB, 1, 1, 100.0)]),
    "zone_pair_flows": (lambda t: reports.zone_pair_flows(t.fact), [(JAN, 1, 2, 2, 37.5, 2.0), (FEB, 264, 1, 1, 13.5, 0.0)]),
    "od_borough_matrix": (lambda t: reports.od_borough_matrix(t.fact, t.dims), [(JAN, "Alpha", "Alpha", 2, 37.5), (FEB, "Unknown", "Alpha", 1, 13.5)]),
    "busiest_hour_per_zone": (lambda t: reports.busiest_hour_per_zone(t.fact), [(1, 10, 1, 2, 50.0), (264, 10, 1, 1, 100.0)]),
    "daily_metrics_rolling_7d": (lambda t: reports.daily_metrics_rolling_7d(t.fact, t.dims), [(date(2024, 1, 10), 1, 2, 37.5), (date(2024, 2, 1), 1, 1, 13.5)]),
    "monthly_trend": (lambda t: reports.monthly_trend(t.fact), [(JAN, 2, 37.5, None), (FEB, 1, 13.5, -50.0)]),
    "service_zone_share": (lambda t: reports.service_zone_share(t.fact, t.dims), [(JAN, "Yellow Zone", 2, 37.5, 100.0), (FEB, "N/A", 1, 13.5, 100.0)]),
    "hourly_zone_demand": (lambda t: reports.hourly_zone_demand(t.fact, t.dims), [(1, 3, 10, 1, 13.5), (1, 3, 11, 1, 24.0), (264, 4, 10, 1, 13.5)]),
    "tip_rate_by_pickup_zone": (lambda t: reports.tip_rate_by_pickup_zone(t.fact, t.dims, min_trips=1), [(1, "Zone 1", 1, 100.0, 20.0)]),
    "stage_counts_by_month": (lambda t: audits.stage_counts_by_month(t.raw, t.dims), [(JAN, 5, 4, 3, 2, 1), (FEB, 2, 2, 1, 1, 0)]),
    "quarantine_by_reason": (lambda t: audits.quarantine_by_reason(t.quarantine), [(JAN, "unknown_pickup_zone", 1), (JAN, "any", 1)]),
    "duplicate_trip_report": (lambda t: audits.duplicate_trip_report(t.raw).drop("trip_sk"), [(3, 2, 2, JAN)]),
    "cross_month_duplicates": (lambda t: audits.cross_month_duplicates(t.raw, t.dims).drop("trip_sk"), [(2, JAN, FEB)]),
    "month_volume_check": (lambda t: audits.month_volume_check(t.raw), [(JAN, 5, 2.0, 1.5, False), (FEB, 2, 5.0, -0.6, False)]),
    "freshness_check": (lambda t: audits.freshness_check(t.raw, "2024-03"), [(FEB, 1, True)]),
    "late_freshness_check": (lambda t: audits.freshness_check(t.raw, "2025-01"), [(FEB, 11, False)]),
    "fact_daily_reconciliation": (lambda t: audits.fact_daily_reconciliation(t.fact, daily_metrics(t.fact, t.dims), t.dims), [(3, 3, 0, True)]),
    "payment_code_profile": (lambda t: audits.payment_code_profile(t.raw), [(JAN, 1, 3, 60.0, True), (JAN, 2, 1, 20.0, True), (JAN, 9, 1, 20.0, False), (FEB, 1, 2, 100.0, True)]),
    "late_and_junk_pickups": (lambda t: audits.late_and_junk_pickups(t.raw), [(FEB, "before_month", 1, D(2024, 1, 10, 10), D(2024, 1, 10, 10))]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(tables, name):
    report, rows = EXPECTED[name]
    got = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in report(tables).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_duplicates_with_swapped_nulls(spark):
    rows = raw_rows(spark, dict(passenger_count=None, trip_distance=1.0, tip_amount=1.0), dict(passenger_count=1.0, trip_distance=1.0, tip_amount=None))
    assert [tuple(r)[1:] for r in audits.duplicate_trip_report(rows).collect()] == [(2, 2, 1, JAN)]


def test_reload_vs_rebuild(spark):
    def trip(month, hour, **more):
        return dict(source_month=month, pickup_datetime=D(2024, 1, 10, hour), dropoff_datetime=D(2024, 1, 10, hour, 10), **more)

    mar = "2024-03"
    # February is issued again. Hours tell the trips apart.
    raw = raw_rows(
        spark,
        *(trip(JAN, 1), trip(FEB, 1)),  # the first build keeps January's
        *(trip(FEB, 2), trip(mar, 2)),  # February's hides March's, and is withdrawn
        *(trip(mar, 3), trip(FEB, 4), trip(FEB, 4), trip(JAN, 5)),
        *(trip(FEB, 6, pickup_location_id=999), trip(mar, 6, pickup_location_id=999)),  # no such zone
        *(trip(FEB, 7), trip(mar, 7)),  # still there
    )
    reissued = raw_rows(spark, trip(FEB, 1), trip(FEB, 3), trip(FEB, 4), trip(FEB, 7), trip(FEB, 8), trip(mar, 5))
    hours = {r.trip_sk: r.pickup_datetime.hour for r in with_trip_key(raw).collect()}
    got = audits.reload_vs_rebuild_diff(raw, reissued, dims_for(spark), FEB).collect()
    assert sorted((hours[r.trip_sk], *tuple(r)[1:]) for r in got) == [(1, FEB, 0, 1), (2, mar, 1, 0), (3, mar, 0, 1)]


def test_reissue_changes(spark, tables):
    reissued = silver_trips(raw_rows(spark, dict(trip_distance=3.0), dict(total_amount=99.0)), tables.dims)
    rows = audits.reissue_changes(for_month(tables.silver, JAN), reissued).collect()
    assert {(r.change, r.old_trip_distance, r.new_trip_distance) for r in rows} == {("withdrawn", 2.0, None), ("changed", 2.0, 3.0), ("added", None, 2.0)}


def test_zone_editions(spark, tables):
    edition = zone_lookup(spark, ids=[1, 2, 3, 4, 8], extra=[(3, "Alpha", "Zone 3", "Yellow Zone")]).replace("Zone 2", "Zone Two")
    changes = {r.location_id: (r.change, r.old_zone, r.new_zone) for r in lookups.zone_lookup_changes(zone_lookup(spark), edition).collect()}
    assert changes == {2: ("changed", "Zone 2", "Zone Two"), 3: ("ambiguous", None, None), 5: ("removed", "Zone 5", None), 8: ("added", None, "Zone 8")}
    lost = lookups.orphans_after_zone_revision(tables.fact, zone_lookup(spark, ids=[2])).drop("trip_sk").collect()
    assert sorted(map(tuple, lost)) == [(JAN, "pickup", 1), (JAN, "pickup", 1), (FEB, "dropoff", 1)]


def test_raw_source_reconciliation(spark):
    source = spark.createDataFrame([("a.parquet",), ("a.parquet",), ("b.parquet",)], "source_file string")
    rows = {tuple(r) for r in audits.raw_source_reconciliation(source, source.limit(2)).collect()}
    assert {r[0] for r in rows} == {"a.parquet", "b.parquet"} and sorted(r[-1] for r in rows) == [False, True]


def test_speed_profile(spark, tables):
    def trip(minute, minutes, miles, pickup=1, hour=10):
        start = D(2024, 1, 10, hour, minute)
        return dict(pickup_datetime=start, dropoff_datetime=D(2024, 1, 10, hour, minute + minutes, 30), trip_distance=miles, pickup_location_id=pickup)

    # Speeds in zone 1: 6, 6, 12, 60; in zone 2: 12.0, 12.5 and 30; one trip of less than a minute.
    rows = [trip(0, 10, 1.0), trip(1, 10, 1.0), trip(2, 10, 2.0), trip(3, 1, 1.0), trip(4, 5, 0.0), trip(5, 0, 1.0)]
    rows += [trip(6, 10, 2.0, 2), trip(7, 24, 5.0, 2), trip(8, 10, 5.0, 2), trip(9, 5, 0.0, 2, hour=9)]
    fact = fact_trip(silver_trips(raw_rows(spark, *rows), tables.dims))
    assert {tuple(r) for r in reports.trip_speed_profile(fact).collect()} == {(1, 10, 6, 4, 9.0), (2, 10, 3, 3, 12.5), (2, 9, 1, 0, None)}


def test_daily_series_has_every_day(tables):
    rows = reports.zone_daily_series(tables.fact, tables.dims).collect()
    assert len(rows) == len({(r.location_id, r.date_key) for r in rows}) == 7 * 397
    assert {(r.location_id, str(r.date_key)): (r.trips, r.revenue) for r in rows if r.trips} == {(1, "2024-01-10"): (2, 37.5), (264, "2024-02-01"): (1, 13.5)}
    last = next(r for r in rows if r.location_id == 265 and r.date_key == date(2024, 12, 30))
    assert tuple(last)[2:] == (2024, 4, 12, "December", 30, 1, 1, "Monday", False, 0, 0.0)
    sunday = next(r for r in rows if r.date_key == date(2024, 9, 1))
    assert (sunday.quarter, sunday.month_name, sunday.iso_week, sunday.day_of_week, sunday.day_name, sunday.is_weekend) == (3, "September", 35, 0, "Sunday", True)


def test_restatement(spark, tables):
    new = [{}, dict(total_amount=30.0), dict(pickup_datetime=D(2024, 1, 11, 10), dropoff_datetime=D(2024, 1, 11, 11), total_amount=None), dict(pickup_datetime=D(2024, 2, 1, 9), dropoff_datetime=D(2024, 2, 1, 10))]
    january = fact_trip(silver_trips(raw_rows(spark, *new), tables.dims))
    changes = restatement.daily_restatement(restatement.daily_parts(tables.fact), restatement.daily_parts(january), JAN)
    assert {(str(r[0]), *tuple(r)[1:]) for r in changes.collect()} == {("2024-01-10", 2, 2, 37.5, 43.5), ("2024-01-11", 0, 1, None, None), ("2024-02-01", 1, 2, 13.5, 27.0)}
    same = restatement.daily_restatement(restatement.daily_parts(tables.fact), restatement.daily_parts(for_month(tables.fact, JAN)), JAN)
    assert same.count() == 0
