from datetime import datetime

from fareline.plans import marts, reports
from fareline.plans.trips import fact_trip, silver_trips
from tests.conftest import dims_for, raw_rows, zone_lookup


def _fact(spark, rows, lookup=None):
    dims = dims_for(spark, lookup)
    return fact_trip(silver_trips(raw_rows(spark, *rows), dims)), dims


def _at(day, minute, **kw):
    d = dict(
        pickup_datetime=datetime(2024, 1, day, 10, minute),
        dropoff_datetime=datetime(2024, 1, day, 10, minute + 10),
    )
    d.update(kw)
    return d


def test_daily_metrics_weekend_day(spark):
    rows = [
        _at(6, 0, trip_distance=2.0, fare_amount=10.0, total_amount=13.5),
        _at(6, 1, trip_distance=0.0, fare_amount=5.0, total_amount=6.5),
        _at(6, 2, trip_distance=6.0, fare_amount=20.0, total_amount=25.0),
        _at(7, 0, trip_distance=0.0, fare_amount=5.0, total_amount=6.5),
    ]
    fact, dims = _fact(spark, rows)
    out = marts.daily_metrics(fact, dims).collect()
    assert [(r.date_key.day, r.day_name, r.is_weekend, r.trips, r.revenue, r.avg_fare_per_mile) for r in out] == [
        (6, "Saturday", True, 3, 45.0, 3.75),
        (7, "Sunday", True, 1, 6.5, None),
    ]


def test_top_od_pairs_cuts_ties_by_name(spark):
    rows = [_at(10, i, pickup_location_id=1 + i % 5, dropoff_location_id=1 + i // 5) for i in range(11)]
    fact, dims = _fact(spark, rows)
    out = marts.top_od_pairs(fact, dims).collect()
    # Eleven pairs have one trip each; the last one by name, Zone 5 to Zone 2, is cut.
    pairs = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 2), (4, 1), (4, 2), (5, 1)]
    assert [(r.pickup_zone, r.dropoff_zone, r.trips) for r in out] == [(f"Zone {a}", f"Zone {b}", 1) for a, b in pairs]


def test_top_od_pairs_merges_shared_names(spark):
    lookup = zone_lookup(spark, extra=[(6, "Alpha", "Zone 1", "Yellow Zone")])
    rows = [_at(10, 0, pickup_location_id=1), _at(10, 1, pickup_location_id=6)]
    fact, dims = _fact(spark, rows, lookup)
    out = marts.top_od_pairs(fact, dims).collect()
    assert [(r.pickup_zone, r.trips) for r in out] == [("Zone 1", 2)]


def _card(n, tipped, tip=2.0, fare=10.0, pay=1, hour=10, zone=1, start=0):
    rows = []
    for i in range(n):
        minute = (start + i) % 50
        day = 10 + (start + i) // 50
        rows.append(
            dict(
                pickup_datetime=datetime(2024, 1, day, hour, minute),
                dropoff_datetime=datetime(2024, 1, day, hour, minute + 5),
                pickup_location_id=zone,
                payment_type=pay,
                fare_amount=fare,
                tip_amount=tip if i < tipped else 0.0,
                total_amount=fare + (tip if i < tipped else 0.0) + 1.5,
            )
        )
    return rows


def test_tip_rates(spark):
    fact, dims = _fact(spark, _card(100, 40) + _card(100, 0, hour=11, start=100))
    out = {r.pickup_hour: r for r in marts.tip_rate_by_borough_hour(fact, dims).collect()}
    a, b = out[10], out[11]
    assert (a.trips, a.tip_incidence_pct, a.tip_rate_when_tipped_pct, a.blended_tip_rate_pct) == (100, 40.0, 20.0, 8.0)
    assert (b.tip_incidence_pct, b.tip_rate_when_tipped_pct, b.blended_tip_rate_pct) == (0.0, None, 0.0)


def test_tip_rates_suppress_small_groups_and_sentinels(spark):
    rows = _card(99, 10) + _card(50, 0, pay=2, start=99) + _card(120, 10, zone=264, hour=12, start=200)
    fact, dims = _fact(spark, rows)
    assert marts.tip_rate_by_borough_hour(fact, dims).collect() == []


def test_payment_and_vendor_share(spark):
    rows = [_at(10, i, payment_type=1 if i < 3 else 2, vendor_id=1 if i < 2 else 2) for i in range(4)]
    fact, dims = _fact(spark, rows)
    pay = [(r.payment_type_name, r.trips, r.share_pct) for r in marts.payment_share(fact, dims).collect()]
    assert pay == [("Credit card", 3, 75.0), ("Cash", 1, 25.0)]
    rows = [_at(10, i, vendor_id=2 if i < 2 else 1) for i in range(3)]
    fact, dims = _fact(spark, rows)
    ven = [(r.vendor_name, r.trips, r.share_pct) for r in marts.vendor_share(fact, dims).collect()]
    assert ven == [("Curb Mobility, LLC", 2, 66.6667), ("Creative Mobile Technologies, LLC", 1, 33.3333)]


def test_unseeded_codes_drop_out_of_shares(spark):
    rows = [_at(10, 0, payment_type=1), _at(10, 1, payment_type=9), _at(10, 2, vendor_id=3)]
    fact, dims = _fact(spark, rows)
    assert [(r.trips, r.share_pct) for r in marts.payment_share(fact, dims).collect()] == [(2, 100.0)]
    assert sum(r.trips for r in marts.vendor_share(fact, dims).collect()) == 2


def test_exact_percentiles_match_brute_force(spark):
    import math
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(157):
        m = rnd.choice([1, 2, 3, 5, 8, 13, 21, 34])
        day = 1 + i % 28
        rows.append(
            dict(
                pickup_datetime=datetime(2024, 1, day, 9, 0),
                dropoff_datetime=datetime(2024, 1, day, 9, m),
                total_amount=float(i),
            )
        )
    fact, dims = _fact(spark, rows)
    out = reports.trip_minutes_percentiles(fact, dims).collect()
    mins = sorted(r.trip_minutes for r in fact.collect())
    n = len(mins)

    def nearest_rank(q):
        return mins[max(1, math.ceil(q * n)) - 1]

    assert [(r.trips, r.p50, r.p90, r.p99) for r in out] == [(n, nearest_rank(0.5), nearest_rank(0.9), nearest_rank(0.99))]
