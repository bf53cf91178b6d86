from datetime import datetime

import pytest
from fareline.operators import windows
from fareline.plans.trips import fact_trip, quarantine_trips, silver_trips
from fareline.schemas import FACT_SCHEMA, QUARANTINE_SCHEMA, SILVER_SCHEMA
from tests.conftest import dims_for, raw_rows

T = datetime


@pytest.mark.parametrize(
    "change,kept,minutes",
    [
        ({}, True, 10),
        ({"fare_amount": 0.0}, False, None),
        ({"fare_amount": -5.0}, False, None),
        ({"fare_amount": None}, False, None),
        ({"trip_distance": 0.0}, True, 10),
        ({"trip_distance": 100.0}, True, 10),
        ({"trip_distance": -0.01}, False, None),
        ({"trip_distance": 100.01}, False, None),
        ({"trip_distance": None}, False, None),
        ({"dropoff_datetime": T(2024, 1, 10, 10, 0, 0)}, False, None),
        ({"dropoff_datetime": T(2024, 1, 10, 10, 0, 59)}, True, 0),
        ({"pickup_datetime": T(2024, 1, 10, 10, 0, 59), "dropoff_datetime": T(2024, 1, 10, 10, 1, 0)}, True, 1),
        ({"dropoff_datetime": T(2024, 1, 10, 15, 0, 59)}, True, 300),
        ({"pickup_datetime": T(2024, 1, 10, 10, 0, 59), "dropoff_datetime": T(2024, 1, 10, 15, 1, 0)}, False, None),
        ({"pickup_datetime": T(2024, 3, 10, 1, 50, 30), "dropoff_datetime": T(2024, 3, 10, 2, 30, 10)}, True, 40),
        ({"total_amount": None}, True, 10),
        ({"pickup_datetime": T(2023, 12, 31, 10, 0), "dropoff_datetime": T(2023, 12, 31, 10, 10)}, True, 10),
        ({"pickup_location_id": 264}, True, 10),
    ],
)
def test_cleaning_rules(spark, change, kept, minutes):
    silver = silver_trips(raw_rows(spark, change), dims_for(spark)).collect()
    assert (len(silver) == 1) == kept
    if kept:
        assert silver[0].trip_minutes == minutes
        assert silver[0].source_month == "2024-01"


def test_silver_schema_and_fact_projection(spark):
    silver = silver_trips(raw_rows(spark, {}), dims_for(spark))
    assert silver.schema == SILVER_SCHEMA or [f.name for f in silver.schema] == SILVER_SCHEMA.fieldNames()
    fact = fact_trip(silver)
    assert fact.columns == FACT_SCHEMA.fieldNames()
    r = fact.first()
    assert (r.pickup_date_key, r.pickup_zone_key, r.dropoff_zone_key, r.payment_type_key, r.vendor_key, r.pickup_hour) == (
        T(2024, 1, 10).date(), 1, 2, 1, 1, 10)


def test_duplicates_keep_one_by_survivor_rule(spark):
    raw = raw_rows(spark, {"trip_distance": 3.0}, {"trip_distance": 2.0}, {"source_month": "2024-02", "trip_distance": 1.0})
    rows = silver_trips(raw, dims_for(spark)).collect()
    assert len(rows) == 1
    assert (rows[0].source_month, rows[0].trip_distance) == ("2024-01", 2.0)


def test_invalid_copy_does_not_shadow_valid_one(spark):
    rows = silver_trips(raw_rows(spark, {"fare_amount": 0.0}, {}), dims_for(spark)).collect()
    assert len(rows) == 1 and rows[0].fare_amount == 10.0


def test_survivor_nulls_sort_last(spark):
    raw = raw_rows(spark, {"passenger_count": None}, {"passenger_count": 3.0})
    rows = silver_trips(raw, dims_for(spark)).collect()
    assert rows[0].passenger_count == 3.0


@pytest.mark.parametrize(
    "change,issues",
    [
        ({"pickup_datetime": T(2009, 1, 1, 10), "dropoff_datetime": T(2009, 1, 1, 10, 10)}, (None, None, "pickup_date_outside_calendar")),
        ({"pickup_datetime": None}, (None, None, "pickup_date_outside_calendar")),
        ({"pickup_location_id": 999, "dropoff_location_id": None}, ("unknown_pickup_zone", "unknown_dropoff_zone", None)),
        ({"pickup_location_id": 265}, None),
    ],
)
def test_quarantine_reasons(spark, change, issues):
    dims = dims_for(spark)
    raw = raw_rows(spark, change)
    q = quarantine_trips(raw, dims).collect()
    if issues is None:
        assert q == []
    else:
        assert len(q) == 1
        assert (q[0].pickup_issue, q[0].dropoff_issue, q[0].date_issue) == issues
    assert silver_trips(raw, dims).count() == (1 if issues is None else 0)


def test_quarantine_keeps_repeats_and_rejected_rows(spark):
    raw = raw_rows(spark, {"pickup_location_id": 999, "fare_amount": 0.0}, {"pickup_location_id": 999, "fare_amount": 0.0})
    q = quarantine_trips(raw, dims_for(spark))
    assert q.count() == 2
    assert q.columns == QUARANTINE_SCHEMA.fieldNames()


def test_repeated_zone_ids_do_not_multiply_rows(spark):
    from tests.conftest import zone_lookup

    lookup = zone_lookup(spark, extra=[(1, "Alpha", "Zone 1 again", "Yellow Zone")])
    dims = dims_for(spark, lookup)
    raw = raw_rows(spark, {}, {"pickup_location_id": 999})
    assert silver_trips(raw, dims).count() == 1
    assert quarantine_trips(raw, dims).count() == 1


def test_results_do_not_depend_on_partitioning(spark):
    raw = raw_rows(spark, *[{"trip_distance": float(i % 7), "pickup_location_id": 1 + i % 5} for i in range(60)])
    a = sorted(silver_trips(raw, dims_for(spark)).collect())
    b = sorted(silver_trips(raw.repartition(7), dims_for(spark)).collect())
    assert a == b


def test_silver_plan_broadcasts_dimensions_and_shuffles_once(spark):
    plan = silver_trips(raw_rows(spark, {}), dims_for(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning(trip_sk") == 1


def test_hot_trip_key_is_cut_before_the_shuffle(spark):
    # A third of the rows are copies of one trip, spread over every partition.
    hot = [{"trip_distance": float(i % 3)} for i in range(300)]
    other = [{"pickup_location_id": 1 + i % 5, "total_amount": 10.0 + i} for i in range(600)]
    raw = raw_rows(spark, *hot, *other).repartition(8)
    silver = silver_trips(raw, dims_for(spark))
    assert silver.count() == 601
    assert silver.filter("total_amount = 13.5").first().trip_distance == 0.0
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_silver_shuffles_neither_key_text_nor_trip_time(spark):
    silver = silver_trips(raw_rows(spark, {}), dims_for(spark))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("Exchange hashpartitioning(trip_sk") :]
    assert "trip_minutes" not in shuffled and "lower(hex(" not in shuffled
    assert "lower(hex(" in plan


def test_trips_found_once_are_neither_sorted_nor_shuffled(spark):
    raw = raw_rows(spark, *[{"total_amount": float(i % 40)} for i in range(45)]).repartition(4)
    silver = silver_trips(raw, dims_for(spark))
    assert silver.count() == 40
    plan = silver._jdf.queryExecution().executedPlan().toString()
    sorted_rows = plan[plan.index("WindowGroupLimit") :]
    assert "LeftSemi" in sorted_rows[sorted_rows.rindex("WindowGroupLimit") :]
    assert "WindowGroupLimit" not in plan[: plan.index("LeftAnti")] and "Exchange hashpartitioning" not in plan[: plan.index("LeftAnti")]


@pytest.mark.parametrize("most,few", [(100, 1000), (3, 1000), (3, 4)])
def test_first_rows_are_the_same_however_many_keys_repeat(spark, monkeypatch, most, few):
    monkeypatch.setattr(windows, "MAX_REPEATED_KEYS", most)
    monkeypatch.setattr(windows, "FEW_COPIES", few)
    # Key 0 is on ten rows, 1 to 9 are on two, 10 to 19 on one; a null is a key too.
    keys = [0] * 10 + [*range(1, 10)] * 2 + [*range(10, 20)] + [None] * 6
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, v long").repartition(5)
    first = windows.keep_first_of_repeated(rows, ["k"], ["k"], ["v"])
    expected = {k: keys.index(k) for k in keys}
    assert first.columns == ["k", "v"]
    found = [tuple(row) for row in first.collect()]
    assert len(found) == len(expected) and dict(found) == expected
