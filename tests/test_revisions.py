"""New zone editions, released quarantine rows, dimension constraints and gate history,
each with rows worked out by hand."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from fareline.operators import windows
from fareline.plans import history, revisions
from fareline.plans import warehouse as wh
from fareline.plans.quality import GateFailure
from fareline.schemas import DIM_ZONE_SCHEMA, FACT_SCHEMA, QUARANTINE_SCHEMA, SILVER_SCHEMA
from fareline.sources import TableStore
from tests.conftest import zone_lookup
from tests.test_store import files, trip

JANUARY, MARCH = "2024-01", "2024-03"


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


def rebuilt(spark, store, rows):
    wh.full_rebuild(spark, store, files(spark, rows), zone_lookup(spark), register=False)


def table(store, name, schema):
    return Counter(map(tuple, store.read(name, schema).collect()))


def test_zone_revision_lists_the_trips_that_lose_a_zone(spark, store):
    rebuilt(spark, store, [trip(JANUARY, 5, 0), trip(JANUARY, 5, 1, pu=5), trip(JANUARY, 5, 2, do=5), trip(MARCH, 5, 3, pu=5, do=4), trip(MARCH, 6, 4, pu=264)])
    before = store.current_map()[1]
    edition = zone_lookup(spark, ids=[1, 2, 3, 9], extra=[(265, "N/A", None, None)], sentinels=False).unionByName(zone_lookup(spark, ids=[264], sentinels=False))
    moved = revisions.publish_zone_revision(spark, store, edition)
    both = ("unknown_pickup_zone", "unknown_dropoff_zone")
    assert sorted((tuple(r)[1:] for r in moved.collect()), key=str) == [
        (JANUARY, 1, 5, None, both[1]),
        (JANUARY, 5, 2, both[0], None),
        (MARCH, 5, 4, *both),
    ]
    assert {r.location_id for r in store.read("dim_zone", DIM_ZONE_SCHEMA).collect()} == {1, 2, 3, 9, 264, 265}
    assert [e for e in store.current_map()[1] if e[0] != "dim_zone"] == [e for e in before if e[0] != "dim_zone"]
    assert spark.table("v_vendor_share").first().trips == 5


@pytest.mark.parametrize("row, check", [((1, "Alpha", "Again", None), "duplicate_location_id"), ((7, None, "No borough", None), "null_borough")])
def test_failing_edition_changes_nothing(spark, store, row, check):
    rebuilt(spark, store, [trip(JANUARY, 5, 0)])
    before = store.current_map()
    with pytest.raises(GateFailure, match=check):
        revisions.publish_zone_revision(spark, store, zone_lookup(spark, extra=[row]))
    assert store.current_map() == before


def test_quarantine_is_released_once(spark, store):
    kept = [trip(JANUARY, 5, i, total=10.0 + i) for i in range(3)]
    clean = trip(JANUARY, 6, 0, pu=9)
    rows = kept + [
        clean, clean,  # identical: one of them is released
        trip(MARCH, 6, 0, pu=9),  # the same trip in a later file
        trip(JANUARY, 6, 1, pu=9, fare=12.0), trip(JANUARY, 6, 1, pu=9, fare=11.0),  # the lower fare survives
        trip(JANUARY, 7, 0, pu=9, fare=0.0),
        trip(JANUARY, 8, 0, pu=9, do=77), trip(MARCH, 8, 0, pu=None), trip("2025-02", 8, 0, pu=9),
    ]
    rebuilt(spark, store, rows)
    silver = table(store, "silver_trips", SILVER_SCHEMA)
    assert sum(silver.values()) == 3 and store.read("quarantine_trips", QUARANTINE_SCHEMA).count() == 9
    revisions.publish_zone_revision(spark, store, zone_lookup(spark, ids=[1, 2, 9]))
    version = store.current_map()[0]
    outcomes = revisions.release_quarantine(spark, store).collect()
    assert store.current_map()[0] == version + 1
    assert Counter((r.source_month, r.pickup_datetime.day, r.fare_amount, r.outcome) for r in outcomes) == {
        (JANUARY, 6, 10.0, "released"): 1, (JANUARY, 6, 10.0, "duplicate"): 1, (MARCH, 6, 10.0, "released"): 1,
        (JANUARY, 6, 11.0, "released"): 1, (JANUARY, 6, 12.0, "duplicate"): 1, (JANUARY, 7, 0.0, "rejected"): 1,
        (JANUARY, 8, 10.0, "unresolved"): 1, (MARCH, 8, 10.0, "unresolved"): 1, ("2025-02", 8, 10.0, "unresolved"): 1,
    }
    after = table(store, "silver_trips", SILVER_SCHEMA)
    assert sum(after.values()) == 6 and not silver - after
    assert {r.trip_sk for r in store.read("fact_trip", FACT_SCHEMA).collect()} == {r[-1] for r in after}
    left = {(r.pickup_issue, r.dropoff_issue, r.date_issue) for r in store.read("quarantine_trips", QUARANTINE_SCHEMA).collect()}
    assert left == {(None, "unknown_dropoff_zone", None), ("unknown_pickup_zone", None, None), (None, None, "pickup_date_outside_calendar")}
    assert {r.outcome for r in revisions.release_quarantine(spark, store).collect()} == {"unresolved"}
    assert table(store, "silver_trips", SILVER_SCHEMA) == after
    # A reload replaces all that was added to its month.
    wh.reload_month(spark, store, JANUARY, files(spark, kept[:1]))
    assert store.read("fact_trip", FACT_SCHEMA).groupBy("source_month").count().orderBy("source_month").collect() == [(JANUARY, 1), (MARCH, 1)]


def test_trip_already_in_silver_is_not_released(spark, store):
    rebuilt(spark, store, [trip(JANUARY, 5, 0), trip(JANUARY, 5, 1, pu=9)])
    quarantine, silver = store.read("quarantine_trips", QUARANTINE_SCHEMA), store.read("silver_trips", SILVER_SCHEMA)
    dims = wh.published_dimensions(store)
    dims.zone = dims.zone.union(spark.createDataFrame([(9, "Alpha", "Nine", None)], DIM_ZONE_SCHEMA))
    first = revisions.quarantine_outcomes(quarantine, silver, dims)
    assert first.first().outcome == "released"
    held = silver.limit(1).withColumn("trip_sk", F.lit(first.first().trip_sk))
    assert revisions.quarantine_outcomes(quarantine, held, dims).first().outcome == "duplicate"


@pytest.mark.parametrize("most", [100, 1])
def test_silver_is_not_shuffled_to_find_trips_it_holds(spark, store, monkeypatch, most):
    monkeypatch.setattr(windows, "MAX_REPEATED_KEYS", most)
    rebuilt(spark, store, [trip(JANUARY, 5, 0), trip(JANUARY, 5, 1, pu=9), trip(JANUARY, 5, 2, pu=9)])
    quarantine, silver = store.read("quarantine_trips", QUARANTINE_SCHEMA), store.read("silver_trips", SILVER_SCHEMA)
    dims = wh.published_dimensions(store)
    dims.zone = dims.zone.union(spark.createDataFrame([(9, "Alpha", "Nine", None)], DIM_ZONE_SCHEMA))
    key = revisions.quarantine_outcomes(quarantine, silver, dims).where("minute(pickup_datetime) = 1").first().trip_sk
    held = silver.withColumn("trip_sk", F.lit(key)).unionByName(silver)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        outcomes = revisions.quarantine_outcomes(quarantine, held, dims)
        plan = outcomes._jdf.queryExecution().executedPlan().toString()
        assert Counter(r.outcome for r in outcomes.collect()) == {"duplicate": 1, "released": 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ("BroadcastHashJoin [key_hash" in plan) == (most == 100)


def test_empty_quarantine(spark, store):
    rebuilt(spark, store, [trip(JANUARY, 5, 0)])
    assert revisions.release_quarantine(spark, store).count() == 0
    assert store.read("fact_trip", FACT_SCHEMA).count() == 1


def test_dimensions_are_published_together_or_not(spark, store):
    report = wh.publish_dimensions(spark, store, zone_lookup(spark))
    rows = {(r.table_name, r.column_name, r.rule): (r.rows, r.violations) for r in report.collect()}
    assert len(rows) == 13 and all(violations == 0 for _, violations in rows.values())
    assert rows["dim_date", "date_key", "unique"][0] == 397 and rows["dim_payment_type", "records_tip", "not_null"][0] == 7
    before = store.current_map()
    broken = zone_lookup(spark, extra=[(1, "Alpha", "Again", None), (1, "", "And again", None), (None, None, "x", None), (None, "N/A", "x", None)])
    rows = {(r.table_name, r.column_name, r.rule): (r.rows, r.violations) for r in wh.publish_dimensions(spark, store, broken).collect()}
    assert {key[1:]: counts for key, counts in rows.items() if counts[1]} == {("location_id", "unique"): (11, 1), ("location_id", "not_null"): (11, 2), ("borough", "not_null"): (11, 1)}
    assert len(rows) == 13 and store.current_map() == before


def test_gate_history_finds_the_start_of_a_failure(spark, store):
    wh.build_dimensions_only(spark, store, zone_lookup(spark))
    good, unknown_vendor = trip(JANUARY, 5, 0), trip(JANUARY, 5, 1, vendor=5)
    loads = [
        (JANUARY, [good]),
        (JANUARY, [good, unknown_vendor]),
        (MARCH, [trip(MARCH, 5, 1), (f"yellow_tripdata_{MARCH}.parquet", *good[1:])]),  # one trip in two months
        (JANUARY, [good]),
        (MARCH, [trip(MARCH, 5, 1, vendor=5)]),
    ]
    for month, rows in loads:
        history.load_month_recorded(spark, store, month, files(spark, rows))
    rows = history.gate_history(store).collect()
    assert len(rows) == 50 and {(r.publish_no, r.source_month) for r in rows} == {(i, m) for i, (m, _) in enumerate(loads, 1)}
    failed = {(r.publish_no, r.gate): (r.violations, r.failing_since) for r in rows if not r.passed}
    assert failed == {
        (2, "assert_vendor_fk"): (1, 2), (3, "assert_vendor_fk"): (1, 2), (5, "assert_vendor_fk"): (1, 5),
        (3, "assert_trip_sk_unique"): (1, 3), (4, "assert_trip_sk_unique"): (1, 3),
    }
    assert all(r.failing_since is None for r in rows if r.passed)


def test_marts_open_in_a_new_session(spark, store):
    rebuilt(spark, store, [trip(JANUARY, 5, i, total=10.0 + i) for i in range(3)])
    wh.reload_month(spark, store, JANUARY, files(spark, [trip(JANUARY, 9, 0)]), register=False)
    session = spark.newSession()
    for _ in range(2):
        views = wh.register_published_marts(session, TableStore(session, store.root))
    assert len(views) == 5 and [r.date_key for r in session.table("v_daily_metrics").collect()] == [date(2024, 1, 9)]
