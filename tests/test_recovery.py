"""Changed months, undone publishes, repairs, removed rows, trips under way and revenue parts,
each with rows worked out by hand."""

from collections import Counter
from datetime import date
from datetime import datetime as D

import pytest
from pyspark.sql import functions as F

from fareline.__main__ import main
from fareline.plans import recovery, reports
from fareline.plans import warehouse as wh
from fareline.plans.trips import removed_trips, silver_trips
from fareline.schemas import FACT_SCHEMA, RAW_COLUMNS, SILVER_SCHEMA, names
from fareline.sources import TableStore
from tests.conftest import dims_for, raw_rows, zone_lookup
from tests.test_store import files, trip

JANUARY, FEBRUARY, MARCH = "2024-01", "2024-02", "2024-03"


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


def in_file(month, row):
    return (f"yellow_tripdata_{month}.parquet", *row[1:])


def table(store, name, schema):
    return Counter(map(tuple, store.read(name, schema).collect()))


def test_only_changed_months_are_loaded(spark, store):
    january, february = [trip(JANUARY, 5, 0), trip(JANUARY, 5, 0), trip(JANUARY, 5, 1, pu=None)], [trip(FEBRUARY, 5, 0), trip(FEBRUARY, 5, 0), trip(FEBRUARY, 5, 1)]
    wh.full_rebuild(spark, store, files(spark, january + february), zone_lookup(spark), register=False)
    before = store.current_map()[1]
    # February has the same different rows, but another one of them twice.
    folder = files(spark, january[::-1] + [february[0], february[2], february[2]] + [trip(MARCH, 5, 0, pu=77), trip(MARCH, 5, 1)])
    folder = folder.withColumn("VendorID", F.col("VendorID").cast("long")).select(*reversed(folder.columns))
    report = recovery.load_changed_months(spark, store, folder)
    assert sorted(map(tuple, report.collect())) == [(JANUARY, "unchanged", 3, 1, 1), (FEBRUARY, "changed", 3, 2, 0), (MARCH, "new", 2, 1, 1)]
    after = store.current_map()
    assert [e for e in after[1] if e[1] == JANUARY] == [e for e in before if e[1] == JANUARY]
    again = recovery.load_changed_months(spark, store, folder)
    assert {r.action for r in again.collect()} == {"unchanged"} and store.current_map() == after


def test_null_is_not_taken_for_another_columns_null(spark):
    one, other = raw_rows(spark, dict(tip_amount=None, fare_amount=2.0)), raw_rows(spark, dict(tip_amount=2.0, fare_amount=None))
    assert recovery.changed_months(one, other) == {JANUARY: "changed"}
    assert recovery.changed_months(one, one) == {JANUARY: "unchanged"}
    assert recovery.changed_months(one, one.limit(0)) == {JANUARY: "new"}


def test_publish_is_undone_in_all_tables(spark, store):
    wh.full_rebuild(spark, store, files(spark, [trip(JANUARY, 5, 0), trip(JANUARY, 5, 1, pu=99)]), zone_lookup(spark), register=False)
    with pytest.raises(LookupError):
        recovery.undo_publish(spark, store)
    version, before = store.current_map()
    assert version == 1
    wh.reload_month(spark, store, JANUARY, files(spark, [trip(JANUARY, 6, i) for i in range(3)]))
    assert spark.table("v_vendor_share").first().trips == 3
    assert recovery.undo_publish(spark, store) == 3
    assert store.current_map() == (3, before) and spark.table("v_vendor_share").first().trips == 1


def test_repair_gives_what_a_rebuild_would(spark, store):
    shared, late = trip(FEBRUARY, 1, 0), trip(MARCH, 1, 0)
    january = [trip(JANUARY, 5, 0)]
    february = [shared, in_file(FEBRUARY, late)]
    march = [late, trip(MARCH, 5, 0), trip(MARCH, 5, 1, pu=99)]
    wh.full_rebuild(spark, store, files(spark, january + february + march), zone_lookup(spark), register=False)
    # January's new file also holds a February trip, and February's no longer the late one.
    january = [*january, in_file(JANUARY, shared)]
    wh.reload_month(spark, store, JANUARY, files(spark, january), register=False)
    wh.reload_month(spark, store, FEBRUARY, files(spark, [shared]), register=False)
    untouched = [e for e in store.current_map()[1] if e[0] in ("raw_yellow_trips", "quarantine_trips")]
    changes = recovery.repair_after_reload(spark, store).collect()
    assert sorted((r.change, r.source_month, r.pickup_date_key) for r in changes) == [("removed", FEBRUARY, date(2024, 2, 1)), ("restored", MARCH, date(2024, 3, 1))]
    assert [e for e in store.current_map()[1] if e[0] in ("raw_yellow_trips", "quarantine_trips")] == untouched
    rebuilt = TableStore(spark, store.root + "-rebuilt")
    wh.full_rebuild(spark, rebuilt, files(spark, [*january, shared, *march]), zone_lookup(spark), register=False)
    for name, schema in (("silver_trips", SILVER_SCHEMA), ("fact_trip", FACT_SCHEMA)):
        assert table(store, name, schema) == table(rebuilt, name, schema)
    version = store.current_map()[0]
    assert recovery.repair_after_reload(spark, store).count() == 0 and store.current_map()[0] == version


def test_removed_rows_and_silver_are_all_rows(spark, monkeypatch):
    monkeypatch.setattr("fareline.plans.trips.COPIES_AT_ONCE", 2)
    unknown = dict(pickup_location_id=99, total_amount=1.0)
    raw = raw_rows(
        spark,
        *[{}] * 6,
        dict(source_month=FEBRUARY),
        dict(fare_amount=9.0, source_month=FEBRUARY),
        dict(fare_amount=None, trip_distance=500.0), dict(trip_distance=500.0), dict(dropoff_datetime=None), dict(dropoff_datetime=D(2024, 1, 11)),
        unknown, unknown, dict(dropoff_location_id=None), dict(pickup_datetime=D(2025, 1, 1), dropoff_datetime=D(2025, 1, 1, 1)),
    )
    dims = dims_for(spark)
    removed, silver = removed_trips(raw, dims).collect(), silver_trips(raw, dims).select(*names(RAW_COLUMNS)).collect()
    assert Counter((r.source_month, r.removed_by) for r in removed) == {
        (JANUARY, "repeated_trip"): 6, (FEBRUARY, "repeated_trip"): 2,
        (JANUARY, "fare_not_positive"): 1, (JANUARY, "distance_out_of_range"): 1, (JANUARY, "dropoff_not_after_pickup"): 1, (JANUARY, "minutes_out_of_range"): 1,
        (JANUARY, "unknown_pickup_zone"): 1, (JANUARY, "unknown_dropoff_zone"): 1, (JANUARY, "pickup_date_outside_calendar"): 1,
    }
    assert Counter(tuple(r)[:-1] for r in removed) + Counter(map(tuple, silver)) == Counter(map(tuple, raw.collect()))


def test_most_trips_under_way(spark):
    def ride(start, end):
        return dict(pickup_datetime=start, dropoff_datetime=end)

    rides = [
        ride(D(2024, 1, 1, 8), D(2024, 1, 1, 9)), ride(D(2024, 1, 1, 9), D(2024, 1, 1, 10)),  # one ends as the other begins
        ride(D(2024, 1, 1, 23, 30), D(2024, 1, 2, 0, 30)), ride(D(2024, 1, 1, 23, 40), D(2024, 1, 2, 0, 10)),
        ride(D(2024, 1, 1, 23), D(2024, 1, 2)),  # over at midnight
        ride(D(2024, 1, 2, 0, 15), D(2024, 1, 2, 0, 20)),
        ride(D(2024, 1, 4, 12), D(2024, 1, 4, 13)),
    ]
    found = reports.peak_trips_underway(raw_rows(spark, *rides)).collect()
    assert sorted(map(tuple, found)) == [
        (date(2024, 1, 1), 3, D(2024, 1, 1, 23, 40)), (date(2024, 1, 2), 2, D(2024, 1, 2)), (date(2024, 1, 4), 1, D(2024, 1, 4, 12)),
    ]


def test_revenue_parts(spark):
    later = dict(pickup_datetime=D(2024, 1, 10, 9))
    parts = {c: F.lit(0.0) for c in reports.SURCHARGES} | {"airport_fee": F.lit(None).cast("double")}
    raw = raw_rows(spark, {}, later, dict(total_amount=None), dict(later, total_amount=12.0)).withColumns(parts | {"extra": F.lit(1.0)})
    copy = raw_rows(spark, {}).withColumns(parts | {"extra": F.lit(0.5), "mta_tax": F.lit(0.5)})
    found = {r.part: (r.amount, r.trips) for r in reports.revenue_breakdown(raw.unionByName(copy), dims_for(spark)).collect()}
    none = dict.fromkeys(["tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"], (0.0, 0))
    assert found == none | {"fare_amount": (30.0, 3), "tip_amount": (6.0, 3), "extra": (2.5, 3), "mta_tax": (0.5, 1), "unexplained": (0.0, 3)}


def test_commands(spark, store, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("fareline.__main__._session", lambda cores: spark)
    wh.full_rebuild(spark, store, files(spark, [trip(JANUARY, 5, 0)]), zone_lookup(spark), register=False)
    where = ["--warehouse", store.root]
    assert main(["undo", *where]) == 1 and "no earlier publish" in capsys.readouterr().err
    wh.reload_month(spark, store, JANUARY, files(spark, [trip(JANUARY, 6, 0)]), register=False)
    assert main(["undo", *where]) == 0 and "version 3" in capsys.readouterr().out
    assert main(["repair", *where]) == 0 and store.current_map()[0] == 3
