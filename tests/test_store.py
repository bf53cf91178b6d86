"""Full rebuild, month reload, upsert and backfill against a table store in a
fresh temporary folder."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fareline.__main__ import main
from fareline.plans import warehouse as wh
from fareline.plans.quality import GateFailure
from fareline.schemas import DIM_ZONE_SCHEMA, FACT_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA, SILVER_SCHEMA
from fareline.sources import TableStore, align_by_name, scan_month
from tests.conftest import zone_lookup

FILE_SCHEMA = (
    "source_file string, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, PULocationID int, DOLocationID int, payment_type bigint, "
    "fare_amount double, tip_amount double, total_amount double"
)


def trip(month, day, minute, pu=1, fare=10.0, total=13.5, do=2, vendor=1, pay=1):
    y, m = int(month[:4]), int(month[5:])
    start = datetime(y, m, day, 10, minute)
    return (f"yellow_tripdata_{month}.parquet", vendor, start, start.replace(minute=minute + 5), 1.0, 2.0, pu, do, pay, fare, 2.0, total)


def files(spark, rows):
    return spark.createDataFrame(rows, FILE_SCHEMA)


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


def history(spark):
    rows = [trip("2024-01", 5, i, total=10.0 + i) for i in range(5)]
    rows += [trip("2024-02", 6, i, total=20.0 + i) for i in range(4)]
    rows += [trip("2024-02", 7, 0, pu=999, total=99.0)]
    rows += [trip("2024-03", 8, i, total=30.0 + i) for i in range(3)]
    return files(spark, rows)


def fact_rows(store):
    return sorted(tuple(r) for r in store.read("fact_trip", FACT_SCHEMA).collect())


def test_full_rebuild_publishes_all_tables(spark, store):
    res = wh.full_rebuild(spark, store, history(spark), zone_lookup(spark), register=False)
    counts = {r.table_name: r.rows for r in wh.table_counts(spark, store).collect()}
    assert counts == {
        "raw_yellow_trips": 13, "dim_zone": 7, "dim_date": 397, "dim_payment_type": 7, "dim_vendor": 4,
        "silver_trips": 12, "quarantine_trips": 1, "fact_trip": 12,
    }
    assert res.version == 1
    assert store.months("fact_trip") == ["2024-01", "2024-02", "2024-03"]
    again = TableStore(spark, store.root + "_again")
    wh.full_rebuild(spark, again, history(spark), zone_lookup(spark), register=False)
    assert fact_rows(again) == fact_rows(store)


def test_rebuild_registers_marts(spark, store):
    wh.full_rebuild(spark, store, history(spark), zone_lookup(spark))
    assert spark.table("v_daily_metrics").count() == 3
    assert spark.table("v_vendor_share").first().trips == 12


def test_failed_gate_publishes_nothing(spark, store):
    wh.full_rebuild(spark, store, history(spark), zone_lookup(spark), register=False)
    before = store.current_map()
    bad = history(spark).unionByName(files(spark, [trip("2024-03", 9, 0, pay=9, total=77.0)]))
    with pytest.raises(GateFailure):
        wh.full_rebuild(spark, store, bad, zone_lookup(spark), register=False)
    assert store.current_map() == before


def test_broken_lookup_keeps_previous_dimension(spark, store):
    wh.full_rebuild(spark, store, history(spark), zone_lookup(spark), register=False)
    before = store.current_map()
    with pytest.raises(GateFailure, match="duplicate_location_id"):
        wh.full_rebuild(spark, store, history(spark), zone_lookup(spark, extra=[(1, "Dup", "x", "y")]), register=False)
    assert store.current_map() == before


def test_reload_replaces_one_month_idempotently(spark, store):
    wh.full_rebuild(spark, store, history(spark), zone_lookup(spark), register=False)
    jan = sorted(r for r in fact_rows(store) if r[1] == "2024-01")
    new_feb = files(spark, [trip("2024-02", 6, i, total=40.0 + i) for i in range(2)])
    wh.reload_month(spark, store, "2024-02", new_feb, register=False)
    first = fact_rows(store)
    assert sorted(r for r in first if r[1] == "2024-01") == jan
    assert sorted(r[13] for r in first if r[1] == "2024-02") == [40.0, 41.0]
    assert store.read("quarantine_trips", QUARANTINE_SCHEMA).filter("source_month = '2024-02'").count() == 0
    wh.reload_month(spark, store, "2024-02", new_feb, register=False)
    assert fact_rows(store) == first
    raw = store.read("raw_yellow_trips", RAW_SCHEMA)
    assert raw.filter("source_month = '2024-02'").count() == 2


def test_reload_with_empty_slice_clears_month(spark, store):
    wh.full_rebuild(spark, store, history(spark), zone_lookup(spark), register=False)
    empty = files(spark, [trip("2024-03", 8, 0, fare=0.0, total=1.0)])
    wh.reload_month(spark, store, "2024-03", empty, register=False)
    assert store.read("silver_trips", SILVER_SCHEMA).filter("source_month = '2024-03'").count() == 0
    assert store.read("raw_yellow_trips", RAW_SCHEMA).filter("source_month = '2024-03'").count() == 1


def test_reload_rejects_bad_month_before_any_change(spark, store):
    wh.full_rebuild(spark, store, history(spark), zone_lookup(spark), register=False)
    before = store.current_map()
    for bad in ["2024-13", "2024-4", "24-04", None]:
        with pytest.raises(ValueError):
            wh.reload_month(spark, store, bad, history(spark), register=False)
    with pytest.raises(Exception, match="not 2024-02"):
        wh.reload_month(spark, store, "2024-02", files(spark, [trip("2024-03", 8, 0)]), register=False)
    assert store.current_map() == before


def test_abandoned_reload_is_invisible_and_rerun_equals_clean_run(spark, store):
    wh.full_rebuild(spark, store, history(spark), zone_lookup(spark), register=False)
    before = store.current_map()
    new_feb = files(spark, [trip("2024-02", 6, i, total=50.0 + i) for i in range(3)])

    class Stop(Exception):
        pass

    def stop(staged):
        if staged.table == "quarantine_trips":
            raise Stop()

    with pytest.raises(Stop):
        wh.reload_month(spark, store, "2024-02", new_feb, register=False, on_stage=stop)
    assert store.current_map() == before
    wh.reload_month(spark, store, "2024-02", new_feb, register=False)
    clean = TableStore(spark, store.root + "_clean")
    wh.full_rebuild(spark, clean, history(spark), zone_lookup(spark), register=False)
    wh.reload_month(spark, clean, "2024-02", new_feb, register=False)
    assert fact_rows(store) == fact_rows(clean)


def test_same_trip_in_two_files(spark, store):
    same = trip("2024-01", 31, 30, total=77.0)
    again = ("yellow_tripdata_2024-02.parquet",) + same[1:]
    wh.full_rebuild(spark, store, files(spark, [same, again, trip("2024-02", 3, 0)]), zone_lookup(spark), register=False)
    assert [r[1] for r in fact_rows(store) if r[13] == 77.0] == ["2024-01"]
    with pytest.raises(GateFailure):
        wh.gate_fact(store.read("fact_trip", FACT_SCHEMA).unionByName(store.read("fact_trip", FACT_SCHEMA)), wh.published_dimensions(store))
    wh.reload_month(spark, store, "2024-02", files(spark, [again, trip("2024-02", 3, 0)]), register=False)
    assert sorted(r[1] for r in fact_rows(store) if r[13] == 77.0) == ["2024-01", "2024-02"]


def test_backfill_resumes_and_matches_month_scoped_build(spark, store, tmp_path):
    wh.build_dimensions_only(spark, store, zone_lookup(spark))
    done = wh.backfill_months(spark, store, history(spark), stop_after=1)
    assert done == ["2024-01"]
    assert store.months("fact_trip") == ["2024-01"]
    rest = wh.backfill_months(spark, store, history(spark))
    assert rest == ["2024-02", "2024-03"]
    whole = TableStore(spark, str(tmp_path / "whole"))
    wh.build_dimensions_only(spark, whole, zone_lookup(spark))
    wh.backfill_months(spark, whole, history(spark))
    assert fact_rows(store) == fact_rows(whole)


def test_upsert_replaces_matching_keys_and_is_idempotent(spark, store):
    wh.full_rebuild(spark, store, history(spark), zone_lookup(spark), register=False)
    incoming = files(spark, [trip("2024-02", 6, 0, total=20.0, fare=11.0), trip("2024-02", 9, 0, total=61.0)])
    months = wh.upsert_silver(spark, store, incoming)
    assert months == ["2024-02"]
    silver = store.read("silver_trips", SILVER_SCHEMA)
    assert silver.count() == 13
    assert silver.filter("total_amount = 20.0").first().fare_amount == 11.0
    first = sorted(tuple(r) for r in silver.collect())
    wh.upsert_silver(spark, store, incoming)
    assert sorted(tuple(r) for r in store.read("silver_trips", SILVER_SCHEMA).collect()) == first


def test_store_reads_only_published_partitions(spark, store):
    wh.full_rebuild(spark, store, history(spark), zone_lookup(spark), register=False)
    staged = store.stage("fact_trip", store.read("fact_trip", FACT_SCHEMA).filter("source_month = '2024-01'"))
    assert store.read("fact_trip", FACT_SCHEMA).count() == 12
    plan = store.read("fact_trip", FACT_SCHEMA).filter("source_month = '2024-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert staged.months == ["2024-01"]


def test_drifting_files_align_by_name(spark, tmp_path):
    from fareline.sources import scan_drifting

    a = spark.createDataFrame([(1, 2.0, "x", 5)], "VendorID int, fare_amount double, flag string, PULocationID int")
    b = spark.createDataFrame([(3.5, 7, 9.0)], "fare_amount double, vendorid bigint, PULocationID double")
    pa, pb = str(tmp_path / "yellow_tripdata_2024-01.parquet"), str(tmp_path / "yellow_tripdata_2024-02.parquet")
    a.write.parquet(pa)
    b.write.parquet(pb)
    df = scan_drifting(spark, [pa, pb])
    assert df.columns == ["source_file", "vendorid", "fare_amount", "flag", "pulocationid"]
    types = dict(df.dtypes)
    assert types["vendorid"] == "bigint" and types["pulocationid"] == "double"
    rows = sorted((r.vendorid, r.fare_amount, r.flag, r.pulocationid) for r in df.collect())
    assert rows == [(1, 2.0, "x", 5.0), (7, 3.5, None, 9.0)]
    assert align_by_name([a, b]).count() == 2
    assert df.select(F.col("source_file")).distinct().count() == 2


def test_publish_skips_a_version_left_by_a_crashed_publish(spark, store):
    wh.full_rebuild(spark, store, history(spark), zone_lookup(spark), register=False)
    version, entries = store.current_map()
    # A folder for the next number without a committed file, as a crash leaves it.
    import os

    os.makedirs(store.root + f"/_published/version={version + 1}/_temporary/0", exist_ok=True)
    assert store.current_map() == (version, entries)
    new_feb = files(spark, [trip("2024-02", 6, 0, total=40.0)])
    res = wh.reload_month(spark, store, "2024-02", new_feb, register=False)
    assert res.version == version + 2
    assert store.current_map()[0] == version + 2


def test_command_line_with_files_and_a_csv_lookup(spark, tmp_path, capsys):
    landing, zones, warehouse = tmp_path / "landing", tmp_path / "zones.csv", str(tmp_path / "lake")
    landing.mkdir()
    zones.write_text("LocationID,Borough,Zone,service_zone\n1,Alpha,One,Yellow Zone\n2,Alpha,Two,Yellow Zone\n265,N/A,,\n")

    def land(month, *rows):
        table = files(spark, list(rows)).drop("source_file").toPandas()
        table.to_parquet(landing / f"yellow_tripdata_{month}.parquet", coerce_timestamps="us")

    def run(*command):
        assert main([*command, "--warehouse", warehouse]) == 0
        return capsys.readouterr().out

    land("2024-01", trip("2024-01", 5, 0), trip("2024-01", 5, 1, pu=265), trip("2024-01", 5, 2, pu=3))
    land("2024-02", trip("2024-02", 5, 0))
    run("rebuild", "--trips", f"{landing}/*.parquet", "--zones", str(zones))
    store = TableStore(spark, warehouse)
    assert {r.borough for r in store.read("dim_zone", DIM_ZONE_SCHEMA).collect()} == {"Alpha", "N/A"}
    assert len(fact_rows(store)) == 3
    land("2024-02", trip("2024-02", 6, 0), trip("2024-02", 6, 1))
    run("reload", "--month", "2024-02", "--file", f"{landing}/yellow_tripdata_2024-02.parquet")
    assert scan_month(spark, str(landing), "2024-02").count() == 2 and len(fact_rows(store)) == 4
    zones.write_text("LocationID,Borough,Zone,service_zone\n1,Alpha,One,\n2,Alpha,Two,\n3,Alpha,Three,\n")
    assert "trips without a zone: 1" in run("revise", "--zones", str(zones))
    assert "released" in run("release") and len(fact_rows(store)) == 5


def test_month_writes_keep_files_open_instead_of_sorting(spark, tmp_path, monkeypatch):
    setting, seen, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(setting)

    def parquet(writer, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    months = [f"{year}-{month:02}" for year in range(2015, 2021) for month in range(1, 13)]
    rows = spark.createDataFrame([(i, months[i % 72]) for i in range(720)], "n int, source_month string").coalesce(1)
    store = TableStore(spark, str(tmp_path))
    staged = store.stage("t", rows)
    assert seen[0] > 0 and spark.conf.get(setting) == before
    # There are more months than files open at once.
    assert staged.months == months
    assert sorted(map(tuple, store.read_staged(staged).collect())) == sorted(map(tuple, rows.collect()))
