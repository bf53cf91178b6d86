"""Streaming jobs stopped part-way and restarted from their checkpoints give
the same final tables as the batch jobs."""

from datetime import datetime as D
from datetime import timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fareline.jobs import inputs, streams
from fareline.plans.audits import rejection_funnel
from fareline.plans.trips import quarantine_trips, silver_trips
from fareline.schemas import QUARANTINE_SCHEMA, RAW_SCHEMA, RAW_SOURCE_NAMES
from fareline.sources import TableStore
from fareline.sources.landing import land_raw
from fareline.streaming import trips as st


@pytest.fixture()
def landing(data_dir, tmp_path):
    """Monthly files of the small trip table, split into two arrival waves."""
    table = pq.read_table(f"{data_dir}/sf0.001/trip_records.parquet")
    names = sorted(set(table.column("source_file").to_pylist()))
    folder = tmp_path / "landing"
    folder.mkdir()

    def arrive(batch):
        for name in batch:
            pq.write_table(table.filter(pc.equal(table["source_file"], name)), str(folder / name))

    return folder, names, arrive


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_survives_restart(spark, data_dir, landing, tmp_path):
    folder, names, arrive = landing
    run = st.StreamRun(str(tmp_path / "run"))
    spark_schema = spark.read.parquet(f"{data_dir}/sf0.001/trip_records.parquet").schema

    def once():
        stream = st.landed_stream(st.trip_file_stream(spark, str(folder), schema=spark_schema))
        st.run_append(stream, run, "raw", ["source_month"]).awaitTermination()

    arrive(names[:2])
    once()
    arrive(names[2:])
    once()
    once()  # nothing new: must not add rows
    got = spark.read.schema(RAW_SCHEMA).parquet(run.sink("raw")).select(*RAW_SCHEMA.fieldNames())
    want = land_raw(inputs.trip_records(spark, f"{data_dir}/sf0.001"))
    assert _rows(got) == _rows(want)


def test_silver_quarantine_and_counts_survive_restart(spark, data_dir, landing, tmp_path):
    folder, names, arrive = landing
    small = f"{data_dir}/sf0.001"
    dims = inputs.dimensions(spark, small)
    run = st.StreamRun(str(tmp_path / "run"))
    store = TableStore(spark, run.sink("marts"))
    spark_schema = spark.read.parquet(f"{small}/trip_records.parquet").schema

    def once():
        landed = st.landed_stream(st.trip_file_stream(spark, str(folder), schema=spark_schema))
        queries = [
            st.run_append(st.silver_stream(landed, dims), run, "silver"),
            st.run_append(st.quarantine_stream(landed, dims), run, "quarantine"),
            st.run_complete(st.rejection_state(landed), st.finish_rejections, store, "rejections", run),
        ]
        for q in queries:
            q.awaitTermination()

    arrive(names[:3])
    once()
    arrive(names[3:])
    once()
    raw = land_raw(inputs.trip_records(spark, small))
    silver = spark.read.parquet(run.sink("silver"))
    assert silver.count() == silver.select("trip_sk").distinct().count()
    batch_silver = silver_trips(raw, dims)
    assert sorted(r.trip_sk for r in silver.collect()) == sorted(r.trip_sk for r in batch_silver.collect())
    fixed = ["trip_sk", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "vendor_id",
             "total_amount", "trip_minutes", "pickup_date", "pickup_hour"]
    assert _rows(silver.select(*fixed)) == _rows(batch_silver.select(*fixed))
    q = spark.read.schema(QUARANTINE_SCHEMA).parquet(run.sink("quarantine"))
    assert _rows(q) == _rows(quarantine_trips(raw, dims))
    from pyspark.sql import types as T

    rej_schema = T.StructType([T.StructField("source_month", T.StringType()), T.StructField("rule", T.StringType()), T.StructField("rejected", T.LongType())])
    assert _rows(store.read("rejections", rej_schema)) == _rows(rejection_funnel(raw))


def test_running_daily_mart_equals_batch_mart_after_restart(spark, data_dir, landing, tmp_path):
    from pyspark.sql import types as T

    from fareline.plans.marts import daily_metrics
    from fareline.plans.trips import fact_trip

    folder, names, arrive = landing
    small = f"{data_dir}/sf0.001"
    dims = inputs.dimensions(spark, small)
    run = st.StreamRun(str(tmp_path / "run"))
    store = TableStore(spark, run.sink("marts"))
    spark_schema = spark.read.parquet(f"{small}/trip_records.parquet").schema

    def once():
        landed = st.landed_stream(st.trip_file_stream(spark, str(folder), schema=spark_schema))
        state = st.daily_mart_state(st.silver_stream(landed, dims), dims)
        st.run_complete(state, st.finish_daily_mart, store, "daily", run).awaitTermination()

    # Later files carry trips of days already reported (late rows).
    arrive(names[::2])
    once()
    arrive(names[1::2])
    once()
    schema = T.StructType(
        [
            T.StructField("date_key", T.DateType()),
            T.StructField("day_name", T.StringType()),
            T.StructField("is_weekend", T.BooleanType()),
            T.StructField("trips", T.LongType()),
            T.StructField("revenue", T.DoubleType()),
            T.StructField("avg_fare_per_mile", T.DoubleType()),
        ]
    )
    got = {r.date_key: (r.day_name, r.is_weekend, r.trips, r.revenue) for r in store.read("daily", schema).collect()}
    raw = land_raw(inputs.trip_records(spark, small))
    want = {r.date_key: (r.day_name, r.is_weekend, r.trips, r.revenue) for r in daily_metrics(fact_trip(silver_trips(raw, dims)), dims).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3]
        assert got[k][3] == pytest.approx(want[k][3], abs=0.011)


def test_hourly_counts_and_late_alerts(spark, tmp_path):
    rows = [
        ("2024-01", D(2024, 1, 10, 10), 1, 10.0),
        ("2024-01", D(2024, 1, 10, 10, 59, 59), 1, 10.0),
        ("2024-01", D(2024, 1, 10, 10), 1, 10.0),  # counted again
        ("2024-01", D(2024, 1, 10, 11), 1, 10.0),
        ("2024-01", D(2024, 1, 10, 11), 999, 10.0),  # zones are not checked
        ("2024-01", D(2024, 1, 10, 11), 2, 0.0),  # free trips are not counted
        ("2024-02", D(2024, 1, 31, 23), 2, 10.0),
        ("2024-02", D(2024, 3, 1), 2, 0.0),
        ("2024-02", D(2031, 1, 1), 2, 0.0),
        ("2024-02", None, 2, 10.0),
    ]
    fares = [
        (f"yellow_tripdata_{month}.parquet", 1, start, start and start + timedelta(minutes=5), 1.0, 2.0, zone, 2, 1, fare, 1.0, 12.0)
        for month, start, zone, fare in rows
    ]
    columns = ["source_file string", *(f"{RAW_SOURCE_NAMES[f.name]} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields[1:])]
    order = ["vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "pickup_location_id", "dropoff_location_id", "payment_type", "fare_amount", "tip_amount", "total_amount"]
    assert [f.name for f in RAW_SCHEMA.fields[1:]] == order
    spark.createDataFrame(fares, ", ".join(columns)).write.parquet(str(tmp_path / "trip_records.parquet"))

    counts = streams.stream_hourly_zone_counts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, counts)) == [
        (D(2024, 1, 10, 10), D(2024, 1, 10, 11), 1, 3),
        (D(2024, 1, 10, 11), D(2024, 1, 10, 12), 1, 1),
        (D(2024, 1, 10, 11), D(2024, 1, 10, 12), 999, 1),
        (D(2024, 1, 31, 23), D(2024, 2, 1), 2, 1),
    ]
    alerts = streams.stream_late_row_alerts(spark, str(tmp_path)).collect()
    assert sorted((r.kind, r.pickup_datetime, r.source_month, r.pickup_location_id, r.vendor_id, r.total_amount) for r in alerts) == [
        ("after_month", D(2024, 3, 1), "2024-02", 2, 1, 12.0),
        ("before_month", D(2024, 1, 31, 23), "2024-02", 2, 1, 12.0),
        ("null_pickup", None, "2024-02", 2, 1, 12.0),
        ("outside_calendar", D(2031, 1, 1), "2024-02", 2, 1, 12.0),
    ]
