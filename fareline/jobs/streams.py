"""Streaming jobs over the landed trip files, run to the end of the
available input (``availableNow``) and returning their final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareline.jobs import inputs
from fareline.schemas import QUARANTINE_SCHEMA, RAW_SCHEMA
from fareline.sources import TableStore, work_dir
from fareline.streaming import trips as st


def _start(spark: SparkSession, tables_dir: str, purpose: str):
    run = st.StreamRun(work_dir(spark, purpose))
    # A stream cannot start from a single file, but from a pattern that one file or one folder matches.
    stream = st.trip_file_stream(spark, f"{tables_dir.rstrip('/')}/trip_records.parque[t]")
    return run, st.landed_stream(stream)


def _read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stream_land_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land arriving trip files into raw, partitioned by month, exactly once."""
    run, landed = _start(spark, tables_dir, "stream_land_raw")
    st.run_append(landed, run, "raw_yellow_trips", ["source_month"]).awaitTermination()
    return _read_sink(spark, run.sink("raw_yellow_trips"), RAW_SCHEMA)


def stream_silver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one silver row per trip key over the whole stream."""
    run, landed = _start(spark, tables_dir, "stream_silver_trips")
    dims = inputs.dimensions(spark, tables_dir)
    silver = st.silver_stream(landed, dims)
    st.run_append(silver, run, "silver_trips").awaitTermination()
    return spark.read.parquet(run.sink("silver_trips")).select(*st.STREAM_SILVER_COLUMNS)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit quarantine rows as trip rows with unresolvable references arrive."""
    run, landed = _start(spark, tables_dir, "stream_quarantine")
    dims = inputs.dimensions(spark, tables_dir)
    st.run_append(st.quarantine_stream(landed, dims), run, "quarantine_trips").awaitTermination()
    return _read_sink(spark, run.sink("quarantine_trips"), QUARANTINE_SCHEMA)


def stream_late_row_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per arriving row whose pickup is outside its file month."""
    run, landed = _start(spark, tables_dir, "stream_late_row_alerts")
    st.run_append(st.late_row_alerts(landed), run, "late_row_alerts").awaitTermination()
    cols = ["source_month", "kind", "pickup_datetime", "pickup_location_id", "vendor_id", "total_amount"]
    return spark.read.parquet(run.sink("late_row_alerts")).select(*cols)


def stream_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the daily mart current as trips stream in, late trips included."""
    run, landed = _start(spark, tables_dir, "stream_daily_metrics")
    dims = inputs.dimensions(spark, tables_dir)
    store = TableStore(spark, run.sink("marts"))
    state = st.daily_mart_state(st.silver_stream(landed, dims), dims)
    st.run_complete(state, st.finish_daily_mart, store, "daily_metrics", run).awaitTermination()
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
    return store.read("daily_metrics", schema)


def stream_hourly_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips per pickup zone in one-hour event-time windows."""
    run, landed = _start(spark, tables_dir, "stream_hourly_zone_counts")
    store = TableStore(spark, run.sink("marts"))
    st.run_complete(st.hourly_zone_state(landed), st.finish_hourly_zone, store, "hourly_zone_counts", run).awaitTermination()
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("window_end", T.TimestampNTZType()),
            T.StructField("pickup_location_id", T.LongType()),
            T.StructField("trips", T.LongType()),
        ]
    )
    return store.read("hourly_zone_counts", schema)


def stream_rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-month counts of rows rejected by each cleaning rule."""
    run, landed = _start(spark, tables_dir, "stream_rejection_counts")
    store = TableStore(spark, run.sink("marts"))
    st.run_complete(st.rejection_state(landed), st.finish_rejections, store, "rejection_counts", run).awaitTermination()
    schema = T.StructType(
        [
            T.StructField("source_month", T.StringType()),
            T.StructField("rule", T.StringType()),
            T.StructField("rejected", T.LongType()),
        ]
    )
    return store.read("rejection_counts", schema)
