"""Streaming trip jobs.

* Append-only outputs (raw, silver, quarantine, late-row alerts) go to file
  sinks, whose commit log makes every micro-batch land exactly once across
  restarts.
* Running aggregates (daily mart, hourly zone counts, rejection counts) keep
  their state in the streaming state store and publish the complete result of
  each micro-batch through a :class:`~fareline.sources.TableStore`, so readers
  always see one whole result and a replayed batch rewrites the same rows.
* Nothing is dropped for lateness: no watermark bounds these states.  The
  silver dedup keeps every trip key seen, which is what exact whole-stream
  dedup needs; for very long streams run it with the RocksDB state store
  provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.joins import enforce_references, reference_flags
from fareline.plans.audits import pickup_kind
from fareline.plans.dimensions import Dimensions
from fareline.plans.trips import (
    DEFAULT_RULES,
    REJECTION_RULES,
    CleaningRules,
    cleaned_keyed,
    rule_failures,
    zone_and_date_refs,
)
from fareline.schemas import QUARANTINE_COLUMNS, names
from fareline.sources.landing import land_raw
from fareline.sources.tables import TableStore

STREAM_SILVER_COLUMNS = [
    "trip_sk",
    "source_month",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "vendor_id",
    "total_amount",
    "trip_minutes",
    "pickup_date",
    "pickup_hour",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "tip_amount",
]


def trip_file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    schema: T.StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Trip files arriving in ``folder`` whose names match ``file_glob``, as a stream.

    File rows carry their file name in ``source_file``; plain landing files
    without that column get it from the scan's ``_metadata``.  Without a
    ``schema`` it is taken from the files already present.
    """
    reader = spark.read.option("pathGlobFilter", file_glob)
    if schema is None:
        schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    df = stream.parquet(folder)
    if "source_file" not in [c.lower() for c in df.columns]:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    return df


def landed_stream(stream: DataFrame) -> DataFrame:
    """Landed rows; a row with blank lineage fails its micro-batch."""
    return land_raw(stream, refuse_blank=True)


def silver_stream(landed: DataFrame, dims: Dimensions, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned, keyed, reference-checked rows, one per trip key over the whole stream.

    The trip key fixes zones and pickup time, so checking references before
    the dedup keeps the same keys as the batch order and less state.
    """
    checked = enforce_references(cleaned_keyed(landed, rules), zone_and_date_refs(dims))
    return checked.dropDuplicates(["trip_sk"]).select(*STREAM_SILVER_COLUMNS)


def quarantine_stream(landed: DataFrame, dims: Dimensions) -> DataFrame:
    flagged = reference_flags(
        landed.withColumn("__pickup_date", F.to_date("pickup_datetime")),
        zone_and_date_refs(dims, "__pickup_date"),
        ["pickup_issue", "dropoff_issue", "date_issue"],
    )
    bad = F.col("pickup_issue").isNotNull() | F.col("dropoff_issue").isNotNull() | F.col("date_issue").isNotNull()
    return flagged.filter(bad).select(*names(QUARANTINE_COLUMNS))


def late_row_alerts(landed: DataFrame) -> DataFrame:
    """One alert per landed row whose pickup falls outside its file month."""
    return (
        landed.withColumn("kind", pickup_kind())
        .filter(F.col("kind").isNotNull())
        .select("source_month", "kind", "pickup_datetime", "pickup_location_id", "vendor_id", "total_amount")
    )


def daily_mart_state(silver: DataFrame, dims: Dimensions) -> DataFrame:
    """Running daily trips, revenue and fare-per-mile sums (complete mode)."""
    joined = silver.join(
        dims.date.select(F.col("date_key").alias("pickup_date"), "day_name", "is_weekend"), "pickup_date", "inner"
    )
    moving = F.col("trip_distance") > 0
    return joined.groupBy(F.col("pickup_date").alias("date_key"), "day_name", "is_weekend").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum("total_amount").alias("revenue_sum"),
        F.sum(F.when(moving, F.col("fare_amount"))).alias("fare_moving"),
        F.sum(F.when(moving, F.col("trip_distance"))).alias("dist_moving"),
    )


def finish_daily_mart(state: DataFrame) -> DataFrame:
    from fareline.functions import round_half_away

    return state.select(
        "date_key",
        "day_name",
        "is_weekend",
        "trips",
        round_half_away("revenue_sum", 2).alias("revenue"),
        round_half_away(F.try_divide("fare_moving", "dist_moving"), 2).alias("avg_fare_per_mile"),
    )


def hourly_zone_state(landed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned trips per pickup zone in one-hour event-time windows (no lateness cut)."""
    from fareline.plans.trips import clean_trips

    cleaned = clean_trips(landed, rules)
    return cleaned.groupBy(F.window("pickup_datetime", "1 hour"), "pickup_location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips")
    )


def finish_hourly_zone(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("window.start").cast(T.TimestampNTZType()).alias("window_start"),
        F.col("window.end").cast(T.TimestampNTZType()).alias("window_end"),
        "pickup_location_id",
        "trips",
    )


def rejection_state(landed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    fails = rule_failures(rules)
    return landed.groupBy("source_month").agg(*[F.count(F.when(fails[r], 1)).cast("bigint").alias(r) for r in REJECTION_RULES])


def finish_rejections(state: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{r}', `{r}`" for r in REJECTION_RULES)
    return state.select("source_month", F.expr(f"stack({len(REJECTION_RULES)}, {stack}) as (rule, rejected)"))


@dataclass
class StreamRun:
    """Where one streaming job keeps its output and progress."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def run_append(df: DataFrame, run: StreamRun, name: str, partition_by: list[str] | None = None, available_now: bool = True):
    """Append a stream to a Parquet file sink; returns the started query."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", run.checkpoint(name))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(run.sink(name))


def run_complete(state: DataFrame, finish, store: TableStore, table: str, run: StreamRun, available_now: bool = True):
    """Publish the complete result of every micro-batch as one table version."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        staged = store.stage(table, finish(batch), by_month=False)
        store.publish([staged])

    w = state.writeStream.outputMode("complete").option("checkpointLocation", run.checkpoint(table)).foreachBatch(publish)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
