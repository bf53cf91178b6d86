"""Table builds: landing, dimensions, silver, quarantine, fact, gates,
full rebuild, month reload, upsert and backfill.

Each job writes to a fresh :class:`~fareline.sources.TableStore` under the
session's checkpoint folder and returns what it published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs import inputs
from fareline.functions import round_half_away
from fareline.plans import audits, history, recovery, revisions
from fareline.plans import warehouse as wh
from fareline.plans.marts import MART_VIEWS
from fareline.plans.quality import fact_gate_report
from fareline.plans.trips import removed_trips
from fareline.schemas import DIM_ZONE_SCHEMA, FACT_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA, REMOVED_SCHEMA, SILVER_SCHEMA
from fareline.sources import TableStore, align_by_name, land_raw, work_dir, written

RELOAD_MONTH = "2024-04"


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, work_dir(spark, purpose))


def _rebuilt(spark: SparkSession, tables_dir: str, purpose: str, register: bool = False) -> TableStore:
    store = _store(spark, purpose)
    wh.full_rebuild(spark, store, inputs.trip_records(spark, tables_dir), inputs.zone_lookup(spark, tables_dir), register=register)
    return store


def land_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every row of the monthly files into ``raw_yellow_trips`` with typed
    columns and ``source_month`` lineage; blank lineage fails the write and
    nothing is published."""
    store = _store(spark, "land_raw_trips")
    staged = store.stage("raw_yellow_trips", land_raw(inputs.trip_records(spark, tables_dir), refuse_blank=True))
    store.publish([staged])
    return store.read("raw_yellow_trips", RAW_SCHEMA)


def build_zone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the zone lookup into ``dim_zone``; a repeated or NULL id or a NULL
    borough fails the job and leaves the previous dimension in place."""
    store = _store(spark, "build_zone_dimension")
    wh.build_dimensions_only(spark, store, inputs.zone_lookup(spark, tables_dir))
    return store.read("dim_zone", DIM_ZONE_SCHEMA)


def _build_only(spark: SparkSession, tables_dir: str, table: str, schema) -> DataFrame:
    store = _store(spark, f"build_{table}")
    dims_staged, dims = wh.stage_dimensions(spark, store, inputs.zone_lookup(spark, tables_dir))
    raw = land_raw(inputs.trip_records(spark, tables_dir), refuse_blank=True)
    staged = wh.stage_month_tables(store, raw, dims, only={table})
    store.publish(dims_staged + list(staged.values()))
    return store.read(table, schema)


def build_silver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, key, deduplicate (across all months) and reference-check every
    landed trip into ``silver_trips``."""
    return _build_only(spark, tables_dir, "silver_trips", SILVER_SCHEMA)


def build_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with an unresolvable zone or an out-of-calendar pickup,
    with one reason column per failed reference."""
    return _build_only(spark, tables_dir, "quarantine_trips", QUARANTINE_SCHEMA)


def build_removed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every landed row that silver leaves out, with the rule that removed it."""
    store = _store(spark, "build_removed_trips")
    dims_staged, dims = wh.stage_dimensions(spark, store, inputs.zone_lookup(spark, tables_dir))
    raw = store.stage("raw_yellow_trips", land_raw(inputs.trip_records(spark, tables_dir), refuse_blank=True))
    removed = store.stage("removed_trips", wh.by_month_files(removed_trips(store.read_staged(raw, RAW_SCHEMA), dims)), months=raw.months)
    store.publish([*dims_staged, raw, removed])
    return store.read("removed_trips", REMOVED_SCHEMA)


def build_fact_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project silver into the trip-grain ``fact_trip``."""
    return _build_only(spark, tables_dir, "fact_trip", FACT_SCHEMA)


def run_quality_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten gates over the fact and dimensions built from the landed files,
    one report row each in gate order.

    The report shows every gate; the builds (:func:`full_rebuild`,
    :func:`reload_month`) pass it to :func:`~fareline.plans.quality.enforce`,
    which stops at the first failed gate before anything is published.
    """
    ly = inputs.layers(spark, tables_dir)
    return fact_gate_report(written(ly.fact, "fact"), ly.dims)


def full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild, gate and publish all eight tables, register the five marts and
    report each table's row count."""
    store = _rebuilt(spark, tables_dir, "full_rebuild", register=True)
    return wh.table_counts(spark, store)


def register_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild, register the five mart views and report the rows each returns."""
    _rebuilt(spark, tables_dir, "register_marts", register=True)
    parts = [spark.table(v).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(v).alias("view_name"), "rows") for v in MART_VIEWS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_drifting_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly files whose columns differ in order, case, type and presence,
    read as one relation aligned by name onto the widest types."""
    return align_by_name([inputs.trip_records(spark, tables_dir), inputs.trip_reissue(spark, tables_dir)])


def reload_month(spark: SparkSession, tables_dir: str, month: str = RELOAD_MONTH) -> DataFrame:
    """Rebuild, then replace ``month`` in raw, silver, fact and quarantine from
    the re-issued file; returns the resulting fact."""
    wh.validate_month(month)
    store = _rebuilt(spark, tables_dir, "reload_month")
    wh.reload_month(spark, store, month, inputs.trip_reissue(spark, tables_dir))
    return store.read("fact_trip", FACT_SCHEMA)


class _StopHere(RuntimeError):
    pass


def reload_restart_after_failure(spark: SparkSession, tables_dir: str, month: str = RELOAD_MONTH) -> DataFrame:
    """Stop a reload part-way (after its silver slice is written), show that
    readers still see the tables as before, then rerun it to completion."""
    wh.validate_month(month)
    store = _rebuilt(spark, tables_dir, "reload_restart")
    before = store.current_map()

    def stop_after_silver(staged):
        if staged.table == "silver_trips":
            raise _StopHere("reload stopped part-way")

    try:
        wh.reload_month(spark, store, month, inputs.trip_reissue(spark, tables_dir), on_stage=stop_after_silver)
    except _StopHere:
        pass
    if store.current_map() != before:
        raise RuntimeError("an abandoned reload became visible")
    wh.reload_month(spark, store, month, inputs.trip_reissue(spark, tables_dir))
    return store.read("fact_trip", FACT_SCHEMA)


def reload_vs_rebuild_diff(spark: SparkSession, tables_dir: str, month: str = RELOAD_MONTH) -> DataFrame:
    """Fact rows per ``(trip_sk, source_month)`` that differ between rebuilding
    everything with the month's re-issued file and reloading that month."""
    wh.validate_month(month)
    raw, reissued = (land_raw(files(spark, tables_dir), refuse_blank=True) for files in (inputs.trip_records, inputs.trip_reissue))
    return audits.reload_vs_rebuild_diff(raw, reissued, inputs.dimensions(spark, tables_dir), month)


def upsert_silver_by_trip_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver, then merge the re-issued file into it by trip key."""
    store = _store(spark, "upsert_silver")
    wh.build_dimensions_only(spark, store, inputs.zone_lookup(spark, tables_dir))
    trips = land_raw(inputs.trip_records(spark, tables_dir), refuse_blank=True)
    staged = wh.stage_month_tables(store, trips, wh.published_dimensions(store), only={"silver_trips"})
    store.publish(list(staged.values()))
    wh.upsert_silver(spark, store, inputs.trip_reissue(spark, tables_dir))
    return store.read("silver_trips", SILVER_SCHEMA)


def backfill_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From empty tables and built dimensions, load every month through the
    reload rules in ascending order; returns the final fact."""
    store = _store(spark, "backfill")
    wh.build_dimensions_only(spark, store, inputs.zone_lookup(spark, tables_dir))
    wh.backfill_months(spark, store, inputs.trip_records(spark, tables_dir))
    return store.read("fact_trip", FACT_SCHEMA)


def publish_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the four dimensions, publish them together if every declared
    constraint holds, and report all constraints."""
    return wh.publish_dimensions(spark, _store(spark, "publish_dimensions"), inputs.zone_lookup(spark, tables_dir))


def _built(spark: SparkSession, tables_dir: str, purpose: str, only: set[str] | None = None) -> TableStore:
    """A store with the dimensions and the trip tables (or ``only`` some) as built, not gated."""
    store = _store(spark, purpose)
    staged, dims = wh.stage_dimensions(spark, store, inputs.zone_lookup(spark, tables_dir))
    trips = land_raw(inputs.trip_records(spark, tables_dir), refuse_blank=True)
    store.publish(staged + list(wh.stage_month_tables(store, trips, dims, only=only).values()))
    return store


def publish_zone_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the corrected zone lookup as the zone dimension and list the
    silver trips whose pickup or dropoff zone it no longer has."""
    store = _built(spark, tables_dir, "publish_zone_revision", only={"silver_trips"})
    return revisions.publish_zone_revision(spark, store, inputs.zone_lookup_corrected(spark, tables_dir))


def release_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the corrected zone lookup, then move the quarantined trips that it
    resolves into silver and the fact; returns what became of every quarantined row."""
    store = _built(spark, tables_dir, "release_quarantine")
    revisions.publish_zone_revision(spark, store, inputs.zone_lookup_corrected(spark, tables_dir), register=False)
    return revisions.release_quarantine(spark, store)


def gate_report_history(spark: SparkSession, tables_dir: str, month: str = RELOAD_MONTH) -> DataFrame:
    """Load the history month by month, then the re-issued month, and report the
    gates after every publish and since when each has been failing."""
    store = _store(spark, "gate_report_history")
    wh.build_dimensions_only(spark, store, inputs.zone_lookup(spark, tables_dir))
    trips = inputs.trip_records(spark, tables_dir)
    for loaded, files in wh.month_files(trips).items():
        history.load_month_recorded(spark, store, loaded, trips.filter(F.col("source_file").isin(files)))
    history.load_month_recorded(spark, store, month, inputs.trip_reissue(spark, tables_dir))
    return history.gate_history(store)


def restore_marts(spark: SparkSession, tables_dir: str, month: str = RELOAD_MONTH) -> DataFrame:
    """Rebuild, reload a month, then open the published tables in a new session
    and report what the restored mart views return there."""
    store = _rebuilt(spark, tables_dir, "restore_marts")
    wh.reload_month(spark, store, month, inputs.trip_reissue(spark, tables_dir), register=False)
    session = spark.newSession()
    views = wh.register_published_marts(session, TableStore(session, store.root))
    counts = [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trips")]
    return reduce(DataFrame.unionByName, [session.table(v).agg(*counts).select(F.lit(v).alias("view_name"), "rows", "trips") for v in views])


def undo_reload(spark: SparkSession, tables_dir: str, month: str = RELOAD_MONTH) -> DataFrame:
    """Rebuild, reload a month, take the reload back, and report the rows and
    the total amount of the four trip tables after each of the three publishes."""
    store = _rebuilt(spark, tables_dir, "undo_reload")
    wh.reload_month(spark, store, month, inputs.trip_reissue(spark, tables_dir), register=False)
    newest = recovery.undo_publish(spark, store)
    figures = [F.count(F.lit(1)).alias("rows"), round_half_away(F.sum("total_amount"), 2).alias("total")]
    parts = []
    for number, version in enumerate(range(newest - 2, newest + 1), 1):
        entries = store.map_at(version)
        for table in wh.MONTH_TABLES:
            found = store.read(table, wh.TABLES[table], entries).agg(*figures)
            parts.append(found.select(F.lit(number).cast("long").alias("publish_no"), F.lit(table).alias("table_name"), "rows", "total"))
    return reduce(DataFrame.unionByName, parts)


__all__ = [
    "backfill_months",
    "build_fact_trip",
    "build_quarantine",
    "build_removed_trips",
    "build_silver_trips",
    "build_zone_dimension",
    "full_rebuild",
    "gate_report_history",
    "land_raw_trips",
    "publish_dimensions",
    "publish_zone_revision",
    "register_marts",
    "release_quarantine",
    "reload_month",
    "reload_restart_after_failure",
    "reload_vs_rebuild_diff",
    "restore_marts",
    "run_quality_gates",
    "scan_drifting_files",
    "undo_reload",
    "upsert_silver_by_trip_key",
]
