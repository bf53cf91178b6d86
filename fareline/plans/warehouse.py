"""Full rebuild, month reload, upsert and backfill over a :class:`TableStore`.

All paths call the same landing, silver, quarantine and fact functions; they
differ only in scope (all months or one) and in what they publish.  Nothing
becomes visible before the gates pass: every table is staged under a fresh
load id, gated, then published with one log append.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.plans.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    Dimensions,
    date_spine,
    dim_date,
    dim_payment_type,
    dim_vendor,
    dim_zone,
)
from fareline.plans.marts import register_marts
from fareline.plans.quality import GateFailure, constraint_report, enforce, fact_gate_report
from fareline.plans.trips import DEFAULT_RULES, CleaningRules, fact_trip, quarantine_trips, silver_trips
from fareline.schemas import (
    CONSTRAINT_REPORT_SCHEMA,
    DIM_DATE_SCHEMA,
    DIM_PAYMENT_TYPE_SCHEMA,
    DIM_VENDOR_SCHEMA,
    DIM_ZONE_SCHEMA,
    FACT_SCHEMA,
    QUARANTINE_SCHEMA,
    RAW_SCHEMA,
    SILVER_SCHEMA,
)
from fareline.sources.landing import land_raw, month_of
from fareline.sources.literal import literal_frame
from fareline.sources.tables import Staged, TableStore

TABLES = {
    "raw_yellow_trips": RAW_SCHEMA,
    "dim_zone": DIM_ZONE_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_payment_type": DIM_PAYMENT_TYPE_SCHEMA,
    "dim_vendor": DIM_VENDOR_SCHEMA,
    "silver_trips": SILVER_SCHEMA,
    "quarantine_trips": QUARANTINE_SCHEMA,
    "fact_trip": FACT_SCHEMA,
}
MONTH_TABLES = ["raw_yellow_trips", "silver_trips", "quarantine_trips", "fact_trip"]
DIM_TABLES = ["dim_zone", "dim_date", "dim_payment_type", "dim_vendor"]

MONTH_ARGUMENT = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def by_month_files(df: DataFrame) -> DataFrame:
    """Group rows by ``source_month`` before a month-partitioned write.

    Rows leaving a shuffle by trip key, or a sparse filter over every input
    task, are spread over all tasks, and each task would write one file per
    month.  A rebalance on the month lets AQE
    cut each month into advisory-size tasks (splitting big months, merging
    small ones), so a month is written as a few large files.
    """
    return df.hint("rebalance", "source_month")


_POOL: ThreadPoolExecutor | None = None
_POOL_PREFIX = "fareline-step"


def _pool() -> ThreadPoolExecutor:
    """One long-lived pool: each driver thread holds its own connection to the
    JVM, and closing it when a short-lived thread ends costs about a second."""
    global _POOL
    if _POOL is None:
        _POOL = ThreadPoolExecutor(max_workers=4, thread_name_prefix=_POOL_PREFIX)
    return _POOL


def _concurrently(tasks: list[Callable[[], object]]) -> list:
    """Run independent driver-side steps (each submitting Spark jobs) in
    threads; results in task order; the first error is re-raised after all
    steps finished, so no step is left running."""
    inside_pool = threading.current_thread().name.startswith(_POOL_PREFIX)
    if len(tasks) <= 1 or inside_pool:
        return [t() for t in tasks]
    futures = [_pool().submit(t) for t in tasks]
    wait(futures)
    return [f.result() for f in futures]


def validate_month(month: str) -> str:
    """A reload month must be ``YYYY-MM`` with month 01-12."""
    if not isinstance(month, str) or not MONTH_ARGUMENT.fullmatch(month):
        raise ValueError(f"month must be YYYY-MM with month 01-12, got {month!r}")
    return month


#: Key and further columns that may not be null, of each dimension.
DIMENSION_CONSTRAINTS = {
    "dim_zone": ("location_id", ["borough"]),
    "dim_date": ("date_key", []),
    "dim_payment_type": ("payment_type_key", ["payment_type_name", "is_metered", "records_tip"]),
    "dim_vendor": ("vendor_key", ["vendor_name"]),
}


def published_dimensions(store: TableStore, entries=None) -> Dimensions:
    """The published dimensions, with the zone row count as broadcast bound."""
    zone = store.read("dim_zone", DIM_ZONE_SCHEMA, entries)
    dates = store.read("dim_date", DIM_DATE_SCHEMA, entries)
    zone_rows = zone.count()
    date_rows = dates.count()
    return Dimensions(
        zone=zone,
        date=dates,
        payment_type=store.read("dim_payment_type", DIM_PAYMENT_TYPE_SCHEMA, entries),
        vendor=store.read("dim_vendor", DIM_VENDOR_SCHEMA, entries),
        zone_rows=zone_rows,
        date_rows=date_rows,
        zone_unique=True,
    )


def _stage_checked(
    spark: SparkSession, store: TableStore, lookup: DataFrame, start: date, end: date
) -> tuple[list[tuple], list[Staged]]:
    """The constraint report of the four dimensions, and the dimensions staged if all hold."""
    builds = {
        "dim_zone": dim_zone(lookup).coalesce(1),
        "dim_date": dim_date(date_spine(spark, start, end)),
        "dim_payment_type": dim_payment_type(spark),
        "dim_vendor": dim_vendor(spark),
    }
    report = [tuple(r) for r in constraint_report(builds, DIMENSION_CONSTRAINTS).collect()]
    if any(violations for *_, violations in report):
        return report, []
    # Four independent small writes: submit them as concurrent Spark jobs.
    return report, _concurrently([lambda t=t, df=df: store.stage(t, df, by_month=False) for t, df in builds.items()])


def publish_dimensions(
    spark: SparkSession, store: TableStore, lookup: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the four dimensions and replace the published ones if every declared constraint holds.

    Returns the report (see :func:`~fareline.plans.quality.constraint_report`)
    either way; with any violation, none of the four is replaced.
    """
    report, staged = _stage_checked(spark, store, lookup, start, end)
    if staged:
        store.publish(staged)
    return literal_frame(spark, report, CONSTRAINT_REPORT_SCHEMA)


def stage_dimensions(
    spark: SparkSession,
    store: TableStore,
    lookup: DataFrame,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> tuple[list[Staged], Dimensions]:
    """Validate and stage the four dimensions; a broken constraint raises
    :class:`GateFailure` naming it and stages nothing."""
    report, staged = _stage_checked(spark, store, lookup, start, end)
    for table, column, rule, _, violations in report:
        if violations:
            raise GateFailure(f"{table}: {'duplicate' if rule == 'unique' else 'null'}_{column}", violations)
    rows = {table: n for table, _, _, n, _ in report}
    dims = Dimensions(
        zone=store.read_staged(staged[0], DIM_ZONE_SCHEMA),
        date=store.read_staged(staged[1], DIM_DATE_SCHEMA),
        payment_type=store.read_staged(staged[2], DIM_PAYMENT_TYPE_SCHEMA),
        vendor=store.read_staged(staged[3], DIM_VENDOR_SCHEMA),
        zone_rows=rows["dim_zone"],
        date_rows=rows["dim_date"],
        zone_unique=True,
    )
    return staged, dims


def stage_month_tables(
    store: TableStore,
    raw: DataFrame,
    dims: Dimensions,
    rules: CleaningRules = DEFAULT_RULES,
    dedup_scope: list[str] | None = None,
    months: list[str] | None = None,
    only: set[str] | None = None,
    on_stage: Callable[[Staged], None] | None = None,
) -> dict[str, Staged]:
    """Stage raw, silver, quarantine and fact for the months in ``raw``.

    Raw is written first; silver and quarantine are computed from the written
    raw files (cutting lineage), and the fact from the written silver files.
    ``only`` limits the tables built (raw is always written); ``on_stage`` is
    called after each table is staged (progress reporting, fault injection).
    """
    wanted = set(only or MONTH_TABLES)
    if "fact_trip" in wanted:
        wanted.add("silver_trips")
    notify = on_stage or (lambda s: None)
    out: dict[str, Staged] = {}
    staged_raw = store.stage("raw_yellow_trips", raw, months=months)
    notify(staged_raw)
    out["raw_yellow_trips"] = staged_raw
    months = staged_raw.months
    raw_df = store.read_staged(staged_raw, RAW_SCHEMA)

    def silver_then_fact() -> None:
        out["silver_trips"] = store.stage("silver_trips", silver_trips(raw_df, dims, rules, dedup_scope), months=months)
        notify(out["silver_trips"])
        if "fact_trip" in wanted:
            silver_df = store.read_staged(out["silver_trips"], SILVER_SCHEMA)
            out["fact_trip"] = store.stage("fact_trip", fact_trip(silver_df), months=months)
            notify(out["fact_trip"])

    def quarantine() -> None:
        # Few rows, spread over every raw task: gather them into a few files per month.
        quarantine_rows = by_month_files(quarantine_trips(raw_df, dims))
        out["quarantine_trips"] = store.stage("quarantine_trips", quarantine_rows, months=months)
        notify(out["quarantine_trips"])

    # Silver (with its dedup shuffle) and quarantine both read the written
    # raw slice and are independent: run them as concurrent Spark jobs.
    tasks = ([silver_then_fact] if "silver_trips" in wanted else []) + ([quarantine] if "quarantine_trips" in wanted else [])
    _concurrently(tasks)
    return {t: out[t] for t in MONTH_TABLES if t in out}


def gate_fact(fact: DataFrame, dims: Dimensions, rules: CleaningRules = DEFAULT_RULES, unique_within: list[str] | None = None):
    """Run the ten gates and raise at the first failure."""
    return enforce(fact_gate_report(fact, dims, rules, unique_within=unique_within))


@dataclass
class BuildResult:
    version: int
    staged: dict[str, Staged] = field(default_factory=dict)
    gates: list = field(default_factory=list)


def full_rebuild(
    spark: SparkSession,
    store: TableStore,
    trip_rows: DataFrame,
    lookup: DataFrame,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    rules: CleaningRules = DEFAULT_RULES,
    register: bool = True,
) -> BuildResult:
    """Rebuild all eight tables from landed file rows and publish them together.

    ``trip_rows`` holds the monthly files' rows with their file name in
    ``source_file`` (see :func:`fareline.sources.scan_files`).  Order: land
    (blank lineage fails the write), dimensions (zone constraints gated),
    silver, quarantine, fact, the ten gates, then one publish and the mart
    views.  Any failure leaves the published tables as they were.
    """
    dims_staged, dims = stage_dimensions(spark, store, lookup, start, end)
    month_staged = stage_month_tables(store, land_raw(trip_rows, refuse_blank=True), dims, rules)
    fact = store.read_staged(month_staged["fact_trip"], FACT_SCHEMA)
    gates = gate_fact(fact, dims, rules)
    staged = {s.table: s for s in dims_staged} | month_staged
    version = store.publish(list(staged.values()), replace_tables=set(TABLES))
    if register:
        # The staged dimensions are now the published ones; their counts are known.
        register_marts(spark, store.read("fact_trip", FACT_SCHEMA), dims)
    return BuildResult(version, staged, gates)


def register_published_marts(spark: SparkSession, store: TableStore) -> list[str]:
    _, entries = store.current_map()
    dims = published_dimensions(store, entries)
    return register_marts(spark, store.read("fact_trip", FACT_SCHEMA, entries), dims)


def table_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    """``(table_name, rows)`` of the published tables (one small job)."""
    _, entries = store.current_map()
    parts = [
        store.read(t, TABLES[t], entries).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def month_only(rows: DataFrame, month: str) -> DataFrame:
    """Land rows of one month's file; a row whose file names another month fails the write."""
    landed = land_raw(rows, refuse_blank=True)
    # Every row must belong to the month; the check rides on the written column.
    return landed.withColumn(
        "source_month",
        F.when(
            F.col("source_month") != F.lit(month),
            F.raise_error(F.concat(F.lit("reload file holds rows of month "), F.col("source_month"), F.lit(f", not {month}"))),
        ).otherwise(F.col("source_month")),
    )


def reload_month(
    spark: SparkSession,
    store: TableStore,
    month: str,
    file_rows: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    register: bool = True,
    on_stage: Callable[[Staged], None] | None = None,
) -> BuildResult:
    """Replace one month of raw, silver, quarantine and fact from its new file.

    The month is validated before anything is written.  The new slice is built
    with the full-build rules but deduplicated within the month; the
    dimensions and every other month are untouched.  The four slices are
    gated, then published together, so readers see the whole old month or the
    whole new one; an empty new slice clears the month.  Re-running gives
    identical tables; an abandoned run leaves only unpublished files.
    """
    validate_month(month)
    _, entries = store.current_map()
    if not any(t == "dim_zone" for t, _, _, _ in entries):
        raise RuntimeError("reload_month needs published dimensions; run a full rebuild first")
    dims = published_dimensions(store, entries)
    staged = stage_month_tables(store, month_only(file_rows, month), dims, rules, ["source_month"], months=[month], on_stage=on_stage)
    gates = gate_fact(store.read_staged(staged["fact_trip"], FACT_SCHEMA), dims, rules)
    version = store.publish(list(staged.values()))
    if register:
        register_marts(spark, store.read("fact_trip", FACT_SCHEMA), dims)
    return BuildResult(version, staged, gates)


def build_dimensions_only(spark: SparkSession, store: TableStore, lookup: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END) -> int:
    """Publish the four dimensions alone (the starting point of a backfill)."""
    staged, _ = stage_dimensions(spark, store, lookup, start, end)
    return store.publish(staged)


def month_files(trip_rows: DataFrame) -> dict[str, list[str]]:
    """The names of each month's files, by month in ascending order."""
    # One row per monthly file.
    names = trip_rows.select("source_file").distinct().withColumn("month", month_of("source_file")).collect()
    files: dict[str, list[str]] = {}
    for name, month in sorted(names, key=lambda row: row["month"] or ""):
        if not month:
            raise ValueError(f"no month in the name of the file {name!r}")
        files.setdefault(month, []).append(name)
    return files


def backfill_months(
    spark: SparkSession,
    store: TableStore,
    trip_rows: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    stop_after: int | None = None,
) -> list[str]:
    """Load history month by month through the reload rules.

    Months already published in the fact are skipped, so a stopped backfill
    resumes from the first month not completed.  Each month is one reload: it
    reads only that month's files, passes its own gates and is published before
    the next one starts, so a month that fails leaves the earlier ones in place.
    ``stop_after`` publishes at most that many months (for staged operation).
    Returns the months published.
    """
    _, entries = store.current_map()
    done = {m for t, m, _, _ in entries if t == "fact_trip" and m is not None}
    files = month_files(trip_rows)
    published = []
    for month in [m for m in files if m not in done][:stop_after]:
        reload_month(spark, store, month, trip_rows.filter(F.col("source_file").isin(files[month])), rules)
        published.append(month)
    return published


def upsert_silver(
    spark: SparkSession,
    store: TableStore,
    file_rows: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[str]:
    """Merge a re-issued file into silver by trip key, and into the fact if there is one.

    Incoming rows are landed, cleaned, keyed, deduplicated among themselves and
    reference-checked like a full build.  An incoming key replaces the existing
    row with that key, wherever it lives; other existing rows stay, even in
    the incoming month.  Only the months touched (incoming months and months
    holding a replaced key) are rewritten; re-applying changes nothing.
    Returns the rewritten months.
    """
    _, entries = store.current_map()
    dims = published_dimensions(store, entries)
    incoming = silver_trips(land_raw(file_rows, refuse_blank=True), dims, rules)
    staged_in = store.stage("_incoming_silver", incoming)
    incoming = store.read_staged(staged_in, SILVER_SCHEMA)
    keys = incoming.select("trip_sk")
    existing = store.read("silver_trips", SILVER_SCHEMA, entries)
    hit_months = [r[0] for r in existing.join(keys, "trip_sk", "left_semi").select("source_month").distinct().collect()]
    months = sorted(set(hit_months) | set(staged_in.months or []))
    if not months:
        return []
    kept = existing.filter(F.col("source_month").isin(months)).join(keys, "trip_sk", "left_anti")
    merged = by_month_files(kept.unionByName(incoming))
    staged_silver = store.stage("silver_trips", merged, months=months)
    staged = [staged_silver]
    has_fact = any(t == "fact_trip" for t, _, _, _ in entries)
    if has_fact:
        # The fact admits only rows that pass the gates, however they arrive.
        staged.append(store.stage("fact_trip", fact_trip(store.read_staged(staged_silver, SILVER_SCHEMA)), months=months))
        gate_fact(store.read_staged(staged[1], FACT_SCHEMA), dims, rules)
    store.publish(staged)
    if has_fact:
        register_marts(spark, store.read("fact_trip", FACT_SCHEMA), dims)
    return months
