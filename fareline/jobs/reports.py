"""Audits and reports over the landed tables (lazy; nothing is written)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs import inputs
from fareline.plans import audits, lookups, reports, restatement
from fareline.plans.marts import daily_metrics
from fareline.plans.profile import file_profile
from fareline.plans.trips import cleaned_keyed, fact_trip, for_month, silver_trips
from fareline.plans.warehouse import month_only
from fareline.sources import written
from fareline.sources.landing import land_raw

# As-of month of the freshness check when run as a scheduled job over this
# history (the month after the last landed month).
FRESHNESS_AS_OF = "2024-07"


def rejection_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file month and cleaning rule, landed rows rejected by that rule."""
    return audits.rejection_funnel(inputs.layers(spark, tables_dir).raw)


def stage_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per file month at each stage from landing to silver and quarantine."""
    ly = inputs.layers(spark, tables_dir)
    return audits.stage_counts_by_month(ly.raw, ly.dims)


def quarantine_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per file month and reason, plus all reasons together."""
    return audits.quarantine_by_reason(inputs.layers(spark, tables_dir).quarantine)


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips delivered more than once: copies, variants, months and kept month."""
    return audits.duplicate_trip_report(inputs.layers(spark, tables_dir).raw)


def cross_month_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips present in the month-by-month silver of more than one month."""
    ly = inputs.layers(spark, tables_dir)
    return audits.cross_month_duplicates(ly.raw, ly.dims)


def month_volume_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose landed row count strays over 25% from their neighbours' mean."""
    return audits.month_volume_check(inputs.layers(spark, tables_dir).raw)


def freshness_check(spark: SparkSession, tables_dir: str, as_of: str = FRESHNESS_AS_OF, max_lag: int = 1) -> DataFrame:
    """Whether the newest landed month is at most ``max_lag`` months before ``as_of``."""
    return audits.freshness_check(inputs.layers(spark, tables_dir).raw, as_of, max_lag)


def fact_daily_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every fact trip is counted in the daily mart."""
    ly = inputs.layers(spark, tables_dir)
    return audits.fact_daily_reconciliation(ly.fact, daily_metrics(ly.fact, ly.dims), ly.dims)


def raw_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: input rows against landed rows."""
    src = inputs.trip_records(spark, tables_dir)
    landed = written(land_raw(src, refuse_blank=True, keep=["source_file"]), "landed")
    return audits.raw_source_reconciliation(src, landed)


def late_and_junk_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose pickup falls outside their file month, by kind."""
    return audits.late_and_junk_pickups(inputs.layers(spark, tables_dir).raw)


def payment_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each raw payment code per file month, flagging unseeded codes."""
    return audits.payment_code_profile(inputs.layers(spark, tables_dir).raw)


def vendor_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor share of trips within each file month."""
    ly = inputs.layers(spark, tables_dir)
    return reports.vendor_share_by_month(ly.fact, ly.dims)


def trip_minutes_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 trip minutes per pickup borough."""
    ly = inputs.layers(spark, tables_dir)
    return reports.trip_minutes_percentiles(ly.fact, ly.dims)


def approx_trip_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 trip minutes per pickup borough in one pass."""
    ly = inputs.layers(spark, tables_dir)
    return reports.approx_trip_minutes_quantiles(ly.fact, ly.dims)


def approx_fare_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fare quartiles and p95 per pickup hour."""
    return reports.approx_fare_quantiles_by_hour(inputs.layers(spark, tables_dir).fact)


def fare_per_mile_by_borough_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted fare per mile by pickup borough and file month."""
    ly = inputs.layers(spark, tables_dir)
    return reports.fare_per_mile_by_borough_month(ly.fact, ly.dims)


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue by day of week and hour over all months."""
    ly = inputs.layers(spark, tables_dir)
    return reports.weekday_hour_heatmap(ly.fact, ly.dims)


def tip_rate_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card tip incidence and blended tip rate per pickup zone (100+ trips)."""
    ly = inputs.layers(spark, tables_dir)
    return reports.tip_rate_by_pickup_zone(ly.fact, ly.dims)


def sentinel_zone_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact trips touching the sentinel zones per file month."""
    ly = inputs.layers(spark, tables_dir)
    return reports.sentinel_zone_usage(ly.fact, ly.dims)


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination flows by zone id per file month."""
    return reports.zone_pair_flows(inputs.layers(spark, tables_dir).fact)


def od_borough_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs per file month."""
    ly = inputs.layers(spark, tables_dir)
    return reports.od_borough_matrix(ly.fact, ly.dims)


def hourly_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean total per pickup zone, weekday and hour."""
    ly = inputs.layers(spark, tables_dir)
    return reports.hourly_zone_demand(ly.fact, ly.dims)


def busiest_hour_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup zone's busiest hour and its share of the zone's trips."""
    return reports.busiest_hour_per_zone(inputs.layers(spark, tables_dir).fact)


def daily_metrics_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day trips and revenue for each day of the daily mart."""
    ly = inputs.layers(spark, tables_dir)
    return reports.daily_metrics_rolling_7d(ly.fact, ly.dims)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per file month with the change from the previous month."""
    return reports.monthly_trend(inputs.layers(spark, tables_dir).fact)


def approx_top_od_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy zone pairs (1% or more of the month's trips) per file month."""
    return reports.approx_top_od_pairs(inputs.layers(spark, tables_dir).fact)


def approx_distinct_trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trip keys per file month among cleaned rows."""
    return reports.approx_distinct_trips_by_month(cleaned_keyed(inputs.layers(spark, tables_dir).raw))


def stratified_trip_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of fact trips, exact size per (month, payment code)."""
    fact = written(inputs.layers(spark, tables_dir).fact, "fact")
    return reports.stratified_sample(fact, ["source_month", "payment_type_key"], fraction, seed)


def validate_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and NOT NULL checks of the revised zone lookup edition."""
    return lookups.validate_zone_lookup(inputs.zone_lookup_revised(spark, tables_dir))


def zone_lookup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones added, removed, changed or made ambiguous by the revised lookup."""
    return lookups.zone_lookup_changes(inputs.zone_lookup(spark, tables_dir), inputs.zone_lookup_revised(spark, tables_dir))


def orphans_after_zone_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact trips whose pickup or dropoff zone the revised lookup would lose."""
    fact = inputs.layers(spark, tables_dir).fact
    return lookups.orphans_after_zone_revision(fact, inputs.zone_lookup_revised(spark, tables_dir))


def reissue_changes(spark: SparkSession, tables_dir: str, month: str = "2024-04") -> DataFrame:
    """Trips a re-issued month file would withdraw, add or change, by trip key,
    comparing the month-scoped silver of the landed month with the re-issue."""
    dims = inputs.dimensions(spark, tables_dir)
    current = for_month(land_raw(inputs.trip_records(spark, tables_dir), refuse_blank=True), month)
    reissued = for_month(land_raw(inputs.trip_reissue(spark, tables_dir), refuse_blank=True), month)
    return audits.reissue_changes(
        silver_trips(current, dims, dedup_scope=["source_month"]),
        silver_trips(reissued, dims, dedup_scope=["source_month"]),
    )


def service_zone_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and share of the month by pickup service zone."""
    ly = inputs.layers(spark, tables_dir)
    return reports.service_zone_share(ly.fact, ly.dims)


def trip_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median speed per pickup zone and hour."""
    return reports.trip_speed_profile(inputs.layers(spark, tables_dir).fact)


def zone_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue of every zone on every calendar day, days without trips included."""
    ly = inputs.layers(spark, tables_dir)
    return reports.zone_daily_series(ly.fact, ly.dims)


def daily_metrics_restatement(spark: SparkSession, tables_dir: str, month: str = "2024-04") -> DataFrame:
    """The daily figures that reloading ``month`` from its re-issued file would change."""
    ly = inputs.layers(spark, tables_dir)
    reissued = silver_trips(month_only(inputs.trip_reissue(spark, tables_dir), month), ly.dims, dedup_scope=["source_month"])
    published = written(restatement.daily_parts(ly.fact), "daily-parts")
    return restatement.daily_restatement(published, restatement.daily_parts(fact_trip(reissued)), month)


def peak_trips_underway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at the same moment on each day, and when."""
    return reports.peak_trips_underway(inputs.layers(spark, tables_dir).silver)


def revenue_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue by fares, tips, tolls, taxes and surcharges, and what they leave unexplained."""
    raw = land_raw(inputs.trip_records(spark, tables_dir), refuse_blank=True, keep=reports.SURCHARGES)
    return reports.revenue_breakdown(raw, inputs.dimensions(spark, tables_dir))


def monthly_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of every monthly file, first issues and re-issues: type, nulls, different values and range."""
    tables = {False: inputs.trip_records(spark, tables_dir), True: inputs.trip_reissue(spark, tables_dir)}
    columns = sorted({name.lower() for rows in tables.values() for name in rows.columns} - {"source_file"})
    first, again = (
        file_profile(rows, columns).select("source_file", F.lit(reissued).alias("reissued"), "column_name", "kind", "rows", "nulls", "distinct_values", "least", "greatest")
        for reissued, rows in tables.items()
    )
    return first.unionByName(again)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"annotations", "DataFrame", "SparkSession", "F"}]
