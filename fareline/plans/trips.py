"""Silver, quarantine and fact: the trip rules shared by every load path.

Full rebuilds, month reloads, upserts and streams all call these functions,
so a rule changes in one place only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import minutes_crossed, surrogate_key
from fareline.operators import keep_first, keep_first_of_repeated
from fareline.operators.joins import Reference, enforce_references, reference_flags
from fareline.plans.dimensions import Dimensions
from fareline.schemas import FACT_COLUMNS, QUARANTINE_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, REMOVED_COLUMNS, SILVER_COLUMNS, names


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the four cleaning rules; NULL fails every rule."""

    min_fare_exclusive: float = 0.0
    min_distance: float = 0.0
    max_distance: float = 100.0
    min_minutes: int = 0
    max_minutes: int = 300


DEFAULT_RULES = CleaningRules()

# Columns of the trip key, in key-text order.
TRIP_KEY_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "vendor_id",
    "total_amount",
]

# Survivor of a repeated trip key: least by these, ascending, NULLs last.
SURVIVOR_ORDER = ["source_month", "fare_amount", "tip_amount", "trip_distance", "payment_type", "passenger_count"]

# Identical rows written out from their count in one step.
COPIES_AT_ONCE = 10_000

REJECTION_RULES = ["fare_not_positive", "distance_out_of_range", "dropoff_not_after_pickup", "minutes_out_of_range"]


def for_month(df: DataFrame, month: str) -> DataFrame:
    """Rows of one load month (a partition filter on stored tables)."""
    return df.filter(F.col("source_month") == F.lit(month))


def trip_minutes() -> Column:
    return minutes_crossed("pickup_datetime", "dropoff_datetime")


def with_trip_time(df: DataFrame) -> DataFrame:
    """Add ``trip_minutes`` (minute boundaries crossed), ``pickup_date`` and ``pickup_hour``."""
    return df.withColumns(
        {
            "trip_minutes": trip_minutes(),
            "pickup_date": F.to_date("pickup_datetime"),
            "pickup_hour": F.hour("pickup_datetime").cast("bigint"),
        }
    )


def rule_failures(rules: CleaningRules = DEFAULT_RULES, minutes: Column | None = None) -> dict[str, Column]:
    """Per rule, a never-NULL predicate that is true when a row is rejected."""
    m = minutes if minutes is not None else trip_minutes()
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    pu, do = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return {
        "fare_not_positive": fare.isNull() | (fare <= F.lit(rules.min_fare_exclusive)),
        "distance_out_of_range": dist.isNull() | ~dist.between(rules.min_distance, rules.max_distance),
        "dropoff_not_after_pickup": pu.isNull() | do.isNull() | (do <= pu),
        "minutes_out_of_range": m.isNull() | ~m.between(rules.min_minutes, rules.max_minutes),
    }


def passes_cleaning(rules: CleaningRules = DEFAULT_RULES, minutes: Column | None = None) -> Column:
    """True for rows passing all four rules (a NULL fails)."""
    m = minutes if minutes is not None else trip_minutes()
    return (
        (F.col("fare_amount") > F.lit(rules.min_fare_exclusive))
        & F.col("trip_distance").between(rules.min_distance, rules.max_distance)
        & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
        & m.between(rules.min_minutes, rules.max_minutes)
    )


def clean_trips(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing the four cleaning rules (a NULL condition drops the row).
    The simple comparisons reach the Parquet scan as pushed filters."""
    return df.filter(passes_cleaning(rules))


def trip_key() -> Column:
    return surrogate_key(TRIP_KEY_COLUMNS, RAW_SCHEMA)


def with_trip_key(df: DataFrame) -> DataFrame:
    return df.withColumn("trip_sk", trip_key())


def cleaned_keyed(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean, then add trip time columns and the trip key (silver layout, before dedup)."""
    return with_trip_key(with_trip_time(clean_trips(raw, rules))).select(*names(SILVER_COLUMNS))


def dedup_trips(df: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """One row per trip key (per ``scope`` + key when given): the survivor rule."""
    return keep_first(df, list(scope or []) + ["trip_sk"], SURVIVOR_ORDER)


def zone_and_date_refs(dims: Dimensions, pickup_date_col: str = "pickup_date") -> list[Reference]:
    return [
        Reference("pickup_location_id", dims.zone, "location_id", "unknown_pickup_zone", dims.zone_rows, dims.zone_unique),
        Reference("dropoff_location_id", dims.zone, "location_id", "unknown_dropoff_zone", dims.zone_rows, dims.zone_unique),
        Reference(pickup_date_col, dims.date, "date_key", "pickup_date_outside_calendar", dims.date_rows, True),
    ]


def silver_trips(raw: DataFrame, dims: Dimensions, rules: CleaningRules = DEFAULT_RULES, dedup_scope: list[str] | None = None) -> DataFrame:
    """Clean, then key, then deduplicate, then enforce zone and calendar references.

    A full build deduplicates across all months (``dedup_scope=None``); a month
    reload passes ``["source_month"]``.  Only trips found more than once are
    shuffled; the reference checks are broadcast semi joins.

    The shuffle carries the raw columns and the 16 bytes of the key; its text
    and the trip time columns are written out after it.
    """
    keyed = clean_trips(raw, rules).select(*names(RAW_COLUMNS), F.unhex(trip_key()).alias("trip_sk_bytes"))
    deduped = keep_first_of_repeated(keyed, [*(dedup_scope or []), "trip_sk_bytes"], [*(dedup_scope or []), *TRIP_KEY_COLUMNS], SURVIVOR_ORDER)
    silver = with_trip_time(deduped).withColumn("trip_sk", F.lower(F.hex("trip_sk_bytes"))).select(*names(SILVER_COLUMNS))
    return enforce_references(silver, zone_and_date_refs(dims))


def quarantine_trips(raw: DataFrame, dims: Dimensions) -> DataFrame:
    """Every raw row (repeats kept, before cleaning) with an unresolvable zone
    or a pickup date outside the calendar, with one reason column per miss."""
    flagged = reference_flags(
        raw.withColumn("__pickup_date", F.to_date("pickup_datetime")),
        zone_and_date_refs(dims, "__pickup_date"),
        ["pickup_issue", "dropoff_issue", "date_issue"],
    )
    bad = F.col("pickup_issue").isNotNull() | F.col("dropoff_issue").isNotNull() | F.col("date_issue").isNotNull()
    return flagged.filter(bad).select(*names(QUARANTINE_COLUMNS))


def removed_trips(raw: DataFrame, dims: Dimensions, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row that :func:`silver_trips` leaves out, repeats kept, with the rule that removed it.

    ``removed_by`` is the first that applies: a cleaning rule, 'repeated_trip'
    if another row of the trip survives (of identical rows one does), or the
    reference that has no match.  Raw rows of a month are its silver rows and
    these.

    Identical rows are counted before the shuffle and written out again after
    it, a bounded number at a time, so they are never gathered.
    """
    columns = names(RAW_COLUMNS)
    failed = F.coalesce(*[F.when(fails, name) for name, fails in rule_failures(rules).items()])
    rejected = raw.withColumn("removed_by", failed).where("removed_by is not null")

    variants = with_trip_key(clean_trips(raw, rules)).groupBy("trip_sk", *columns).agg(F.count(F.lit(1)).alias("copies"))
    order = Window.partitionBy("trip_sk").orderBy(*[F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER])
    ranked = variants.withColumn("survives", F.row_number().over(order) == 1).withColumn("__pickup_date", F.to_date("pickup_datetime"))
    issues = ["pickup_issue", "dropoff_issue", "date_issue"]
    flagged = reference_flags(ranked, zone_and_date_refs(dims, "__pickup_date"), issues)
    issue = F.when(F.col("survives"), F.coalesce(*issues))
    removals = F.array(
        F.struct(F.lit("repeated_trip").alias("removed_by"), (F.col("copies") - F.col("survives").cast("long")).alias("n")),
        F.struct(issue.alias("removed_by"), issue.isNotNull().cast("long").alias("n")),
    )
    counted = flagged.select(*columns, F.inline(removals)).where("n > 0")
    blocks = counted.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / COPIES_AT_ONCE))))
    in_block = F.least(F.lit(COPIES_AT_ONCE), F.col("n") - F.col("block") * COPIES_AT_ONCE).cast("int")
    repeats = blocks.withColumn("copy", F.explode(F.array_repeat(F.lit(True), in_block)))
    return rejected.select(*names(REMOVED_COLUMNS)).unionByName(repeats.select(*names(REMOVED_COLUMNS)))


def fact_trip(silver: DataFrame) -> DataFrame:
    """Trip-grain fact of keys and measures; values unchanged, timestamps dropped."""
    return silver.select(
        "trip_sk",
        "source_month",
        F.col("pickup_date").alias("pickup_date_key"),
        F.col("pickup_location_id").alias("pickup_zone_key"),
        F.col("dropoff_location_id").alias("dropoff_zone_key"),
        F.col("payment_type").alias("payment_type_key"),
        F.col("vendor_id").alias("vendor_key"),
        "pickup_hour",
        "passenger_count",
        "trip_distance",
        "trip_minutes",
        "fare_amount",
        "tip_amount",
        "total_amount",
    ).select(*names(FACT_COLUMNS))
