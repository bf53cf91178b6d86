"""What follows a new edition of the zone lookup: publishing it, and releasing the
quarantined trips that it resolves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import bounded_broadcast, reference_flags, windows
from fareline.plans.dimensions import Dimensions, dim_zone
from fareline.plans.lookups import validate_zone_lookup
from fareline.plans.quality import enforce
from fareline.plans.trips import (
    DEFAULT_RULES,
    SURVIVOR_ORDER,
    CleaningRules,
    fact_trip,
    passes_cleaning,
    quarantine_trips,
    with_trip_key,
    with_trip_time,
    zone_and_date_refs,
)
from fareline.plans.warehouse import by_month_files, published_dimensions, register_published_marts
from fareline.schemas import QUARANTINE_SCHEMA, RAW_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA, names
from fareline.sources import TableStore, written


def publish_zone_revision(spark: SparkSession, store: TableStore, lookup: DataFrame, register: bool = True) -> DataFrame:
    """Replace ``dim_zone`` with a new edition and list the silver trips that it leaves without a zone.

    An edition that fails a check of
    :func:`~fareline.plans.lookups.validate_zone_lookup` raises
    :class:`~fareline.plans.quality.GateFailure` and changes nothing.  The
    trips listed move to quarantine when their month is next built; until then
    silver, fact and quarantine stay as they are.
    """
    enforce(validate_zone_lookup(lookup), name_col="check_name")
    store.publish([store.stage("dim_zone", dim_zone(lookup).coalesce(1), by_month=False)])
    _, entries = store.current_map()
    if register and any(table == "fact_trip" for table, *_ in entries):
        register_published_marts(spark, store)
    trips = store.read("silver_trips", SILVER_SCHEMA, entries).select("trip_sk", "source_month", "pickup_location_id", "dropoff_location_id")
    zones = zone_and_date_refs(published_dimensions(store, entries))[:2]
    return reference_flags(trips, zones, ["pickup_issue", "dropoff_issue"]).where("pickup_issue is not null or dropoff_issue is not null")


def quarantine_outcomes(quarantine: DataFrame, silver: DataFrame, dims: Dimensions, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every quarantined row with its ``trip_sk`` and what becomes of it under ``dims``.

    ``outcome`` is the first that applies: 'unresolved' if a zone or the pickup
    date still has no match; 'rejected' if a cleaning rule fails; 'duplicate' if
    another row of the trip survives, here by the survivor rule or in silver
    already; else 'released'.  Of identical rows one is released.

    Copies of one trip are never gathered: the survivor is an aggregate, found
    again by a number that each row gets.  Silver is searched where it lies: key
    hashes of the survivors go to every task, unless they are too many for that.
    """
    rows = quarantine.select(*names(RAW_COLUMNS)).withColumn("__pickup_date", F.to_date("pickup_datetime"))
    issues = ["__pickup", "__dropoff", "__date"]
    flagged = reference_flags(rows, zone_and_date_refs(dims, "__pickup_date"), issues)
    outcome = F.when(F.coalesce(*issues).isNotNull(), "unresolved").when(~F.coalesce(passes_cleaning(rules), F.lit(False)), "rejected")
    flagged = with_trip_key(flagged.withColumns({"outcome": outcome, "row_no": F.monotonically_increasing_id()})).drop("__pickup_date", *issues)
    # Written, so that the numbers stay the same wherever they are used.
    judged = written(flagged, "quarantined")
    order = [part for c in SURVIVOR_ORDER for part in (F.col(c).isNull(), F.col(c))]
    least = judged.where("outcome is null").groupBy("trip_sk").agg(F.min(F.struct(*order, "row_no"))["row_no"].alias("row_no"))
    least = written(least, "survivors")
    key_hash = F.xxhash64("trip_sk").alias("key_hash")
    sought = bounded_broadcast(least.select(key_hash), windows.MAX_REPEATED_KEYS)
    held = silver.select("trip_sk", key_hash).join(sought, "key_hash", "left_semi")
    survivors = least.join(held, "trip_sk", "left_anti").select("row_no", F.lit("released").alias("survivor"))
    return judged.join(survivors, "row_no", "left").select(
        *names(RAW_COLUMNS), "trip_sk", F.coalesce("outcome", "survivor", F.lit("duplicate")).alias("outcome")
    )


def release_quarantine(spark: SparkSession, store: TableStore, rules: CleaningRules = DEFAULT_RULES, register: bool = True) -> DataFrame:
    """Move the quarantined trips that the published dimensions resolve into silver and the fact.

    Released rows are added to the months that they belong to; what is there
    already is not written again.  Quarantine keeps exactly the unresolved
    rows, so a second run releases nothing.  The three tables change in one
    publish.  Returns the 12 raw columns of every row that was in quarantine,
    and its ``outcome`` (see :func:`quarantine_outcomes`).
    """
    _, entries = store.current_map()
    dims = published_dimensions(store, entries)
    silver = store.read("silver_trips", SILVER_SCHEMA, entries)
    outcomes = written(quarantine_outcomes(store.read("quarantine_trips", QUARANTINE_SCHEMA, entries), silver, dims, rules), "outcomes")
    released = with_trip_time(outcomes.where("outcome = 'released'")).select(*names(SILVER_COLUMNS))
    new_silver = store.stage("silver_trips", by_month_files(released))
    new_fact = store.stage("fact_trip", fact_trip(store.read_staged(new_silver, SILVER_SCHEMA)), months=new_silver.months)
    unresolved = quarantine_trips(outcomes.where("outcome = 'unresolved'"), dims)
    left = store.stage("quarantine_trips", by_month_files(unresolved), months=store.months("quarantine_trips"))
    store.publish([new_silver, new_fact, left], add_to={"silver_trips", "fact_trip"})
    if register:
        register_published_marts(spark, store)
    return outcomes.drop("trip_sk")
