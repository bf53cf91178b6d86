"""Checks of a new zone lookup edition before it may replace the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.joins import MAX_BROADCAST_ROWS, orphans
from fareline.plans.dimensions import dim_zone
from fareline.plans.quality import key_constraint_report

ZONE_ATTRIBUTES = ["borough", "zone", "service_zone"]


def validate_zone_lookup(lookup: DataFrame) -> DataFrame:
    """Three checks of an edition: ``duplicate_location_id`` (distinct ids on
    more than one row), ``null_location_id`` and ``null_borough``.  Stray white
    space, case and the sentinel boroughs are not violations."""
    return key_constraint_report(dim_zone(lookup), "location_id", ["borough"])


def zone_lookup_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids added, removed, changed (exact, NULL equals NULL) or ambiguous
    (repeated in either edition) between two editions; unchanged ids are absent."""

    def per_id(df: DataFrame, prefix: str) -> DataFrame:
        z = dim_zone(df).withColumn("location_id", F.col("location_id").cast("bigint"))
        return z.groupBy("location_id").agg(
            F.count(F.lit(1)).alias(f"{prefix}_n"),
            *[F.first(c, ignorenulls=False).alias(f"{prefix}_{c}") for c in ZONE_ATTRIBUTES],
        )

    o, n = per_id(old, "old"), per_id(new, "new")
    j = o.join(n, o["location_id"].eqNullSafe(n["location_id"]), "full_outer").select(
        F.coalesce(o["location_id"], n["location_id"]).alias("location_id"), o["*"], n["*"]
    ).drop(o["location_id"]).drop(n["location_id"])
    ambiguous = (F.coalesce(F.col("old_n"), F.lit(0)) > 1) | (F.coalesce(F.col("new_n"), F.lit(0)) > 1)
    differs = None
    for c in ZONE_ATTRIBUTES:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(ambiguous, F.lit("ambiguous"))
        .when(F.col("old_n").isNull(), F.lit("added"))
        .when(F.col("new_n").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    out = j.withColumn("change", change).filter(F.col("change").isNotNull())
    cols = [F.col("location_id"), F.col("change")]
    for c in ZONE_ATTRIBUTES:
        for side in ("old", "new"):
            cols.append(F.when(F.col("change") != "ambiguous", F.col(f"{side}_{c}")).alias(f"{side}_{c}"))
    return out.select(*cols)


def orphans_after_zone_revision(fact: DataFrame, revised: DataFrame) -> DataFrame:
    """Fact rows and roles whose zone key is NULL or absent from the revised ids."""
    ids = revised.select(F.col("LocationID").cast("bigint").alias("__id")).filter(F.col("__id").isNotNull())
    n = ids.limit(MAX_BROADCAST_ROWS + 1).count()
    roles = []
    for role, key in (("pickup", "pickup_zone_key"), ("dropoff", "dropoff_zone_key")):
        missing = orphans(fact, key, ids, "__id", rows=n)
        roles.append(missing.select("trip_sk", "source_month", F.lit(role).alias("role"), F.col(key).alias("zone_key")))
    return roles[0].unionByName(roles[1])
