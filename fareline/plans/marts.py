"""The five published marts and their registration as views.

Each mart aggregates the fact by its own keys first (map-side partial
aggregation shrinks the data to one row per key per task), and joins the
small dimensions to the aggregated rows, so dimension lookups cost one probe
per group instead of one per trip.  Dimension keys are unique (gated), so
this equals joining first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import round_half_away, sum_where
from fareline.operators import enrich, enrich_roles, present, share_of_total, share_within, suppress_small, top_k_per_group
from fareline.plans.dimensions import SENTINEL_BOROUGHS, Dimensions


def daily_metrics(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per pickup day with trips: trips, revenue (sum of total, 2 dp) and fare per
    mile (sum of fare / sum of distance over trips with distance > 0, 2 dp).

    Days outside the calendar are absent (inner join); zero-distance trips
    count in trips and revenue but not in the ratio.
    """
    moving = F.col("trip_distance") > 0
    per_day = fact.groupBy("pickup_date_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue_sum"),
        sum_where("fare_amount", moving).alias("fare_moving"),
        sum_where("trip_distance", moving).alias("dist_moving"),
    )
    joined = enrich(per_day, dims.date, "pickup_date_key", "date_key", ["date_key", "day_name", "is_weekend"], rows=dims.date_rows)
    out = joined.select(
        "date_key",
        "day_name",
        "is_weekend",
        F.col("trips").cast("bigint").alias("trips"),
        round_half_away("revenue_sum", 2).alias("revenue"),
        round_half_away(F.try_divide("fare_moving", "dist_moving"), 2).alias("avg_fare_per_mile"),
    )
    return present(out, "date_key")


def top_od_pairs(fact: DataFrame, dims: Dimensions, k: int = 10) -> DataFrame:
    """Per file month, the ``k`` busiest pickup/dropoff zone-name pairs.

    Zones sharing a name merge; a NULL name is its own group; ties break by
    pickup then dropoff name ascending, NULLs last.  The rank is not output.
    """
    per_ids = fact.groupBy("source_month", "pickup_zone_key", "dropoff_zone_key").agg(F.count(F.lit(1)).alias("n"))
    named = enrich_roles(
        per_ids,
        dims.zone,
        "location_id",
        {"pickup_zone_key": {"zone": "pickup_zone"}, "dropoff_zone_key": {"zone": "dropoff_zone"}},
        rows=dims.zone_rows,
    )
    pairs = named.groupBy("source_month", "pickup_zone", "dropoff_zone").agg(F.sum("n").cast("bigint").alias("trips"))
    top = top_k_per_group(pairs, ["source_month"], [("trips", "desc"), "pickup_zone", "dropoff_zone"], k)
    return present(top.select("source_month", "pickup_zone", "dropoff_zone", "trips"), "source_month", ("trips", "desc"), "pickup_zone", "dropoff_zone")


def _tip_sums(fact: DataFrame, keys: list[str]) -> DataFrame:
    tipped = F.col("tip_amount") > 0
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(tipped, 1)).alias("n_tipped"),
        sum_where("tip_amount", tipped).alias("tip_tipped"),
        sum_where("fare_amount", tipped).alias("fare_tipped"),
        F.sum("tip_amount").alias("tip_all"),
        F.sum("fare_amount").alias("fare_all"),
    )


def tip_eligible(partial: DataFrame, dims: Dimensions) -> DataFrame:
    """Keep card (tip-recording) payment codes and drop the sentinel boroughs."""
    with_pay = enrich(partial, dims.payment_type, "payment_type_key", "payment_type_key", ["records_tip"], rows=dims.payment_type_rows)
    with_zone = enrich(with_pay, dims.zone, "pickup_zone_key", "location_id", ["borough", "zone"], rows=dims.zone_rows)
    return with_zone.filter(F.col("records_tip") & ~F.col("borough").isin(SENTINEL_BOROUGHS))


def tip_rate_by_borough_hour(fact: DataFrame, dims: Dimensions, min_trips: int = 100) -> DataFrame:
    """Card tipping by pickup borough and hour for groups of at least ``min_trips``:
    incidence (1 dp), rate when tipped and blended rate (2 dp, percent of fare)."""
    partial = _tip_sums(fact, ["pickup_zone_key", "pickup_hour", "payment_type_key"])
    eligible = tip_eligible(partial, dims)
    g = eligible.groupBy("borough", "pickup_hour").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.sum("n_tipped").alias("n_tipped"),
        F.sum("tip_tipped").alias("tip_tipped"),
        F.sum("fare_tipped").alias("fare_tipped"),
        F.sum("tip_all").alias("tip_all"),
        F.sum("fare_all").alias("fare_all"),
    )
    out = suppress_small(g, "trips", min_trips).select(
        "borough",
        "pickup_hour",
        "trips",
        round_half_away(F.lit(100.0) * F.col("n_tipped") / F.col("trips"), 1).alias("tip_incidence_pct"),
        round_half_away(F.try_divide(F.lit(100.0) * F.col("tip_tipped"), F.col("fare_tipped")), 2).alias("tip_rate_when_tipped_pct"),
        round_half_away(F.try_divide(F.lit(100.0) * F.col("tip_all"), F.col("fare_all")), 2).alias("blended_tip_rate_pct"),
    )
    return present(out, "borough", "pickup_hour")


def payment_share(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per file month and payment type name: trips and percent of the month's
    joined trips (2 dp).  Unseeded codes drop out of both counts."""
    per_code = fact.groupBy("source_month", "payment_type_key").agg(F.count(F.lit(1)).alias("n"))
    named = enrich(per_code, dims.payment_type, "payment_type_key", "payment_type_key", ["payment_type_name"], rows=dims.payment_type_rows)
    g = named.groupBy("source_month", "payment_type_name").agg(F.sum("n").cast("bigint").alias("trips"))
    out = share_within(g, "trips", ["source_month"], "share_pct", 2)
    return present(out, "source_month", ("share_pct", "desc"), "payment_type_name")


def vendor_share(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per vendor name with trips: trips and percent of all joined trips (4 dp)."""
    per_code = fact.groupBy("vendor_key").agg(F.count(F.lit(1)).alias("n"))
    named = enrich(per_code, dims.vendor, "vendor_key", "vendor_key", ["vendor_name"], rows=dims.vendor_rows)
    g = named.groupBy("vendor_name").agg(F.sum("n").cast("bigint").alias("trips"))
    out = share_of_total(g, "trips", "share_pct", 4)
    return present(out, ("trips", "desc"), "vendor_name")


MART_VIEWS = {
    "v_daily_metrics": daily_metrics,
    "v_top_od_pairs": top_od_pairs,
    "v_tip_rate_by_borough_hour": tip_rate_by_borough_hour,
    "v_payment_share": payment_share,
    "v_vendor_share": vendor_share,
}


def register_marts(spark: SparkSession, fact: DataFrame, dims: Dimensions) -> list[str]:
    """Expose the five marts as temporary views (replacing earlier ones).

    A view is a lazy plan: it is evaluated when read, over the tables the
    given DataFrames name.
    """
    for view, mart in MART_VIEWS.items():
        mart(fact, dims).createOrReplaceTempView(view)
    return list(MART_VIEWS)
