"""Reports over the fact: volumes, revenue, tipping, percentiles and flows.

Every report aggregates the fact by its own keys first (map-side partial
aggregation), then joins the small dimensions to the aggregated rows.
Percentiles of trip minutes are exact from a per-minute histogram: minutes
are bounded by the cleaning rule, so a borough holding a third of all trips
still reduces to at most a few hundred counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import count_where, percent, round_half_away, sum_where
from fareline.operators import bounded_broadcast, enforce_references, enrich, enrich_roles, keep_first, share_within, suppress_small
from fareline.operators.medians import exact_medians
from fareline.plans.dimensions import SENTINEL_BOROUGHS, Dimensions
from fareline.plans.marts import _tip_sums, daily_metrics, tip_eligible
from fareline.plans.trips import DEFAULT_RULES, SURVIVOR_ORDER, CleaningRules, clean_trips, with_trip_key, zone_and_date_refs


def vendor_share_by_month(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per file month and vendor name: trips and percent of the month's joined trips (4 dp)."""
    per = fact.groupBy("source_month", "vendor_key").agg(F.count(F.lit(1)).alias("n"))
    named = enrich(per, dims.vendor, "vendor_key", "vendor_key", ["vendor_name"], rows=dims.vendor_rows)
    g = named.groupBy("source_month", "vendor_name").agg(F.sum("n").cast("bigint").alias("trips"))
    return share_within(g, "trips", ["source_month"], "share_pct", 4)


def _minutes_percentiles(hist: DataFrame, by: list[str], percents: dict[str, int]) -> DataFrame:
    """Nearest-rank percentiles from a histogram ``(by..., trip_minutes, n)``:
    the smallest value whose cumulative count reaches ``p`` percent of the group
    (compared in integers: ``100 * cum >= p * total``)."""
    w_cum = Window.partitionBy(*by).orderBy("trip_minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*by)
    h = hist.withColumn("cum", F.sum("n").over(w_cum)).withColumn("total", F.sum("n").over(w_all))
    aggs = [
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * F.lit(p), F.col("trip_minutes"))).cast("bigint").alias(name)
        for name, p in percents.items()
    ]
    return h.groupBy(*by).agg(F.max("total").cast("bigint").alias("trips"), *aggs)


def trip_minutes_percentiles(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Exact median, 90th and 99th percentile trip minutes per pickup borough."""
    hist = fact.groupBy("pickup_zone_key", "trip_minutes").agg(F.count(F.lit(1)).alias("n"))
    named = enrich(hist, dims.zone, "pickup_zone_key", "location_id", ["borough"], rows=dims.zone_rows)
    per_borough = named.groupBy("borough", "trip_minutes").agg(F.sum("n").alias("n"))
    out = _minutes_percentiles(per_borough, ["borough"], {"p50": 50, "p90": 90, "p99": 99})
    return out.select("borough", "trips", "p50", "p90", "p99")


def approx_trip_minutes_quantiles(fact: DataFrame, dims: Dimensions, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 trip minutes per pickup borough in one
    pass (rank error at most ``trips / accuracy``); the trip count is exact."""
    named = enrich(fact.select("pickup_zone_key", "trip_minutes"), dims.zone, "pickup_zone_key", "location_id", ["borough"], rows=dims.zone_rows)
    q = F.percentile_approx("trip_minutes", [0.5, 0.9, 0.99], accuracy)
    g = named.groupBy("borough").agg(F.count(F.lit(1)).cast("bigint").alias("trips"), q.alias("q"))
    return g.select("borough", "trips", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_fare_quantiles_by_hour(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare quartiles and 95th percentile per pickup hour."""
    q = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75, 0.95], accuracy)
    g = fact.groupBy("pickup_hour").agg(F.count(F.lit(1)).cast("bigint").alias("trips"), q.alias("q"))
    return g.select("pickup_hour", "trips", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def fare_per_mile_by_borough_month(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per file month and pickup borough: trips and sum(fare)/sum(distance) over
    trips with distance > 0 (2 dp)."""
    moving = F.col("trip_distance") > 0
    per = fact.groupBy("source_month", "pickup_zone_key").agg(
        F.count(F.lit(1)).alias("n"),
        sum_where("fare_amount", moving).alias("fare"),
        sum_where("trip_distance", moving).alias("dist"),
    )
    named = enrich(per, dims.zone, "pickup_zone_key", "location_id", ["borough"], rows=dims.zone_rows)
    g = named.groupBy("source_month", "borough").agg(
        F.sum("n").cast("bigint").alias("trips"), F.sum("fare").alias("fare"), F.sum("dist").alias("dist")
    )
    return g.select("source_month", "borough", "trips", round_half_away(F.try_divide("fare", "dist"), 2).alias("fare_per_mile"))


def weekday_hour_heatmap(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Trips and revenue by day of week (0 = Sunday) and pickup hour."""
    per = fact.groupBy("pickup_date_key", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")
    )
    named = enrich(per, dims.date, "pickup_date_key", "date_key", ["day_of_week", "day_name"], rows=dims.date_rows)
    g = named.groupBy("day_of_week", "pickup_hour", "day_name").agg(
        F.sum("n").cast("bigint").alias("trips"), F.sum("rev").alias("rev")
    )
    return g.select("day_of_week", "pickup_hour", "day_name", "trips", round_half_away("rev", 2).alias("revenue"))


def tip_rate_by_pickup_zone(fact: DataFrame, dims: Dimensions, min_trips: int = 100) -> DataFrame:
    """Card tip incidence (1 dp) and blended tip rate (2 dp) per pickup zone
    with at least ``min_trips`` eligible trips."""
    eligible = tip_eligible(_tip_sums(fact, ["pickup_zone_key", "payment_type_key"]), dims)
    g = eligible.groupBy("pickup_zone_key", "zone").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.sum("n_tipped").alias("n_tipped"),
        F.sum("tip_all").alias("tip_all"),
        F.sum("fare_all").alias("fare_all"),
    )
    return suppress_small(g, "trips", min_trips).select(
        "pickup_zone_key",
        "zone",
        "trips",
        round_half_away(F.lit(100.0) * F.col("n_tipped") / F.col("trips"), 1).alias("tip_incidence_pct"),
        round_half_away(F.try_divide(F.lit(100.0) * F.col("tip_all"), F.col("fare_all")), 2).alias("blended_tip_rate_pct"),
    )


def _borough_roles(per: DataFrame, dims: Dimensions) -> DataFrame:
    return enrich_roles(
        per,
        dims.zone,
        "location_id",
        {"pickup_zone_key": {"borough": "pickup_borough"}, "dropoff_zone_key": {"borough": "dropoff_borough"}},
        rows=dims.zone_rows,
    )


def sentinel_zone_usage(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per file month: trips, trips touching a sentinel zone, and their share (2 dp)."""
    per = fact.groupBy("source_month", "pickup_zone_key", "dropoff_zone_key").agg(F.count(F.lit(1)).alias("n"))
    named = _borough_roles(per, dims)
    sentinel = F.col("pickup_borough").isin(SENTINEL_BOROUGHS) | F.col("dropoff_borough").isin(SENTINEL_BOROUGHS)
    g = named.groupBy("source_month").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.coalesce(F.sum(F.when(sentinel, F.col("n"))), F.lit(0)).cast("bigint").alias("sentinel_trips"),
    )
    return g.withColumn("share_pct", percent(F.col("sentinel_trips"), F.col("trips"), 2))


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Per file month and zone-id pair: trips, revenue (2 dp) and mean distance."""
    g = fact.groupBy("source_month", "pickup_zone_key", "dropoff_zone_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum("total_amount").alias("rev"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    return g.select("source_month", "pickup_zone_key", "dropoff_zone_key", "trips", round_half_away("rev", 2).alias("revenue"), "avg_distance")


def od_borough_matrix(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per file month and pickup/dropoff borough pair: trips and revenue (2 dp)."""
    per = fact.groupBy("source_month", "pickup_zone_key", "dropoff_zone_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")
    )
    named = _borough_roles(per, dims)
    g = named.groupBy("source_month", "pickup_borough", "dropoff_borough").agg(
        F.sum("n").cast("bigint").alias("trips"), F.sum("rev").alias("rev")
    )
    return g.select("source_month", "pickup_borough", "dropoff_borough", "trips", round_half_away("rev", 2).alias("revenue"))


def hourly_zone_demand(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per pickup zone, day of week and hour: trips and mean total amount."""
    per = fact.groupBy("pickup_zone_key", "pickup_date_key", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("tot"), F.count("total_amount").alias("n_tot")
    )
    named = enrich(per, dims.date, "pickup_date_key", "date_key", ["day_of_week"], rows=dims.date_rows)
    g = named.groupBy("pickup_zone_key", "day_of_week", "pickup_hour").agg(
        F.sum("n").cast("bigint").alias("trips"), F.sum("tot").alias("tot"), F.sum("n_tot").alias("n_tot")
    )
    return g.select("pickup_zone_key", "day_of_week", "pickup_hour", "trips", F.try_divide("tot", F.col("n_tot").cast("double")).alias("avg_total"))


def busiest_hour_per_zone(fact: DataFrame) -> DataFrame:
    """Per pickup zone: the hour with most trips (smallest on ties), its trips,
    the zone's trips and the peak's share (2 dp)."""
    per = fact.groupBy("pickup_zone_key", "pickup_hour").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    g = per.groupBy("pickup_zone_key").agg(
        F.max(F.struct(F.col("n"), -F.col("pickup_hour"))).alias("peak"),
        F.sum("n").cast("bigint").alias("zone_trips"),
    )
    return g.select(
        "pickup_zone_key",
        (-F.col("peak.col2")).cast("bigint").alias("peak_hour"),
        F.col("peak.n").alias("peak_trips"),
        "zone_trips",
        percent(F.col("peak.n"), F.col("zone_trips"), 2).alias("share_pct"),
    )


def daily_metrics_rolling_7d(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Trailing seven calendar days of the daily mart: days present, trips and revenue.

    The daily mart holds one row per calendar day, bounded by the calendar, so
    the range window runs over at most a few hundred rows.
    """
    daily = daily_metrics(fact, dims).select("date_key", "trips", "revenue")
    day_no = F.datediff(F.col("date_key"), F.lit("1970-01-01"))
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "date_key",
        F.count(F.lit(1)).over(w).cast("bigint").alias("days_7d"),
        F.sum("trips").over(w).cast("bigint").alias("trips_7d"),
        round_half_away(F.sum("revenue").over(w), 2).alias("revenue_7d"),
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Per file month: trips, revenue (2 dp) and percent change in trips from
    the previous month present (2 dp)."""
    g = fact.groupBy("source_month").agg(F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("total_amount").alias("rev"))
    prev = F.lag("trips").over(Window.orderBy("source_month"))  # one row per month
    return g.select(
        "source_month",
        "trips",
        round_half_away("rev", 2).alias("revenue"),
        round_half_away(F.try_divide(F.lit(100.0) * (F.col("trips") - prev), prev.cast("double")), 2).alias("trips_change_pct"),
    )


def approx_top_od_pairs(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Heavy zone-id pairs per file month: every pair with at least ``min_share``
    of the month's trips, with its count.

    The pair domain is bounded by zones squared, so exact map-side counting is
    as cheap as a sketch and has no counting error at all.
    """
    per = fact.groupBy("source_month", "pickup_zone_key", "dropoff_zone_key").agg(F.count(F.lit(1)).cast("bigint").alias("est_trips"))
    month = F.sum("est_trips").over(Window.partitionBy("source_month"))
    out = per.withColumn("month_trips", month.cast("bigint"))
    return out.filter(F.col("est_trips") >= F.col("month_trips") * F.lit(min_share)).select(
        "source_month", "pickup_zone_key", "dropoff_zone_key", "month_trips", "est_trips"
    )


def approx_distinct_trips_by_month(cleaned_keyed_rows: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per file month: cleaned rows (exact) and an HyperLogLog estimate of
    distinct trip keys before dedup (relative standard error ``rsd``)."""
    return cleaned_keyed_rows.groupBy("source_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("trip_sk", rsd).cast("bigint").alias("approx_keys"),
    )


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def stratified_sample(
    fact: DataFrame,
    strata: list[str],
    fraction: float = 0.01,
    seed: int = 42,
    key: str = "trip_sk",
    band_sigmas: float = 6.0,
) -> DataFrame:
    """Exactly ``max(1, round(fraction * n))`` rows from each stratum of ``n``
    rows, uniformly without replacement, reproducible for a seed.

    Each row draws ``u`` uniform in [0, 1) from a hash of the seed and its key;
    the sample of a stratum is its ``k`` rows with the smallest ``u``.  Rather
    than ranking a whole stratum (a third of all rows may share one), a
    per-stratum band ``[lo, hi)`` is set a few standard deviations around
    ``k / n``: rows under ``lo`` are in, rows from ``hi`` on are out, and only
    the O(sqrt(k)) rows inside the band are ranked to fill the remaining
    places.  If a stratum's band misses (a many-sigma event), wider bands are
    tried, so the size is always exact.
    """
    u = (F.abs(F.xxhash64(F.lit(seed), F.col(key))) % F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))
    drawn = fact.withColumn("__u", u)
    sizes = fact.groupBy(*strata).agg(F.count(F.lit(1)).alias("__n"))
    k = F.greatest(F.lit(1), F.round(F.lit(fraction) * F.col("__n"), 0)).cast("bigint")
    spread = F.lit(band_sigmas) * F.sqrt(k.cast("double")) + F.lit(band_sigmas)
    sizes = sizes.select(
        *strata,
        k.alias("__k"),
        F.greatest(F.lit(0.0), (k - spread) / F.col("__n")).alias("__lo"),
        F.least(F.lit(1.0), (k + spread) / F.col("__n")).alias("__hi"),
    )
    sized = bounded_broadcast(sizes)  # one row per stratum
    joined = drawn.join(sized, _null_safe_on(drawn, sized, strata), "inner").select(
        drawn["*"], sized["__k"], sized["__lo"], sized["__hi"]
    )
    below = F.col("__u") < F.col("__lo")
    in_band = (F.col("__u") >= F.col("__lo")) & (F.col("__u") < F.col("__hi"))
    tallies = joined.groupBy(*strata).agg(
        F.max("__k").alias("__k"),
        F.count(F.when(below, 1)).alias("__below"),
        F.count(F.when(in_band, 1)).alias("__band"),
    )
    tallies = tallies.withColumn("__need", F.col("__k") - F.col("__below"))
    missed = tallies.filter((F.col("__need") < 0) | (F.col("__need") > F.col("__band"))).select(*strata)
    need = bounded_broadcast(tallies.select(*strata, "__need"))
    band = joined.filter(in_band)
    band = band.join(need, _null_safe_on(band, need, strata), "inner").select(band["*"], need["__need"])
    w = Window.partitionBy(*strata).orderBy("__u", key)
    picked = joined.filter(below).select(*fact.columns).unionByName(
        band.withColumn("__rk", F.row_number().over(w)).filter(F.col("__rk") <= F.col("__need")).select(*fact.columns)
    )
    if not missed.isEmpty():  # a many-sigma event: look in wider bands
        return stratified_sample(fact, strata, fraction, seed, key, 4 * band_sigmas)
    return picked


def service_zone_share(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per file month and pickup service zone (airport, yellow, boro, none):
    trips, revenue (2 dp) and percent of the month's trips (2 dp)."""
    per = fact.groupBy("source_month", "pickup_zone_key").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"))
    named = enrich(per, dims.zone, "pickup_zone_key", "location_id", ["service_zone"], rows=dims.zone_rows)
    g = named.groupBy("source_month", "service_zone").agg(F.sum("n").cast("bigint").alias("trips"), F.sum("rev").alias("rev"))
    g = g.select("source_month", "service_zone", "trips", round_half_away("rev", 2).alias("revenue"))
    return share_within(g, "trips", ["source_month"], "share_pct", 2)


def trip_speed_profile(fact: DataFrame) -> DataFrame:
    """Per pickup zone and hour: trips, trips with a speed, and their exact median speed in miles per hour.

    Trips that covered no distance or took no minute have no speed.
    """
    moving = (F.col("trip_distance") > 0) & (F.col("trip_minutes") > 0)
    speeds = fact.select("pickup_zone_key", "pickup_hour", F.when(moving, 60 * F.col("trip_distance") / F.col("trip_minutes")).alias("mph"))
    medians = exact_medians(speeds, ["pickup_zone_key", "pickup_hour"], "mph", "median_mph")
    return medians.withColumnsRenamed({"rows": "trips", "valued": "speed_trips"})


def zone_daily_series(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """One row per zone and calendar day, with or without trips: the calendar's columns, trips and revenue (2 dp).

    The days are written out per zone from the calendar's first and last, so
    the grid has as many rows as zones times days, whatever the trips.
    """
    first, last = dims.date.agg(F.min("date_key"), F.max("date_key")).first()
    days = dims.zone.select("location_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date_key"))
    grid = days.join(bounded_broadcast(dims.date, known_rows=dims.date_rows), "date_key")
    per_day = fact.groupBy(F.col("pickup_zone_key").alias("location_id"), F.col("pickup_date_key").alias("date_key")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    revenue = round_half_away(F.coalesce("revenue", F.lit(0.0)), 2).alias("revenue")
    return grid.join(per_day, ["location_id", "date_key"], "left").select(
        F.col("location_id").cast("int").alias("location_id"), *dims.date.columns, F.coalesce("trips", F.lit(0)).alias("trips"), revenue
    )


def peak_trips_underway(silver: DataFrame) -> DataFrame:
    """Per date, the most trips under way at one moment and the first moment with that many.

    A trip is under way from its pickup up to, but not including, its dropoff,
    on every date that it touches.  Starts and ends are added up per second
    first, so a date has at most some 86,400 rows to run through.
    """
    last_moment = F.col("dropoff_datetime") - F.expr("interval 1 microsecond")
    dates = F.sequence(F.to_date("pickup_datetime"), F.to_date(last_moment))
    daily = silver.select("pickup_datetime", "dropoff_datetime", F.explode(dates).alias("trip_date"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    ends = F.array(
        F.struct(F.greatest("pickup_datetime", midnight).alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("step")),
    )
    # What ends on a later date needs no end on this one.
    steps = daily.select("trip_date", F.inline(ends)).where(F.to_date("moment") == F.col("trip_date"))
    steps = steps.groupBy("trip_date", "moment").agg(F.sum("step").alias("step"))
    underway = steps.withColumn("trips", F.sum("step").over(Window.partitionBy("trip_date").orderBy("moment")))
    return underway.groupBy("trip_date").agg(
        F.max("trips").alias("peak_trips"), F.min_by("moment", F.struct(-F.col("trips"), "moment")).alias("peak_time")
    )


#: Money columns of the trip files that the raw table leaves out.
SURCHARGES = ["extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"]


def revenue_breakdown(raw: DataFrame, dims: Dimensions, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per file month and part of the price: its sum (2 dp) over silver trips, and the trips that paid it.

    ``raw`` also has the SURCHARGES.  'unexplained' is what the parts leave of
    ``total_amount``; trips without a total are left out, and a null part is 0.
    """
    keyed = with_trip_key(clean_trips(raw, rules)).withColumn("pickup_date", F.to_date("pickup_datetime"))
    trips = enforce_references(keep_first(keyed, ["trip_sk"], SURVIVOR_ORDER + SURCHARGES), zone_and_date_refs(dims))
    parts = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ["fare_amount", "tip_amount", *SURCHARGES]}
    parts["unexplained"] = F.col("total_amount") - sum(parts.values(), F.lit(0.0))
    sums = [
        F.struct(F.lit(name).alias("part"), round_half_away(F.sum(part), 2).alias("amount"), count_where(round_half_away(part, 2) != 0).alias("trips"))
        for name, part in parts.items()
    ]
    months = trips.where("total_amount is not null").groupBy("source_month").agg(F.array(*sums).alias("parts"))
    return months.select("source_month", F.inline("parts"))
