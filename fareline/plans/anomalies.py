"""Robust anomaly scores for fact trips: unusual fare, distance and duration
combinations that pass the fixed cleaning rules.

Three rates describe a trip: fare per mile, miles per hour and fare per
minute.  Rates depend on trip length (base fares weigh more on short trips)
and on the time of day, so each rate's median and median absolute deviation
(MAD) are estimated per distance band and pickup hour, per distance band,
and overall, in one ``rollup`` pass each (``percentile_approx``; at most
8 x 25 + 8 + 1 groups, joined back as a small table).  A trip is compared with
the finest of those groups holding at least ``min_group`` trips; its score is
the largest robust z-score of its log rates.  Trips with a zero distance or
duration skip the rates they cannot form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATES = ["fare_per_mile", "miles_per_hour", "fare_per_minute"]

# Scale making the MAD a standard-deviation estimate for normal data; a
# robust z-score above 3.5 is the usual outlier cut.
MAD_SCALE = 1.4826
ANOMALY_CUT = 3.5


def _rate_parts(name: str):
    """Numerator and denominator of one rate."""
    return {
        "fare_per_mile": (F.col("fare_amount"), F.col("trip_distance")),
        "miles_per_hour": (F.col("trip_distance"), F.col("trip_minutes") / F.lit(60.0)),
        "fare_per_minute": (F.col("fare_amount"), F.col("trip_minutes").cast("double")),
    }[name]


def distance_band() -> Column:
    """0 for under a mile, then one band per doubling of distance, capped at 7."""
    d = F.coalesce(F.col("trip_distance"), F.lit(0.0))
    return F.least(F.floor(F.log2(F.lit(1.0) + F.greatest(d, F.lit(0.0)))), F.lit(7)).cast("int")


def with_rates(fact: DataFrame) -> DataFrame:
    cols = {"__band": distance_band()}
    for name in RATES:
        num, den = _rate_parts(name)
        ok = (num > 0) & (den > 0)
        cols[name] = F.when(ok, num / den)
        cols[f"__log_{name}"] = F.when(ok, F.log(num / den))
    return fact.withColumns(cols)


def _typical(df: DataFrame, values: dict[str, Column], accuracy: int, min_group: int) -> DataFrame:
    """Median of each value for every (band, hour) of ``df``, taken from that group,
    else from the band, else from all trips: the first with ``min_group`` values."""
    medians = [F.when(F.count(v) >= min_group, F.percentile_approx(v, 0.5, accuracy)).alias(n) for n, v in values.items()]
    level = F.grouping_id().alias("level")  # 0: band and hour, 1: band, 3: all
    groups = df.rollup("__band", "pickup_hour").agg(level, *medians).collect()  # at most 8 x 25 + 8 + 1 rows
    coarser = {(r["level"], r["__band"]): r for r in groups if r["level"]}

    def finest(group, name: str) -> float | None:
        levels = (group, coarser[1, group["__band"]], coarser[3, None])
        return next((r[name] for r in levels if r[name] is not None), None)

    rows = [(r["__band"], r["pickup_hour"], *[finest(r, n) for n in values]) for r in groups if r["level"] == 0]
    columns = ["band int", "hour int", *[f"{n} double" for n in values]]
    return df.sparkSession.createDataFrame(rows, ", ".join(columns))


def _with_typical(df: DataFrame, typical: DataFrame) -> DataFrame:
    same = F.col("__band").eqNullSafe(F.col("band")) & F.col("pickup_hour").eqNullSafe(F.col("hour"))
    return df.join(F.broadcast(typical), same).drop("band", "hour")


def anomaly_scores(fact: DataFrame, cut: float = ANOMALY_CUT, accuracy: int = 1000, min_group: int = 100) -> DataFrame:
    """``(trip_sk, source_month, <rates>, score, is_anomaly, reasons)`` for every fact trip.

    ``fact`` is read three times: pass a stored table."""
    rated = with_rates(fact)
    centered = _with_typical(rated, _typical(rated, {f"__med_{n}": F.col(f"__log_{n}") for n in RATES}, accuracy, min_group))
    devs = {n: F.abs(F.col(f"__log_{n}") - F.col(f"__med_{n}")) for n in RATES}
    scaled = _with_typical(centered, _typical(centered, {f"__mad_{n}": devs[n] for n in RATES}, accuracy, min_group))
    scored = scaled.withColumns(
        {f"z_{n}": devs[n] / F.greatest(F.lit(MAD_SCALE) * F.col(f"__mad_{n}"), F.lit(1e-9)) for n in RATES}
    )
    score = F.greatest(*[F.coalesce(F.col(f"z_{n}"), F.lit(0.0)) for n in RATES])
    reasons = F.concat_ws(",", *[F.when(F.col(f"z_{n}") > F.lit(cut), F.lit(n)) for n in RATES])
    return scored.select(
        "trip_sk",
        "source_month",
        *RATES,
        score.alias("score"),
        (score > F.lit(cut)).alias("is_anomaly"),
        F.when(reasons != "", reasons).alias("reasons"),
    )
