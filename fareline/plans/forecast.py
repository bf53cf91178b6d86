"""Next-week hourly pickup forecast per zone, for fleet planning.

Seasonal mean by hour of week: the forecast for a zone at a given weekday and
hour is the mean count of that weekday-hour over the last ``weeks`` full
weeks of history (hours without trips count as zero).  History counts come
from one aggregation of the fact; the forecast grid (zones x 168 hours) is
generated per zone with ``explode``, so no join enumerates pairs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_counts(fact: DataFrame) -> DataFrame:
    """``(zone_key, hour_start, trips, last_month)`` for hours with at least one pickup;
    ``last_month`` is the newest file month among them."""
    hour_start = F.to_timestamp_ntz(F.concat(F.col("pickup_date_key").cast("string"), F.lit(" "), F.lpad(F.col("pickup_hour").cast("string"), 2, "0"), F.lit(":00:00")))
    return fact.groupBy(F.col("pickup_zone_key").alias("zone_key"), hour_start.alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.max("source_month").alias("last_month")
    )


def seasonal_forecast(counts: DataFrame, history_end, weeks: int = 4) -> DataFrame:
    """Forecast the 168 hours after ``history_end`` (a date: the first forecast
    day) from the ``weeks`` weeks before it.

    Output ``(zone_key, forecast_hour, day_of_week, hour_of_day, forecast_trips,
    weeks_observed)``; ``day_of_week`` has 0 = Sunday.
    """
    start = history_end - timedelta(days=7 * weeks)
    hist = counts.filter((F.to_date("hour_start") >= F.lit(start)) & (F.to_date("hour_start") < F.lit(history_end)))
    how = (F.dayofweek("hour_start") - 1) * 24 + F.hour("hour_start")
    seasonal = hist.groupBy("zone_key", how.alias("how")).agg((F.sum("trips") / F.lit(float(weeks))).alias("forecast_trips"))
    zones = counts.select("zone_key").distinct()
    grid = zones.select("zone_key", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("offset"))
    first_hour = F.to_timestamp_ntz(F.lit(f"{history_end.isoformat()} 00:00:00"))
    grid = grid.withColumn("forecast_hour", first_hour + F.make_dt_interval(hours=F.col("offset")))
    grid = grid.withColumn("how", (F.dayofweek("forecast_hour") - 1) * 24 + F.hour("forecast_hour"))
    out = grid.join(seasonal, ["zone_key", "how"], "left")
    return out.select(
        "zone_key",
        "forecast_hour",
        (F.dayofweek("forecast_hour") - 1).cast("tinyint").alias("day_of_week"),
        F.hour("forecast_hour").cast("bigint").alias("hour_of_day"),
        F.coalesce("forecast_trips", F.lit(0.0)).alias("forecast_trips"),
        F.lit(weeks).cast("int").alias("weeks_observed"),
    )


def forecast_error(forecast: DataFrame, counts: DataFrame) -> DataFrame:
    """Mean absolute error of a forecast against actual hourly counts (zero-filled)."""
    actual = counts.select("zone_key", F.col("hour_start").alias("forecast_hour"), "trips")
    j = forecast.join(actual, ["zone_key", "forecast_hour"], "left")
    return j.agg(F.avg(F.abs(F.col("forecast_trips") - F.coalesce("trips", F.lit(0)))).alias("mae"))
