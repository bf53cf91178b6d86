"""The five marts computed over the landed tables (lazy; nothing is written)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.jobs.inputs import layers
from fareline.plans import marts


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and fare per mile for each pickup day that has trips."""
    ly = layers(spark, tables_dir)
    return marts.daily_metrics(ly.fact, ly.dims)


def top_od_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup-to-dropoff zone-name pairs of each file month."""
    ly = layers(spark, tables_dir)
    return marts.top_od_pairs(ly.fact, ly.dims)


def tip_rate_by_borough_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card tipping by pickup borough and hour, for groups of at least 100 trips."""
    ly = layers(spark, tables_dir)
    return marts.tip_rate_by_borough_hour(ly.fact, ly.dims)


def payment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment mix per file month as trips and percent of the month."""
    ly = layers(spark, tables_dir)
    return marts.payment_share(ly.fact, ly.dims)


def vendor_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip volume and percent share by vendor over all months."""
    ly = layers(spark, tables_dir)
    return marts.vendor_share(ly.fact, ly.dims)
