"""Access to the landed tables of a run and the lazily built trip layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from datetime import timedelta

from fareline.plans.dimensions import CALENDAR_END, Dimensions, build_dimensions
from fareline.plans.trips import fact_trip, quarantine_trips, silver_trips
from fareline.sources.landing import land_raw


CALENDAR_END_PLUS_ONE = CALENDAR_END + timedelta(days=1)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the monthly trip files; ``source_file`` names each row's file."""
    return table(spark, tables_dir, "trip_records")


def trip_reissue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the re-issued file of one month."""
    return table(spark, tables_dir, "trip_reissue")


def zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "zone_lookup")


def zone_lookup_revised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "zone_lookup_revised")


def zone_lookup_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "zone_lookup_corrected")


@dataclass
class Layers:
    """Lazy plans of every trip layer over one set of landed tables."""

    raw: DataFrame
    dims: Dimensions
    silver: DataFrame
    quarantine: DataFrame
    fact: DataFrame


def dimensions(spark: SparkSession, tables_dir: str) -> Dimensions:
    dims = build_dimensions(spark, zone_lookup(spark, tables_dir))
    dims.zone_rows = dims.zone.count()
    return dims


def layers(spark: SparkSession, tables_dir: str, trips: DataFrame | None = None) -> Layers:
    """Raw -> silver -> fact and quarantine as lazy plans (nothing is written)."""
    raw = land_raw(trips if trips is not None else trip_records(spark, tables_dir), refuse_blank=True)
    dims = dimensions(spark, tables_dir)
    silver = silver_trips(raw, dims)
    return Layers(raw, dims, silver, quarantine_trips(raw, dims), fact_trip(silver))
