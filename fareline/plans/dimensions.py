"""Conformed dimensions: zones, calendar, payment types and vendors."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.schemas import DIM_PAYMENT_TYPE_SCHEMA, DIM_VENDOR_SCHEMA
from fareline.sources.literal import literal_frame

CALENDAR_START = date(2023, 12, 1)
CALENDAR_END = date(2024, 12, 31)

# Payment codes of the trip feed: (code, name, is_metered, records_tip).
# Only flex fare (0) is unmetered; only card payments (1) record tips.
PAYMENT_TYPES = [
    (0, "Flex Fare", False, False),
    (1, "Credit card", True, True),
    (2, "Cash", True, False),
    (3, "No charge", True, False),
    (4, "Dispute", True, False),
    (5, "Unknown", True, False),
    (6, "Voided trip", True, False),
]

# Meter vendor codes and names, including codes not yet seen in the data.
VENDORS = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "Curb Mobility, LLC"),
    (6, "Myle Technologies Inc"),
    (7, "Helix"),
]

# Boroughs of the zone lookup that are not places.
SENTINEL_BOROUGHS = ["Unknown", "N/A"]


def dim_zone(lookup: DataFrame) -> DataFrame:
    """Type the zone lookup; values are kept as published (no trimming).

    The sentinel boroughs 'Unknown' and 'N/A' are ordinary values: their zones
    are valid references.
    """
    by_lower = {c.lower(): c for c in lookup.columns}

    def src(name):
        return F.col(f"`{by_lower[name.lower()]}`")

    return lookup.select(
        src("LocationID").cast("int").alias("location_id"),
        src("Borough").cast("string").alias("borough"),
        src("Zone").cast("string").alias("zone"),
        src("service_zone").cast("string").alias("service_zone"),
    )


def calendar_days(start: date = CALENDAR_START, end: date = CALENDAR_END) -> int:
    return (end - start).days + 1


def date_spine(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, as ``date_key``."""
    n = calendar_days(start, end)
    return spark.range(0, n, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key")
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each day: ISO week, weekday with 0 = Sunday."""
    d = F.col("date_key")
    dow = (F.dayofweek(d) - 1).cast("tinyint")
    return spine.select(
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.month(d).cast("tinyint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("tinyint").alias("day_of_month"),
        F.weekofyear(d).cast("tinyint").alias("iso_week"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def dim_payment_type(spark: SparkSession) -> DataFrame:
    return literal_frame(spark, PAYMENT_TYPES, DIM_PAYMENT_TYPE_SCHEMA)


def dim_vendor(spark: SparkSession) -> DataFrame:
    return literal_frame(spark, VENDORS, DIM_VENDOR_SCHEMA)


@dataclass
class Dimensions:
    """The four dimensions with their row counts (used as broadcast bounds)."""

    zone: DataFrame
    date: DataFrame
    payment_type: DataFrame
    vendor: DataFrame
    zone_rows: int | None = None
    date_rows: int | None = None
    zone_unique: bool = False  # the zone key was checked unique (published dimensions)

    @property
    def payment_type_rows(self) -> int:
        return len(PAYMENT_TYPES)

    @property
    def vendor_rows(self) -> int:
        return len(VENDORS)


def build_dimensions(spark: SparkSession, lookup: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END) -> Dimensions:
    """All four dimensions from a zone lookup and calendar bounds (lazy)."""
    return Dimensions(
        zone=dim_zone(lookup),
        date=dim_date(date_spine(spark, start, end)),
        payment_type=dim_payment_type(spark),
        vendor=dim_vendor(spark),
        zone_rows=None,
        date_rows=calendar_days(start, end),
    )
