"""Column layouts of the tables the build reads and writes.

Raw, silver, quarantine and fact are month-partitioned on ``source_month``;
the dimensions are small and unpartitioned.  Timestamps are wall-clock values
without a zone (``timestamp_ntz``) so that no result depends on the session
time zone.
"""

from pyspark.sql import types as T

RAW_COLUMNS = [
    ("source_month", T.StringType()),
    ("vendor_id", T.LongType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_location_id", T.LongType()),
    ("dropoff_location_id", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

# Landed column <- source column of the monthly trip files (matched ignoring case).
RAW_SOURCE_NAMES = {
    "vendor_id": "VendorID",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "pickup_location_id": "PULocationID",
    "dropoff_location_id": "DOLocationID",
    "payment_type": "payment_type",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
    "total_amount": "total_amount",
}

TRIP_TIME_COLUMNS = [
    ("trip_minutes", T.LongType()),
    ("pickup_date", T.DateType()),
    ("pickup_hour", T.LongType()),
]

SILVER_COLUMNS = RAW_COLUMNS + TRIP_TIME_COLUMNS + [("trip_sk", T.StringType())]

QUARANTINE_COLUMNS = RAW_COLUMNS + [
    ("pickup_issue", T.StringType()),
    ("dropoff_issue", T.StringType()),
    ("date_issue", T.StringType()),
]

REMOVED_COLUMNS = RAW_COLUMNS + [("removed_by", T.StringType())]

FACT_COLUMNS = [
    ("trip_sk", T.StringType()),
    ("source_month", T.StringType()),
    ("pickup_date_key", T.DateType()),
    ("pickup_zone_key", T.LongType()),
    ("dropoff_zone_key", T.LongType()),
    ("payment_type_key", T.LongType()),
    ("vendor_key", T.LongType()),
    ("pickup_hour", T.LongType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("trip_minutes", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

DIM_ZONE_COLUMNS = [
    ("location_id", T.IntegerType()),
    ("borough", T.StringType()),
    ("zone", T.StringType()),
    ("service_zone", T.StringType()),
]

DIM_DATE_COLUMNS = [
    ("date_key", T.DateType()),
    ("year", T.ShortType()),
    ("quarter", T.ByteType()),
    ("month", T.ByteType()),
    ("month_name", T.StringType()),
    ("day_of_month", T.ByteType()),
    ("iso_week", T.ByteType()),
    ("day_of_week", T.ByteType()),
    ("day_name", T.StringType()),
    ("is_weekend", T.BooleanType()),
]

DIM_PAYMENT_TYPE_COLUMNS = [
    ("payment_type_key", T.IntegerType()),
    ("payment_type_name", T.StringType()),
    ("is_metered", T.BooleanType()),
    ("records_tip", T.BooleanType()),
]

DIM_VENDOR_COLUMNS = [
    ("vendor_key", T.IntegerType()),
    ("vendor_name", T.StringType()),
]

CONSTRAINT_REPORT_COLUMNS = [
    ("table_name", T.StringType()),
    ("column_name", T.StringType()),
    ("rule", T.StringType()),
    ("rows", T.LongType()),
    ("violations", T.LongType()),
]


def struct(columns, nullable=True) -> T.StructType:
    """A ``StructType`` from ``(name, type)`` pairs."""
    return T.StructType([T.StructField(n, t, nullable) for n, t in columns])


def names(columns) -> list[str]:
    return [n for n, _ in columns]


RAW_SCHEMA = struct(RAW_COLUMNS)
SILVER_SCHEMA = struct(SILVER_COLUMNS)
QUARANTINE_SCHEMA = struct(QUARANTINE_COLUMNS)
REMOVED_SCHEMA = struct(REMOVED_COLUMNS)
FACT_SCHEMA = struct(FACT_COLUMNS)
DIM_ZONE_SCHEMA = struct(DIM_ZONE_COLUMNS)
DIM_DATE_SCHEMA = struct(DIM_DATE_COLUMNS)
DIM_PAYMENT_TYPE_SCHEMA = struct(DIM_PAYMENT_TYPE_COLUMNS)
DIM_VENDOR_SCHEMA = struct(DIM_VENDOR_COLUMNS)
CONSTRAINT_REPORT_SCHEMA = struct(CONSTRAINT_REPORT_COLUMNS)
