import os
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from fareline.schemas import RAW_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("fareline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


BASE = dict(
    source_month="2024-01",
    vendor_id=1,
    pickup_datetime=datetime(2024, 1, 10, 10, 0, 0),
    dropoff_datetime=datetime(2024, 1, 10, 10, 10, 0),
    passenger_count=1.0,
    trip_distance=2.0,
    pickup_location_id=1,
    dropoff_location_id=2,
    payment_type=1,
    fare_amount=10.0,
    tip_amount=2.0,
    total_amount=13.5,
)


def raw_rows(spark, *changes):
    """Raw trip rows: the base trip with each dict of changes applied."""
    rows = []
    for ch in changes:
        r = dict(BASE)
        r.update(ch)
        rows.append(tuple(r[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def zone_lookup(spark, ids=range(1, 6), sentinels=True, extra=()):
    """A small zone lookup: ids 1-5 in borough 'Alpha', plus the sentinels."""
    rows = [(i, "Alpha", f"Zone {i}", "Yellow Zone") for i in ids]
    if sentinels:
        rows += [(264, "Unknown", "NV", "N/A"), (265, "N/A", None, None)]
    rows += list(extra)
    return spark.createDataFrame(rows, "LocationID bigint, Borough string, Zone string, service_zone string")


def dims_for(spark, lookup=None):
    from fareline.plans.dimensions import build_dimensions

    d = build_dimensions(spark, lookup if lookup is not None else zone_lookup(spark))
    d.zone_rows = d.zone.count()
    return d
