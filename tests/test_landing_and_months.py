"""Landing files that drift, month-by-month loading, work folders and stream sources."""

import pytest
from pyspark.sql import functions as F

from fareline.jobs import streams
from fareline.plans import warehouse as wh
from fareline.sources import TableStore, checkpoint_dir, scan_files, work_dir


def test_files_with_other_types_order_and_columns_land_together(spark, tmp_path):
    old = spark.createDataFrame([(1, 2.5)], "VendorID int, fare double")
    new = spark.createDataFrame([(3.0, 4, "x")], "Fare float, vendorid bigint, note string")
    old.coalesce(1).write.parquet(str(tmp_path / "2024-01.parquet"))
    new.coalesce(1).write.parquet(str(tmp_path / "2024-02.parquet"))
    got = scan_files(spark, f"{tmp_path}/*.parquet")
    assert dict(got.dtypes)["vendorid"] == "bigint" and dict(got.dtypes)["fare"] == "double"
    rows = {(r.vendorid, r.fare, r.note) for r in got.collect()}
    assert rows == {(1, 2.5, None), (4, 3.0, "x")}


def test_work_folder_lies_in_the_session_folder(spark):
    before = spark.sparkContext.getCheckpointDir()
    assert work_dir(spark, "x").startswith(before)
    assert checkpoint_dir(spark) == before == spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("month", ["2024-04\n", "2024-13", "24-04", "٢٠٢٤-04", None])
def test_bad_months_are_refused(month):
    with pytest.raises(ValueError):
        wh.validate_month(month)


def test_failed_month_leaves_earlier_months_published(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    trips = spark.read.parquet(f"{tables}/trip_records.parquet")
    trips = trips.where("source_file rlike '2024-0[123]'")
    # Made up for the test: every March trip gets a payment code that no seed knows.
    code = F.when(F.col("source_file").contains("2024-03"), F.lit(77)).otherwise(F.col("payment_type"))
    store = TableStore(spark, str(tmp_path / "store"))
    wh.build_dimensions_only(spark, store, spark.read.parquet(f"{tables}/zone_lookup.parquet"))
    with pytest.raises(wh.GateFailure):
        wh.backfill_months(spark, store, trips.withColumn("payment_type", code.cast("bigint")))
    assert store.months("fact_trip") == ["2024-01", "2024-02"]
    assert wh.backfill_months(spark, store, trips) == ["2024-03"]
    assert len(wh.register_published_marts(spark, store)) == 5


def test_stream_reads_a_table_of_many_files(spark, data_dir, tmp_path):
    trips = spark.read.parquet(f"{data_dir}/sf0.001/trip_records.parquet")
    trips.repartition(3).write.parquet(str(tmp_path / "trip_records.parquet"))
    assert streams.stream_land_raw(spark, str(tmp_path)).count() == trips.count()
    assert streams.stream_land_raw(spark, f"{data_dir}/sf0.001").count() == trips.count()
