import pytest
from pyspark.sql import functions as F

from fareline.operators import count_duplicate_keys
from fareline.plans.dimensions import dim_payment_type, dim_vendor
from fareline.plans.quality import FACT_GATES, GateFailure, enforce, fact_gate_report, source_month_report
from fareline.plans.trips import fact_trip, silver_trips
from fareline.schemas import FACT_SCHEMA
from fareline.sources.landing import land_raw
from tests.conftest import dims_for, raw_rows, zone_lookup


def _fact(spark, *changes):
    return fact_trip(silver_trips(raw_rows(spark, *changes), dims_for(spark)))


def _report(fact, dims):
    return {r.gate: (r.violations, r.passed) for r in fact_gate_report(fact, dims).collect()}


def test_clean_fact_passes_all_gates_in_order(spark):
    dims = dims_for(spark)
    rows = fact_gate_report(_fact(spark, {}, {"pickup_location_id": 3}), dims).collect()
    assert [r.gate for r in rows] == FACT_GATES
    assert all(r.passed for r in rows)
    assert enforce(fact_gate_report(_fact(spark, {}), dims))


def test_empty_fact_passes(spark):
    dims = dims_for(spark)
    empty = spark.createDataFrame([], FACT_SCHEMA)
    assert all(p for _, p in _report(empty, dims).values())


def _with(spark, **overrides):
    fact = _fact(spark, {})
    for c, v in overrides.items():
        fact = fact.withColumn(c, F.lit(v).cast(dict((f.name, f.dataType) for f in FACT_SCHEMA.fields)[c]))
    return fact


@pytest.mark.parametrize(
    "overrides,failing",
    [
        ({"dropoff_zone_key": None}, {"assert_not_null_keys"}),
        ({"payment_type_key": 9}, {"assert_payment_type", "assert_payment_type_fk"}),
        ({"payment_type_key": None}, {"assert_payment_type_fk"}),
        ({"trip_minutes": 301, "trip_distance": 101.0}, {"assert_ranges"}),
        ({"vendor_key": 3}, {"assert_vendor_fk"}),
        ({"vendor_key": None}, {"assert_vendor_fk"}),
        ({"pickup_zone_key": 77}, {"assert_zone_fk"}),
        ({"pickup_date_key": "2030-01-01"}, {"assert_date_fk"}),
    ],
)
def test_each_gate_fails_on_its_defect(spark, overrides, failing):
    rep = _report(_with(spark, **overrides), dims_for(spark))
    assert {g for g, (_, p) in rep.items() if not p} == failing
    assert all(rep[g][0] == 1 for g in failing)


def test_unique_gate_counts_keys_not_rows(spark):
    one = _fact(spark, {})
    rep = _report(one.unionByName(one).unionByName(one), dims_for(spark))
    assert rep["assert_trip_sk_unique"] == (1, False)


def test_seed_gates_report_counts_found(spark):
    dims = dims_for(spark)
    dims.payment_type = dim_payment_type(spark).filter("payment_type_key <> 3")
    dims.vendor = dim_vendor(spark).filter("vendor_key <> 7")
    rep = _report(_fact(spark, {}), dims)
    assert rep["assert_dim_payment_type_seeded"] == (6, False)
    assert rep["assert_dim_vendor_seeded"] == (3, False)


def test_enforce_stops_at_first_failure(spark):
    dims = dims_for(spark)
    with pytest.raises(GateFailure) as err:
        enforce(fact_gate_report(_with(spark, payment_type_key=9, vendor_key=3), dims))
    assert err.value.gate == "assert_payment_type" and err.value.violations == 1


def test_source_month_gate(spark):
    rows = spark.createDataFrame(
        [("yellow_tripdata_latest.parquet", 1), ("yellow_tripdata_2024-01.parquet", 2)], "source_file string, VendorID int"
    )
    rep = source_month_report(land_raw(rows)).first()
    assert (rep.gate, rep.violations, rep.passed) == ("check_source_month_populated", 1, False)
    with pytest.raises(Exception, match="check_source_month_populated"):
        land_raw(rows, refuse_blank=True).collect()


def test_zone_constraint_report(spark):
    from fareline.plans.lookups import validate_zone_lookup

    bad = zone_lookup(spark, extra=[(1, "Alpha", "dup", "x"), (None, "Beta", "no id", "x"), (7, None, "no borough", "x")])
    rep = {r.check_name: (r.violations, r.passed) for r in validate_zone_lookup(bad).collect()}
    assert rep == {"duplicate_location_id": (1, False), "null_location_id": (1, False), "null_borough": (1, False)}
    good = zone_lookup(spark, extra=[(8, " alpha ", "x", "x"), (9, "Unknown", "y", "N/A")])
    assert all(p for _, p in {r.check_name: (r.violations, r.passed) for r in validate_zone_lookup(good).collect()}.values())


def test_generic_checks_on_any_table(spark):
    from fareline.plans.quality import (
        check_accepted,
        check_fk,
        check_not_null,
        check_ranges,
        check_row_count,
        check_unique,
    )

    df = spark.createDataFrame([(1, "a", 5), (1, None, 50), (3, "c", None)], "k int, v string, n int")
    dim = spark.createDataFrame([(1,), (2,)], "id int")

    def one(r):
        row = r.first()
        return row.violations, row.passed

    assert one(check_not_null(df, ["k", "v"])) == (1, False)
    assert one(check_unique(df, ["k"])) == (1, False)
    assert one(check_accepted(df, "v", ["a", "c"])) == (0, True)
    assert one(check_ranges(df, {"n": (0, 10)})) == (1, False)
    assert one(check_fk(df, "k", dim, "id")) == (1, False)
    assert one(check_row_count(dim, 2)) == (2, True)
    assert one(check_row_count(dim, 3)) == (2, False)


def test_duplicate_key_count_is_exact(spark):
    from fareline.operators import count_duplicate_keys

    rows = [(f"k{i % 50}",) for i in range(120)] + [(None,), (None,), ("solo",)]
    df = spark.createDataFrame(rows, "k string")
    brute = sum(1 for k in {r[0] for r in rows} if sum(1 for r in rows if r[0] == k) > 1)
    assert count_duplicate_keys(df, ["k"]).first().violations == brute
    assert count_duplicate_keys(df.filter("k = 'solo'"), ["k"]).first().violations == 0


def test_repeated_keys_are_counted_without_a_join(spark):
    keys = [("a", 1), ("a", 1), ("a", None), ("a", None), (None, 1), ("b", 1), (None, None), (None, None), (None, None)]
    counted = count_duplicate_keys(spark.createDataFrame(keys, "k string, n long"), ["k", "n"])
    assert counted.first().violations == 3
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
