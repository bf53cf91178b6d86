"""Fail-fast data-quality gates.

Each gate yields a row ``(gate, violations, passed)``; :func:`enforce` stops
at the first failing gate with its name and count.  The fact is scanned once
for every row-level gate (NULL keys, code domain, ranges and the four
foreign keys, the latter as broadcast left-join flags); uniqueness needs its
own shuffle by key, with map-side partial counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators import count_duplicate_keys, count_violations, duplicate_keys
from fareline.operators.joins import Reference, reference_flags
from fareline.plans.dimensions import Dimensions
from fareline.plans.trips import DEFAULT_RULES, CleaningRules
from fareline.sources.landing import blank_lineage

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("gate", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)

FACT_GATES = [
    "assert_not_null_keys",
    "assert_trip_sk_unique",
    "assert_payment_type",
    "assert_ranges",
    "assert_zone_fk",
    "assert_date_fk",
    "assert_payment_type_fk",
    "assert_vendor_fk",
    "assert_dim_payment_type_seeded",
    "assert_dim_vendor_seeded",
]

SEEDED_PAYMENT_TYPES = 7
SEEDED_VENDORS = 4
ACCEPTED_PAYMENT_CODES = list(range(0, 7))


class GateFailure(RuntimeError):
    """A data-quality gate failed; the build stops and publishes nothing."""

    def __init__(self, gate: str, violations: int, message: str | None = None):
        self.gate = gate
        self.violations = violations
        super().__init__(message or f"{gate} FAILED: {violations} violation(s)")


def _rows(df: DataFrame, triples: list[tuple[int, str, str]]) -> DataFrame:
    """Unpivot one aggregated row into ``(gate_order, gate, violations)`` rows."""
    stack = ", ".join(f"{o}, '{g}', `{c}`" for o, g, c in triples)
    return df.selectExpr(f"stack({len(triples)}, {stack}) as (gate_order, gate, violations)")


def fact_gate_report(fact: DataFrame, dims: Dimensions, rules: CleaningRules = DEFAULT_RULES, unique_within: list[str] | None = None) -> DataFrame:
    """The ten gates over ``fact`` and the dimensions, in gate order (lazy).

    ``unique_within`` scopes the key-uniqueness gate (e.g. per ``source_month``
    for month-by-month loads, where a trip may legitimately recur in two files).
    """
    refs = [
        Reference("pickup_zone_key", dims.zone, "location_id", "x", dims.zone_rows, dims.zone_unique),
        Reference("pickup_date_key", dims.date, "date_key", "x", dims.date_rows),
        Reference("payment_type_key", dims.payment_type, "payment_type_key", "x", dims.payment_type_rows),
        Reference("vendor_key", dims.vendor, "vendor_key", "x", dims.vendor_rows),
    ]
    flagged = reference_flags(
        fact.select("trip_sk", "pickup_date_key", "pickup_zone_key", "dropoff_zone_key", "payment_type_key", "vendor_key", "trip_minutes", "trip_distance"),
        refs,
        ["__zone_miss", "__date_miss", "__pay_miss", "__vendor_miss"],
    )
    c = F.col
    one_pass = flagged.agg(
        F.count(F.when(c("trip_sk").isNull() | c("pickup_date_key").isNull() | c("pickup_zone_key").isNull() | c("dropoff_zone_key").isNull(), 1)).cast("bigint").alias("not_null"),
        F.count(F.when(~c("payment_type_key").isin(ACCEPTED_PAYMENT_CODES), 1)).cast("bigint").alias("payment"),
        F.count(
            F.when(
                ~c("trip_minutes").between(rules.min_minutes, rules.max_minutes)
                | ~c("trip_distance").between(rules.min_distance, rules.max_distance),
                1,
            )
        ).cast("bigint").alias("ranges"),
        F.count(c("__zone_miss")).cast("bigint").alias("zone_fk"),
        F.count(c("__date_miss")).cast("bigint").alias("date_fk"),
        F.count(c("__pay_miss")).cast("bigint").alias("pay_fk"),
        F.count(c("__vendor_miss")).cast("bigint").alias("vendor_fk"),
    )
    row_gates = _rows(
        one_pass,
        [
            (0, "assert_not_null_keys", "not_null"),
            (2, "assert_payment_type", "payment"),
            (3, "assert_ranges", "ranges"),
            (4, "assert_zone_fk", "zone_fk"),
            (5, "assert_date_fk", "date_fk"),
            (6, "assert_payment_type_fk", "pay_fk"),
            (7, "assert_vendor_fk", "vendor_fk"),
        ],
    )
    scope = list(unique_within or []) + ["trip_sk"]
    unique = count_duplicate_keys(fact.select(*scope), scope)
    unique = unique.select(F.lit(1).alias("gate_order"), F.lit("assert_trip_sk_unique").alias("gate"), "violations")
    seeds = (
        dims.payment_type.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        .select(F.lit(8).alias("gate_order"), F.lit("assert_dim_payment_type_seeded").alias("gate"), "violations", (F.col("violations") == SEEDED_PAYMENT_TYPES).alias("passed"))
        .unionByName(
            dims.vendor.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit(9).alias("gate_order"), F.lit("assert_dim_vendor_seeded").alias("gate"), "violations", (F.col("violations") == SEEDED_VENDORS).alias("passed")
            )
        )
    )
    counted = row_gates.unionByName(unique).withColumn("passed", F.col("violations") == 0)
    return counted.unionByName(seeds).repartition(1).sortWithinPartitions("gate_order").select(
        "gate", F.col("violations").cast("bigint").alias("violations"), "passed"
    )


def source_month_report(raw: DataFrame) -> DataFrame:
    """``check_source_month_populated``: rows with NULL or empty lineage."""
    v = count_violations(raw, blank_lineage("source_month"))
    return v.select(F.lit("check_source_month_populated").alias("gate"), "violations", (F.col("violations") == 0).alias("passed"))


def key_constraint_report(df: DataFrame, key: str, not_null: list[str], names: dict[str, str] | None = None) -> DataFrame:
    """Primary-key and NOT NULL checks of a dimension, one row per check.

    ``duplicate_<key>`` counts distinct key values on more than one row,
    ``null_<key>`` rows with a NULL key, ``null_<col>`` rows with a NULL in
    each NOT NULL column.
    """
    names = names or {}
    nulls = df.agg(
        F.count(F.when(F.col(key).isNull(), 1)).cast("bigint").alias(f"null_{key}"),
        *[F.count(F.when(F.col(c).isNull(), 1)).cast("bigint").alias(f"null_{c}") for c in not_null],
    )
    dup = duplicate_keys(df.filter(F.col(key).isNotNull()).select(key), [key]).agg(F.count(F.lit(1)).cast("bigint").alias("v"))
    checks = [(names.get(f"duplicate_{key}", f"duplicate_{key}"), 0)]
    dup_row = dup.select(F.lit(0).alias("o"), F.lit(checks[0][0]).alias("check_name"), F.col("v").alias("violations"))
    pairs = [(names.get(f"null_{key}", f"null_{key}"), f"null_{key}")] + [(names.get(f"null_{c}", f"null_{c}"), f"null_{c}") for c in not_null]
    stack = ", ".join(f"{i + 1}, '{g}', `{c}`" for i, (g, c) in enumerate(pairs))
    null_rows = nulls.selectExpr(f"stack({len(pairs)}, {stack}) as (o, check_name, violations)")
    return (
        dup_row.unionByName(null_rows)
        .repartition(1)
        .sortWithinPartitions("o")
        .select("check_name", F.col("violations").cast("bigint").alias("violations"), (F.col("violations") == 0).alias("passed"))
    )


def constraint_report(tables: dict[str, DataFrame], constraints: dict[str, tuple[str, list[str]]]) -> DataFrame:
    """``(table_name, column_name, rule, rows, violations)`` of all declared constraints.

    ``constraints`` gives each table's key and its further columns that may not
    be null.  ``unique`` counts distinct key values on more than one row,
    ``not_null`` rows with a NULL.  Each table is read once, grouped by its key.
    """
    reports = []
    for table, (key, not_null) in constraints.items():
        nulls = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{i}") for i, c in enumerate([key, *not_null])]
        per_key = tables[table].groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"), *nulls)
        repeated = F.count(F.when(F.col("key").isNotNull() & (F.col("n") > 1), 1)).alias("repeated")
        counts = per_key.agg(repeated, *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in per_key.columns[1:]])
        rules = [(key, "unique", "repeated")] + [(c, "not_null", f"null_{i}") for i, c in enumerate([key, *not_null])]
        stack = ", ".join(f"'{table}', '{column}', '{rule}', n, {count}" for column, rule, count in rules)
        reports.append(counts.selectExpr(f"stack({len(rules)}, {stack}) as (table_name, column_name, rule, rows, violations)"))
    return reduce(DataFrame.unionByName, reports)


def _one(gate: str, violations: DataFrame, passed=None) -> DataFrame:
    """A one-row report from a one-row ``violations`` count."""
    ok = (F.col("violations") == 0) if passed is None else passed
    return violations.select(F.lit(gate).alias("gate"), F.col("violations").cast("bigint").alias("violations"), ok.alias("passed"))


def check_not_null(df: DataFrame, columns: list[str], gate: str = "check_not_null") -> DataFrame:
    """Rows with a NULL in any of ``columns``."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return _one(gate, count_violations(df, cond))


def check_unique(df: DataFrame, keys: list[str], gate: str = "check_unique") -> DataFrame:
    """Key values occurring more than once, each counted once."""
    return _one(gate, count_duplicate_keys(df.select(*keys), keys))


def check_accepted(df: DataFrame, column: str, values: list, gate: str = "check_accepted") -> DataFrame:
    """Rows whose ``column`` is outside ``values``; NULL passes."""
    return _one(gate, count_violations(df, ~F.col(column).isin(values)))


def check_ranges(df: DataFrame, bounds: dict[str, tuple], gate: str = "check_ranges") -> DataFrame:
    """Rows with any column outside its inclusive ``(low, high)``; NULL passes."""
    cond = None
    for c, (lo, hi) in bounds.items():
        e = ~F.col(c).between(lo, hi)
        cond = e if cond is None else cond | e
    return _one(gate, count_violations(df, cond))


def check_fk(df: DataFrame, column: str, dim: DataFrame, dim_key: str, gate: str = "check_fk", dim_rows: int | None = None) -> DataFrame:
    """Rows whose ``column`` has no match in ``dim`` (NULL included)."""
    from fareline.operators.joins import orphans

    return _one(gate, orphans(df.select(column), column, dim, dim_key, dim_rows).agg(F.count(F.lit(1)).alias("violations")))


def check_row_count(df: DataFrame, expected: int, gate: str = "check_row_count") -> DataFrame:
    """Passes when ``df`` has exactly ``expected`` rows; reports the count found."""
    found = df.agg(F.count(F.lit(1)).alias("violations"))
    return _one(gate, found, F.col("violations") == F.lit(expected))


def enforce(report: DataFrame, name_col: str = "gate") -> list[tuple[str, int, bool]]:
    """Collect a (small) gate report and raise :class:`GateFailure` at the first
    failed gate.  Returns the rows when all pass."""
    rows = [(r[name_col], int(r["violations"]), bool(r["passed"])) for r in report.collect()]
    for gate, violations, passed in rows:
        if not passed:
            raise GateFailure(gate, violations)
    return rows
