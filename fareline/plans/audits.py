"""Audits of the landing and cleaning steps: where rows go and why.

Each audit is a small number of aggregations over raw or silver-shaped rows;
aggregated results are bounded by months x rules/codes, so final joins and
windows over them are cheap.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import percent
from fareline.operators.joins import enforce_references, reference_flags
from fareline.plans.dimensions import CALENDAR_END, CALENDAR_START, Dimensions
from fareline.plans.trips import (
    REJECTION_RULES,
    DEFAULT_RULES,
    CleaningRules,
    clean_trips,
    cleaned_keyed,
    dedup_trips,
    for_month,
    passes_cleaning,
    rule_failures,
    silver_trips,
    with_trip_key,
    with_trip_time,
    zone_and_date_refs,
)
from fareline.schemas import RAW_COLUMNS, names
from fareline.sources.landing import MONTH_PATTERN

ISSUE_REASONS = ["unknown_pickup_zone", "unknown_dropoff_zone", "pickup_date_outside_calendar"]


def _unpivot(df: DataFrame, keys: list[str], pairs: list[tuple[str, str]], name_col: str, value_col: str) -> DataFrame:
    stack = ", ".join(f"'{label}', `{col}`" for label, col in pairs)
    return df.select(*keys, F.expr(f"stack({len(pairs)}, {stack}) as ({name_col}, {value_col})"))


def rejection_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per file month and cleaning rule, landed rows the rule rejects (0 allowed).

    A row failing several rules counts under each.  One pass over raw.
    """
    fails = rule_failures(rules)
    per_month = raw.groupBy("source_month").agg(
        *[F.count(F.when(fails[r], 1)).cast("bigint").alias(r) for r in REJECTION_RULES]
    )
    return _unpivot(per_month, ["source_month"], [(r, r) for r in REJECTION_RULES], "rule", "rejected")


def stage_counts_by_month(raw: DataFrame, dims: Dimensions, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows per file month at landing, after cleaning, after (all-month) dedup,
    in silver and in quarantine.

    Landing, cleaning and quarantine counts come from one pass over raw with
    broadcast reference flags; dedup and silver counts from the dedup shuffle.
    """
    flagged = reference_flags(
        raw.withColumn("__pickup_date", F.to_date("pickup_datetime")),
        zone_and_date_refs(dims, "__pickup_date"),
        ["__pu", "__do", "__dt"],
    )
    quarantined = F.col("__pu").isNotNull() | F.col("__do").isNotNull() | F.col("__dt").isNotNull()
    first = flagged.groupBy("source_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.count(F.when(F.coalesce(passes_cleaning(rules), F.lit(False)), 1)).cast("bigint").alias("cleaned_rows"),
        F.count(F.when(quarantined, 1)).cast("bigint").alias("quarantine_rows"),
    )
    deduped = dedup_trips(cleaned_keyed(raw, rules))
    resolved = reference_flags(deduped, zone_and_date_refs(dims), ["__pu", "__do", "__dt"])
    ok = F.col("__pu").isNull() & F.col("__do").isNull() & F.col("__dt").isNull()
    second = resolved.groupBy("source_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("deduped_rows"),
        F.count(F.when(ok, 1)).cast("bigint").alias("silver_rows"),
    )
    joined = first.join(F.broadcast(second), "source_month", "left")
    return joined.select(
        "source_month",
        "raw_rows",
        "cleaned_rows",
        F.coalesce("deduped_rows", F.lit(0)).cast("bigint").alias("deduped_rows"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        "quarantine_rows",
    )


def quarantine_by_reason(quarantine: DataFrame) -> DataFrame:
    """Per file month and reason, quarantined rows carrying it, plus ``any``."""
    per_month = quarantine.groupBy("source_month").agg(
        F.count(F.col("pickup_issue")).cast("bigint").alias("unknown_pickup_zone"),
        F.count(F.col("dropoff_issue")).cast("bigint").alias("unknown_dropoff_zone"),
        F.count(F.col("date_issue")).cast("bigint").alias("pickup_date_outside_calendar"),
        F.count(F.lit(1)).cast("bigint").alias("any"),
    )
    pairs = [(r, r) for r in ISSUE_REASONS] + [("any", "any")]
    return _unpivot(per_month, ["source_month"], pairs, "reason", "rows").filter(F.col("rows") > 0)


def duplicate_trip_report(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trip keys found on more than one cleaned row: copies, distinct variants
    over the 12 raw columns (NULL equals NULL), months, and the survivor's month.

    Two aggregations: first by key, month and a 64-bit hash of the row (copies
    collapse map-side, and no full row is shuffled), then by key.  The survivor
    rule orders by ``source_month`` first, so the kept month is the least month
    of the key.
    """
    keyed = cleaned_keyed(raw, rules)
    raw_cols = names(RAW_COLUMNS)
    # The hash skips NULLs, so it also takes which columns are NULL.
    row_hash = F.xxhash64(*raw_cols, *[F.col(c).isNull() for c in raw_cols])
    variants = keyed.groupBy("trip_sk", "source_month", row_hash.alias("row_hash")).agg(F.count(F.lit(1)).alias("n"))
    per_key = variants.groupBy("trip_sk").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        F.count_distinct("source_month").cast("bigint").alias("months"),
        F.min("source_month").alias("kept_source_month"),
    )
    return per_key.filter(F.col("copies") > 1)


def cross_month_duplicates(raw: DataFrame, dims: Dimensions, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trip keys present in the month-scoped silver of more than one month."""
    per_month = silver_trips(raw, dims, rules, dedup_scope=["source_month"])
    g = per_month.groupBy("trip_sk").agg(
        F.count_distinct("source_month").cast("bigint").alias("months"),
        F.min("source_month").alias("first_month"),
        F.max("source_month").alias("last_month"),
    )
    return g.filter(F.col("months") > 1)


def reload_vs_rebuild_diff(
    raw: DataFrame, reissued: DataFrame, dims: Dimensions, month: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Fact rows per ``(trip_sk, source_month)`` that differ between rebuilding
    everything with ``month``'s re-issued rows and reloading only that month.

    A rebuild keeps a trip in the first month that has it.  A reload keeps what
    the first build chose for the other months and adds the month's own trips.
    So three small values per trip key tell both results, and neither fact is
    built: one aggregation, partial before its shuffle.
    """
    tagged = raw.withColumn("reissued", F.lit(False)).unionByName(for_month(reissued, month).withColumn("reissued", F.lit(True)))
    keyed = with_trip_key(with_trip_time(clean_trips(tagged, rules)))
    months = enforce_references(keyed, zone_and_date_refs(dims)).groupBy("trip_sk").agg(
        F.min(F.when(F.col("reissued") | (F.col("source_month") != month), F.col("source_month"))).alias("rebuilt"),
        F.min(F.when(~F.col("reissued"), F.col("source_month"))).alias("built"),
        F.max("reissued").alias("reissued"),
    )
    reloaded = F.array_compact(F.array(F.when(F.col("built") != month, F.col("built")), F.when(F.col("reissued"), F.lit(month))))
    rebuilt = F.array_compact(F.array("rebuilt"))
    sides = months.select("trip_sk", rebuilt.alias("rebuilt"), reloaded.alias("reloaded"))
    either = sides.select("*", F.explode(F.array_union("rebuilt", "reloaded")).alias("source_month"))
    return either.select(
        "trip_sk",
        "source_month",
        F.array_contains("rebuilt", F.col("source_month")).cast("bigint").alias("rows_in_rebuild"),
        F.array_contains("reloaded", F.col("source_month")).cast("bigint").alias("rows_in_reload"),
    ).filter(F.col("rows_in_rebuild") != F.col("rows_in_reload"))


def month_volume_check(raw: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Flag months whose landed row count strays more than ``tolerance`` from
    the mean of the nearest earlier and later months present."""
    per_month = raw.groupBy("source_month").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    w = Window.orderBy("source_month")  # one row per month: a bounded, tiny window
    prev, nxt = F.lag("rows").over(w), F.lead("rows").over(w)
    mean = (
        F.when(prev.isNotNull() & nxt.isNotNull(), (prev + nxt) / F.lit(2.0))
        .when(prev.isNotNull(), prev.cast("double"))
        .when(nxt.isNotNull(), nxt.cast("double"))
    )
    out = per_month.withColumn("neighbour_mean", mean)
    out = out.withColumn("deviation", F.col("rows") / F.col("neighbour_mean") - F.lit(1.0))
    return out.withColumn(
        "passed", F.col("deviation").isNull() | (F.abs(F.col("deviation")) <= F.lit(tolerance))
    ).select("source_month", "rows", "neighbour_mean", "deviation", "passed")


def _month_index(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, 4).cast("bigint") * 12 + F.substring(col, 6, 2).cast("bigint")


def freshness_check(raw: DataFrame, as_of: str, max_lag: int = 1) -> DataFrame:
    """Whether the newest landed month lies within ``max_lag`` months before ``as_of``."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", as_of or ""):
        raise ValueError(f"as_of must be YYYY-MM, got {as_of!r}")
    newest = raw.filter(F.col("source_month").isNotNull() & (F.col("source_month") != "")).agg(
        F.max("source_month").alias("newest_month")
    )
    lag = (F.lit(int(as_of[:4]) * 12 + int(as_of[5:7])) - _month_index("newest_month")).cast("bigint")
    return newest.select(
        "newest_month",
        lag.alias("lag_months"),
        F.coalesce(lag.between(0, max_lag), F.lit(False)).alias("passed"),
    )


def fact_daily_reconciliation(fact: DataFrame, daily: DataFrame, dims: Dimensions) -> DataFrame:
    """One row: fact rows, trips summed over the daily mart, fact rows without
    a calendar day, and whether the first two agree."""
    flagged = reference_flags(
        fact.select("pickup_date_key"),
        [zone_and_date_refs(dims, "pickup_date_key")[2]],
        ["__miss"],
    )
    f = flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.count(F.col("__miss")).cast("bigint").alias("unmatched_rows"),
        F.lit(None).cast("bigint").alias("mart_trips"),
    )
    m = daily.agg(
        F.lit(None).cast("bigint").alias("fact_rows"),
        F.lit(None).cast("bigint").alias("unmatched_rows"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("mart_trips"),
    )
    one = f.unionByName(m).agg(
        F.max("fact_rows").alias("fact_rows"), F.max("mart_trips").alias("mart_trips"), F.max("unmatched_rows").alias("unmatched_rows")
    )
    return one.withColumn("matched", F.col("fact_rows") == F.col("mart_trips"))


def raw_source_reconciliation(source_rows: DataFrame, landed_with_file: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per source file: input rows, landed rows and whether they agree."""
    src = source_rows.groupBy(file_col).agg(F.count(F.lit(1)).cast("bigint").alias("source_rows"))
    raw = landed_with_file.groupBy(file_col).agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
    joined = src.join(raw, file_col, "full_outer")
    return joined.select(
        F.col(file_col).alias("source_file"),
        F.regexp_extract(F.col(file_col), MONTH_PATTERN, 1).alias("source_month"),
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
    ).withColumn("matched", F.col("source_rows") == F.col("raw_rows"))


def pickup_kind(start: date = CALENDAR_START, end: date = CALENDAR_END) -> Column:
    """Why a landed row's pickup is not within its file month, else NULL."""
    pu = F.col("pickup_datetime")
    d = F.to_date(pu)
    # year()/month() read the wall-clock value without consulting any zone.
    in_month = F.concat(F.year(pu).cast("string"), F.lit("-"), F.lpad(F.month(pu).cast("string"), 2, "0")) == F.col("source_month")
    month_start = F.to_date(F.concat(F.col("source_month"), F.lit("-01")))
    return (
        F.when(pu.isNull(), F.lit("null_pickup"))
        .when(in_month, F.lit(None).cast("string"))
        .when((d < F.lit(start)) | (d > F.lit(end)), F.lit("outside_calendar"))
        .when(d < month_start, F.lit("before_month"))
        .otherwise(F.lit("after_month"))
    )


def late_and_junk_pickups(raw: DataFrame) -> DataFrame:
    """Per file month and kind, landed rows whose pickup falls outside the month."""
    kinds = raw.withColumn("kind", pickup_kind()).filter(F.col("kind").isNotNull())
    return kinds.groupBy("source_month", "kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("pickup_datetime").alias("earliest"),
        F.max("pickup_datetime").alias("latest"),
    )


def payment_code_profile(raw: DataFrame, seeded_codes=range(0, 7)) -> DataFrame:
    """Share of each raw payment code per file month; flags codes outside the seeds."""
    per = raw.groupBy("source_month", "payment_type").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    month_total = F.sum("rows").over(Window.partitionBy("source_month"))
    return per.select(
        "source_month",
        "payment_type",
        "rows",
        percent(F.col("rows"), month_total, 2).alias("share_pct"),
        F.coalesce(F.col("payment_type").isin(list(seeded_codes)), F.lit(False)).alias("seeded"),
    )


__all__ = [
    "cross_month_duplicates",
    "duplicate_trip_report",
    "fact_daily_reconciliation",
    "freshness_check",
    "late_and_junk_pickups",
    "month_volume_check",
    "payment_code_profile",
    "quarantine_by_reason",
    "raw_source_reconciliation",
    "rejection_funnel",
    "stage_counts_by_month",
]


REISSUE_COMPARED = ["fare_amount", "tip_amount", "payment_type", "passenger_count", "trip_distance"]


def reissue_changes(current_silver: DataFrame, reissued_silver: DataFrame) -> DataFrame:
    """Trip keys a re-issued month file would change: ``withdrawn`` (only in
    the current month), ``added`` (only in the re-issue) or ``changed`` (in
    both with a different fare, tip, payment, passenger count or distance,
    NULL equal to NULL).  Both sides are month-scoped silver rows of the same
    month; a corrected total changes the key and shows as withdrawn + added.
    """
    old = current_silver.select("trip_sk", "source_month", *[F.col(c).alias(f"old_{c}") for c in REISSUE_COMPARED])
    new = reissued_silver.select(
        F.col("trip_sk").alias("__sk"), F.col("source_month").alias("__m"), *[F.col(c).alias(f"new_{c}") for c in REISSUE_COMPARED]
    )
    j = old.join(new, old["trip_sk"] == new["__sk"], "full_outer")
    differs = None
    for c in REISSUE_COMPARED:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("__sk").isNull(), F.lit("withdrawn"))
        .when(F.col("trip_sk").isNull(), F.lit("added"))
        .when(differs, F.lit("changed"))
    )
    out = j.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(
        F.coalesce("trip_sk", "__sk").alias("trip_sk"),
        F.coalesce("source_month", "__m").alias("source_month"),
        "change",
        *[x for c in REISSUE_COMPARED for x in (f"old_{c}", f"new_{c}")],
    )
