"""Keeping the published trips in step with their files: loading only the months that
changed, taking back a publish, and repairing what month reloads leave behind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators import bounded_broadcast, row_hashes
from fareline.plans.trips import DEFAULT_RULES, CleaningRules, fact_trip, silver_trips
from fareline.plans.warehouse import (
    gate_fact,
    month_files,
    published_dimensions,
    register_published_marts,
    reload_month,
)
from fareline.schemas import FACT_COLUMNS, FACT_SCHEMA, QUARANTINE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, names, struct
from fareline.sources import TableStore, land_raw, written
from fareline.sources.literal import literal_frame

ACTIONS_SCHEMA = struct([("source_month", T.StringType()), ("action", T.StringType())])


def month_fingerprints(raw: DataFrame) -> DataFrame:
    """Per month, the number of its raw rows and two sums of their 64-bit hashes.

    Months with the same rows equally often agree, in whatever order the rows
    come.  Others differ in one of the sums, but for a chance of about 1 in
    2**128.  Only one row per task and month is shuffled.
    """
    columns = names(RAW_COLUMNS)
    # Hashing skips nulls, so their places are hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)") for seed in (0, 1)]
    return raw.groupBy("source_month").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(h).alias(f"hash_{i}") for i, h in enumerate(hashes)])


def changed_months(landed: DataFrame, published: DataFrame) -> dict[str, str]:
    """What is to be done with each month of ``landed``, both in the raw layout: 'new' if
    ``published`` has no row of it, 'unchanged' if it has the same rows, else 'changed'."""
    old = month_fingerprints(published)
    same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in old.columns[1:]])
    action = F.when(F.col("old.rows").isNull(), "new").when(same, "unchanged").otherwise("changed")
    compared = month_fingerprints(landed).alias("new").join(old.alias("old"), "source_month", "left")
    # One row per month.
    return dict(sorted(map(tuple, compared.select("source_month", action).collect())))


def load_changed_months(spark: SparkSession, store: TableStore, trip_rows: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Load the months of a landing folder that are new or were issued again since the last publish.

    ``trip_rows`` holds the folder's rows with their file name in
    ``source_file``.  Each new or changed month is one
    :func:`~fareline.plans.warehouse.reload_month`, published before the next
    starts; a month that fails its gates stops the run and leaves the earlier
    ones in place, and the next run goes on there.  Unchanged months are not
    touched, nor are published months that the folder lacks.

    Returns each month's ``action`` (see :func:`changed_months`) and its rows
    in raw, fact and quarantine afterwards.
    """
    files = month_files(trip_rows)
    actions = changed_months(land_raw(trip_rows, refuse_blank=True), store.read("raw_yellow_trips", RAW_SCHEMA))
    for month, action in actions.items():
        if action != "unchanged":
            reload_month(spark, store, month, trip_rows.where(F.col("source_file").isin(files[month])), rules, register=False)
    _, entries = store.current_map()
    if any(action != "unchanged" for action in actions.values()):
        register_published_marts(spark, store)
    report = literal_frame(spark, list(actions.items()), ACTIONS_SCHEMA)
    for name, table, schema in (
        ("raw_rows", "raw_yellow_trips", RAW_SCHEMA),
        ("fact_rows", "fact_trip", FACT_SCHEMA),
        ("quarantine_rows", "quarantine_trips", QUARANTINE_SCHEMA),
    ):
        rows = store.read(table, schema, entries).groupBy("source_month").agg(F.count(F.lit(1)).alias(name))
        report = report.join(rows, "source_month", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return report


def undo_publish(spark: SparkSession, store: TableStore) -> int:
    """Take back the newest publish in all tables at once, and open the marts over them.

    Needs no landing files: see :meth:`~fareline.sources.TableStore.undo`.
    Returns the new version.
    """
    version = store.undo()
    register_published_marts(spark, store)
    return version


def repair_after_reload(spark: SparkSession, store: TableStore, rules: CleaningRules = DEFAULT_RULES, register: bool = True) -> DataFrame:
    """Make silver and fact what a full rebuild of the published raw rows would give.

    A month reload deduplicates within its month.  So a trip that two files
    hold can end up in both months, and one that only a withdrawn or replaced
    file had put into silver is missing although another month's file has it.
    Only months with such trips are published again, silver and fact together;
    a second run finds nothing to change.  Silver is built anew once, and
    compared with the published one by hashes of the rows.

    Returns the fact rows taken out or put in, with ``change`` 'removed' or
    'restored'.
    """
    _, entries = store.current_map()
    dims = published_dimensions(store, entries)
    silver = store.read("silver_trips", SILVER_SCHEMA, entries)
    rebuilt = store.stage(
        "silver_trips",
        silver_trips(store.read("raw_yellow_trips", RAW_SCHEMA, entries), dims, rules),
        months=[m for t, m, _, _ in entries if t in ("raw_yellow_trips", "silver_trips")],
    )
    columns = names(SILVER_COLUMNS)
    hashes = row_hashes(columns)
    sides = {"restored": store.read_staged(rebuilt, SILVER_SCHEMA), "removed": silver}
    hashed = [rows.select(*[h.alias(name) for name, h in hashes.items()], F.lit(n).alias("side")) for n, rows in zip((1, -1), sides.values())]
    differing = hashed[0].unionByName(hashed[1]).groupBy(*hashes).agg(F.sum("side").alias("side")).where("side != 0")
    differing = bounded_broadcast(written(differing.drop("side"), "silver-differences"))
    found = [rows.withColumns(hashes).join(differing, list(hashes), "left_semi").select(F.lit(change).alias("change"), *columns) for change, rows in sides.items()]
    changes = written(found[0].unionByName(found[1]), "silver-repairs")
    # One row per month.
    months = sorted(row[0] for row in changes.select("source_month").distinct().collect())
    if months:
        new_silver = rebuilt.only(months)
        new_fact = store.stage("fact_trip", fact_trip(store.read_staged(new_silver, SILVER_SCHEMA)), months=months)
        gate_fact(store.read("fact_trip", FACT_SCHEMA, store.after(entries, [new_fact])), dims, rules)
        store.publish([new_silver, new_fact])
        if register:
            register_published_marts(spark, store)
    parts = [fact_trip(changes.where(F.col("change") == name)).select(F.lit(name).alias("change"), *names(FACT_COLUMNS)) for name in ("removed", "restored")]
    return parts[0].unionByName(parts[1])
