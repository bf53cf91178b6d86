"""Command line: ``python -m fareline <command> ...``.

Commands
  rebuild   --trips GLOB --zones PATH --warehouse DIR      full rebuild, gated, published
  reload    --month YYYY-MM --file PATH --warehouse DIR    replace one month from its new file
  backfill  --trips GLOB --zones PATH --warehouse DIR      month-by-month load from empty tables
  refresh   --trips GLOB --warehouse DIR                   load only the months whose files are new or changed
  undo      --warehouse DIR                                take back the latest publish
  repair    --warehouse DIR                                correct trips that month reloads left twice or lost
  revise    --zones PATH --warehouse DIR                   publish a new zone lookup, count the trips that lose a zone
  release   --warehouse DIR                                move quarantined trips that now resolve into silver and the fact
  counts    --warehouse DIR                                row count of every published table
  mart      --name NAME --warehouse DIR [--limit N]        show a mart over the published tables

Trip files are Parquet monthly files named ``yellow_tripdata_YYYY-MM.parquet``;
the zone lookup is CSV (with a header) or Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session(cores: str) -> SparkSession:
    from fareline.settings import cluster_defaults

    builder = SparkSession.builder.appName("fareline")
    if cores:
        builder = builder.master(cores)
    for k, v in cluster_defaults().items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="fareline")
    p.add_argument("command", choices=["rebuild", "reload", "backfill", "refresh", "undo", "repair", "revise", "release", "counts", "mart"])
    p.add_argument("--trips")
    p.add_argument("--zones")
    p.add_argument("--file")
    p.add_argument("--month")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--name")
    p.add_argument("--limit", type=int, default=50)
    p.add_argument("--master", default="")
    a = p.parse_args(argv)

    spark = _session(a.master)
    from fareline.plans import recovery, revisions
    from fareline.plans import warehouse as wh
    from fareline.plans.marts import MART_VIEWS
    from fareline.plans.quality import GateFailure
    from fareline.schemas import FACT_SCHEMA
    from fareline.sources import TableStore, scan_files, scan_lookup

    store = TableStore(spark, a.warehouse)
    try:
        if a.command == "rebuild":
            res = wh.full_rebuild(spark, store, scan_files(spark, a.trips), scan_lookup(spark, a.zones))
            print(f"published version {res.version}")
            wh.table_counts(spark, store).show(truncate=False)
        elif a.command == "reload":
            res = wh.reload_month(spark, store, a.month, scan_files(spark, a.file))
            print(f"published version {res.version}")
        elif a.command == "backfill":
            if not store.has("dim_zone"):
                wh.build_dimensions_only(spark, store, scan_lookup(spark, a.zones))
            print("published months:", ", ".join(wh.backfill_months(spark, store, scan_files(spark, a.trips))))
        elif a.command == "refresh":
            recovery.load_changed_months(spark, store, scan_files(spark, a.trips)).orderBy("source_month").show(a.limit, truncate=False)
        elif a.command == "undo":
            print(f"published version {recovery.undo_publish(spark, store)}")
        elif a.command == "repair":
            recovery.repair_after_reload(spark, store, register=False).groupBy("change").count().show()
        elif a.command == "revise":
            moved = revisions.publish_zone_revision(spark, store, scan_lookup(spark, a.zones), register=False)
            print(f"trips without a zone: {moved.count()}")
        elif a.command == "release":
            revisions.release_quarantine(spark, store, register=False).groupBy("outcome").count().show()
        elif a.command == "counts":
            wh.table_counts(spark, store).show(truncate=False)
        elif a.command == "mart":
            view = a.name if a.name.startswith("v_") else f"v_{a.name}"
            if view not in MART_VIEWS:
                print(f"unknown mart {a.name}; one of {', '.join(MART_VIEWS)}", file=sys.stderr)
                return 2
            dims = wh.published_dimensions(store)
            MART_VIEWS[view](store.read("fact_trip", FACT_SCHEMA), dims).show(a.limit, truncate=False)
    except (GateFailure, LookupError, ValueError) as e:
        print(str(e), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
