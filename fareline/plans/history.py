"""A lasting record of the gate results of every publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.plans.quality import fact_gate_report
from fareline.plans.trips import DEFAULT_RULES, CleaningRules
from fareline.plans.warehouse import month_only, published_dimensions, stage_month_tables
from fareline.schemas import FACT_SCHEMA, struct
from fareline.sources import TableStore

GATE_RESULTS = "gate_results"
GATE_RESULTS_SCHEMA = struct(
    [
        ("version", T.LongType()),
        ("source_month", T.StringType()),
        ("gate", T.StringType()),
        ("violations", T.LongType()),
        ("passed", T.BooleanType()),
    ]
)


def load_month_recorded(spark: SparkSession, store: TableStore, month: str, file_rows: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> int:
    """Replace one month like :func:`~fareline.plans.warehouse.reload_month`, but record failed
    gates instead of stopping at them.  Returns the published version.

    The ten gates look at the whole fact as this publish leaves it, and their
    results become visible in the same publish.  So each publish has its
    results once, however often a load is started again.
    """
    version, entries = store.current_map()
    dims = published_dimensions(store, entries)
    staged = stage_month_tables(store, month_only(file_rows, month), dims, rules, ["source_month"], months=[month])
    fact = store.read("fact_trip", FACT_SCHEMA, store.after(entries, list(staged.values())))
    results = fact_gate_report(fact, dims, rules).withColumns({"version": F.lit(version + 1).cast("long"), "month": F.lit(month)})
    recorded = store.stage(GATE_RESULTS, results.withColumnRenamed("month", "source_month"), by_month=False)
    return store.publish([*staged.values(), recorded], add_to={GATE_RESULTS})


def gate_history(store: TableStore) -> DataFrame:
    """Every recorded gate result, with publishes numbered from 1.

    ``failing_since`` is the number of the first publish in the unbroken run of
    failures that a result belongs to, null if the gate passed.  There are ten
    rows per publish, so the windows stay small.
    """
    numbered = store.read(GATE_RESULTS, GATE_RESULTS_SCHEMA).withColumn("publish_no", F.dense_rank().over(Window.orderBy("version")).cast("long"))
    # Failures between the same two passes form a run.
    so_far = Window.partitionBy("gate").orderBy("publish_no")
    runs = numbered.withColumn("passes", F.count(F.when(F.col("passed"), 1)).over(so_far))
    first_failure = F.min(F.when(~F.col("passed"), F.col("publish_no"))).over(Window.partitionBy("gate", "passes"))
    failing_since = F.when(~F.col("passed"), first_failure)
    return runs.select("publish_no", "source_month", "gate", "violations", "passed", failing_since.alias("failing_since"))
