"""Ranking, deduplication and share-of-total over windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources import written

#: Key hashes sent to every task at most, at about 100 bytes each.
MAX_REPEATED_KEYS = 4_000_000
#: Rows of a key that one task may gather and sort, if more keys than that are repeated.
FEW_COPIES = 1_000


def _order(spec) -> Column:
    """``"col"`` -> ascending NULLs last; ``("col", "desc")`` -> descending NULLs last."""
    if isinstance(spec, Column):
        return spec
    if isinstance(spec, tuple):
        name, direction = spec
        return F.col(name).desc_nulls_last() if direction == "desc" else F.col(name).asc_nulls_last()
    return F.col(spec).asc_nulls_last()


def keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the least by ``order`` (ascending, NULLs last).

    ``row_number() = 1`` lets Spark insert a partial ``WindowGroupLimit`` before
    the shuffle, so repeated keys are cut to one row per map task and a hot key
    cannot flood a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*[_order(o) for o in order])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def keep_first_of_repeated(df: DataFrame, keys: list[str], values: list[str], order: list) -> DataFrame:
    """What :func:`keep_first` by ``keys`` returns, for keys that are mostly on one row.

    ``keys`` follow from the columns ``values``. Their hashes are counted first, so that only
    rows with a repeated hash are sorted and shuffled; all others pass on as they come. If too
    many keys are repeated to tell every task, rows are shuffled by key before they are sorted,
    and only keys with many copies are cut before that.

    ``df`` is read three times, and must give the same rows each time.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*values))
    # Shuffled as they are, then numbered in order: a task may read more keys than it could count in a table.
    copy = F.row_number().over(Window.partitionBy("__hash").orderBy("__hash"))
    copies = hashed.select("__hash").repartition("__hash").withColumn("copy", copy)
    repeated = written(copies.where(F.col("copy").isin(2, FEW_COPIES + 1)), "repeated-keys")
    found = repeated.where("copy = 2")
    many = found.count() > MAX_REPEATED_KEYS
    found = F.broadcast((repeated.where("copy > 2") if many else found).select("__hash"))
    others = hashed.join(found, "__hash", "left_anti")
    if many:
        others = keep_first(others.repartition(*keys), keys, order)
    return others.unionByName(keep_first(hashed.join(found, "__hash", "left_semi"), keys, order)).drop("__hash")


def top_k_per_group(df: DataFrame, by: list[str], order: list, k: int) -> DataFrame:
    """At most ``k`` rows per group by ``order``; ties are cut by the order given."""
    w = Window.partitionBy(*by).orderBy(*[_order(o) for o in order])
    return df.withColumn("__rk", F.row_number().over(w)).filter(F.col("__rk") <= k).drop("__rk")


def share_within(df: DataFrame, measure: str, by: list[str], name: str, places: int) -> DataFrame:
    """Percent of ``measure`` within its ``by`` partition, over aggregated rows."""
    from fareline.functions import percent

    total = F.sum(F.col(measure)).over(Window.partitionBy(*by))
    return df.withColumn(name, percent(F.col(measure), total, places))


def share_of_total(df: DataFrame, measure: str, name: str, places: int) -> DataFrame:
    """Percent of the grand total of ``measure``.

    Intended for aggregated rows whose count is bounded by a dimension (one
    row per vendor, per code): the whole-table window runs in one task.
    """
    from fareline.functions import percent

    total = F.sum(F.col(measure)).over(Window.partitionBy())
    return df.withColumn(name, percent(F.col(measure), total, places))


def present(df: DataFrame, *order) -> DataFrame:
    """Final presentation sort of a bounded, aggregated result, with explicit
    NULL placement.

    The rows are gathered into one partition and sorted there: a global
    ``orderBy`` would first run a sampling job to plan its range partitions,
    which costs more than sorting a few hundred rows.  Aggregations before it
    stay parallel (the gathering is a shuffle of their output, not a
    coalesce).
    """
    return df.repartition(1).sortWithinPartitions(*[_order(o) for o in order])
