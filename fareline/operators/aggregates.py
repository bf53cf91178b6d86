"""Grouped and global aggregates; all use partial (map-side) aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """``GROUP BY keys`` with named aggregate expressions."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])


def suppress_small(df: DataFrame, count_col: str, min_n: int) -> DataFrame:
    """Drop aggregated groups with fewer than ``min_n`` rows."""
    return df.filter(F.col(count_col) >= F.lit(min_n))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring on more than one row, with their row count ``copies``.

    A hot key collapses in the map-side partial count, so a key holding a
    large share of all rows costs one counter per task, not one task's memory.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def count_violations(df: DataFrame, predicate: Column, name: str = "violations") -> DataFrame:
    """One-row count of rows matching ``predicate`` (0 for empty input)."""
    return df.agg(F.count(F.when(predicate, F.lit(1))).cast("bigint").alias(name))


def row_hashes(columns: list[str]) -> dict[str, Column]:
    """128 bits of hashes of a row's values, in two named columns.

    Two rows among a billion agree by chance once in 10**20 runs.
    """
    # Hashing skips nulls, so their places are hashed too.
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return {f"__h{seed}": F.xxhash64(F.lit(seed), *parts) for seed in (0, 1)}


def count_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """One-row count of key values occurring on more than one row.

    Keys are compared by :func:`row_hashes`, with map-side partial counts: a
    fraction of the bytes of long text keys, and the only shuffle.
    """
    hashes = df.select(*[h.alias(name) for name, h in row_hashes(keys).items()])
    return duplicate_keys(hashes, hashes.columns).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
