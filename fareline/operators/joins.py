"""Joins from a large table to small dimensions with a unique key.

Dimensions are broadcast only after their size is proven: a bounded count
(``limit(max_rows + 1)``) on the dimension, never on the fact.  A dimension
over the bound is left to the planner, which then shuffles both sides
(sort-merge join) instead of exhausting executor memory.  The fact side is
never shuffled for a join that passes the check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task.  Zones, days, codes and vendors
# are a few hundred rows; a million keys is still a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim``.

    ``known_rows`` skips the check for a dimension whose size is fixed by
    construction (seeds, a generated calendar).
    """
    n = known_rows if known_rows is not None else dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def _keys(dim: DataFrame, dim_key: str, alias: str, unique: bool = True) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias(alias))
    return keys if unique else keys.distinct()


@dataclass(frozen=True)
class Reference:
    """A foreign key ``column`` that must match ``dim.dim_key``; ``reason`` names a miss."""

    column: str
    dim: DataFrame
    dim_key: str
    reason: str = ""
    rows: int | None = None
    unique: bool = False  # dim_key is known to be unique (a gated or seeded dimension)


def enforce_references(df: DataFrame, refs: list[Reference]) -> DataFrame:
    """Rows whose every reference resolves (left semi joins; NULL never resolves).

    Output columns are exactly ``df``'s, and a row is never multiplied even
    if a dimension key repeats.
    """
    out = df
    for i, r in enumerate(refs):
        k = f"__ref_key_{i}"
        # A semi join never multiplies rows, so repeated dimension keys need no dedup.
        keys = bounded_broadcast(_keys(r.dim, r.dim_key, k), known_rows=r.rows)
        out = out.join(keys, out[r.column] == keys[k], "left_semi")
    return out


def reference_flags(df: DataFrame, refs: list[Reference], issue_columns: list[str]) -> DataFrame:
    """Add one reason column per reference: ``reason`` when it does not resolve
    (NULL key included), else NULL.  Rows are never multiplied or dropped."""
    out = df
    for i, (r, name) in enumerate(zip(refs, issue_columns)):
        k, hit = f"__ref_key_{i}", f"__ref_hit_{i}"
        keys = bounded_broadcast(
            _keys(r.dim, r.dim_key, k, r.unique).withColumn(hit, F.lit(True)), known_rows=r.rows
        )
        out = (
            out.join(keys, out[r.column] == keys[k], "left")
            .withColumn(name, F.when(F.col(hit).isNull(), F.lit(r.reason)))
            .drop(k, hit)
        )
    return out


def orphans(df: DataFrame, column: str, dim: DataFrame, dim_key: str, rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` has no match in ``dim`` (NULL included)."""
    k = "__orphan_key"
    keys = bounded_broadcast(_keys(dim, dim_key, k), known_rows=rows)
    return df.join(keys, df[column] == keys[k], "left_anti")


def enrich(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: list[str], rows: int | None = None) -> DataFrame:
    """Inner star join adding ``columns`` of ``dim`` to ``fact``."""
    k = "__dim_key"
    side = bounded_broadcast(dim.select(F.col(dim_key).alias(k), *columns), known_rows=rows)
    return fact.join(side, fact[fact_key] == side[k], "inner").drop(k)


def enrich_roles(fact: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, dict[str, str]], rows: int | None = None) -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a fact key column to ``{dim column: output name}``, e.g.
    ``{"pickup_zone_key": {"zone": "pickup_zone"}, "dropoff_zone_key": {"zone": "dropoff_zone"}}``.
    """
    out = fact
    n = rows if rows is not None else dim.limit(MAX_BROADCAST_ROWS + 1).count()
    for i, (fact_key, cols) in enumerate(roles.items()):
        k = f"__role_key_{i}"
        side = dim.select(F.col(dim_key).alias(k), *[F.col(c).alias(a) for c, a in cols.items()])
        side = bounded_broadcast(side, known_rows=n)
        out = out.join(side, out[fact_key] == side[k], "inner").drop(k)
    return out
