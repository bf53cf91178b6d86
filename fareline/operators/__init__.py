"""Generic relational building blocks over DataFrames.

They take column names and rules as arguments and know nothing about trips.
"""

from fareline.operators.aggregates import count_duplicate_keys, count_violations, duplicate_keys, row_hashes, summarize, suppress_small
from fareline.operators.joins import (
    bounded_broadcast,
    enforce_references,
    enrich,
    enrich_roles,
    orphans,
    reference_flags,
)
from fareline.operators.windows import keep_first, keep_first_of_repeated, present, share_of_total, share_within, top_k_per_group

__all__ = [
    "bounded_broadcast",
    "count_duplicate_keys",
    "count_violations",
    "duplicate_keys",
    "enforce_references",
    "enrich",
    "enrich_roles",
    "keep_first",
    "keep_first_of_repeated",
    "row_hashes",
    "orphans",
    "present",
    "reference_flags",
    "share_of_total",
    "share_within",
    "summarize",
    "suppress_small",
    "top_k_per_group",
]
