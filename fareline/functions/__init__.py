"""Column expressions shared by every job; all are JVM-side built-ins."""

from fareline.functions.keys import key_text, surrogate_key
from fareline.functions.numeric import (
    count_where,
    percent,
    ratio_of_sums,
    round_half_away,
    sum_where,
)
from fareline.functions.time import minutes_crossed

__all__ = [
    "count_where",
    "key_text",
    "minutes_crossed",
    "percent",
    "ratio_of_sums",
    "round_half_away",
    "sum_where",
    "surrogate_key",
]
