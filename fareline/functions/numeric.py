"""Rounding, filtered aggregates and weighted ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    Scales, rounds to an integer and scales back, so a double such as 1.005
    (really 1.00499...) rounds down exactly as its binary value says.
    """
    scale = float(10**places)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def sum_where(x, predicate) -> Column:
    """``sum(x) FILTER (WHERE predicate)``: NULL when no row matches."""
    return F.sum(F.when(_col(predicate), _col(x)))


def count_where(predicate) -> Column:
    """Rows for which ``predicate`` is true; 0 when none."""
    return F.count(F.when(_col(predicate), F.lit(1)))


def ratio_of_sums(numerator, denominator, where=None) -> Column:
    """Weighted rate ``sum(n) / sum(d)`` over rows passing ``where``.

    NULL when no row passes or the denominator sums to zero.  This is a ratio of
    sums, not a mean of per-row ratios.
    """
    if where is None:
        n, d = F.sum(_col(numerator)), F.sum(_col(denominator))
    else:
        n, d = sum_where(numerator, where), sum_where(denominator, where)
    return F.try_divide(n, d)


def percent(part, whole, places: int) -> Column:
    """``100 * part / whole`` as a double, rounded; NULL when whole is 0."""
    return round_half_away(F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double")), places)
