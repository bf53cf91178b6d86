"""Deterministic text of key columns and the MD5 surrogate key built from it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, always with a fractional digit.

    Spark's text is already that for ordinary amounts (``13.5``, ``12.0``); it
    switches to scientific notation from 1e7 and below 1e-3 (``1.0E7``).  Only
    then is the value written out through an exact decimal (``10000000.0``).
    NaN and infinities are written ``nan``, ``inf`` and ``-inf``.
    """
    text = c.cast("string")
    dec = c.try_cast(T.DecimalType(38, 18)).cast("string")  # NULL beyond 1e20
    stripped = F.regexp_replace(dec, "0+$", "")
    plain = F.concat(stripped, F.when(stripped.endswith("."), F.lit("0")).otherwise(F.lit("")))
    return (
        F.when(~text.contains("E") & ~text.contains("N") & ~text.contains("I"), text)
        .when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.coalesce(plain, text))
    )


def key_text(c, dtype: T.DataType) -> Column:
    """Text of one key column: integers in decimal, wall-clock timestamps as
    ``yyyy-MM-dd HH:mm:ss`` (fraction only when present), doubles as
    :func:`_double_text`.  NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _double_text(col.cast("double"))
    return col.cast("string")


def surrogate_key(columns, schema: T.StructType, sep: str = "|", null_text: str = "_") -> Column:
    """Lowercase hex MD5 of the key columns' texts joined by ``sep``.

    A NULL is written as ``null_text`` so that NULLs keep their position
    (``concat_ws`` alone would skip them and let different keys collide).
    """
    types = {f.name: f.dataType for f in schema.fields}
    parts = [F.coalesce(key_text(c, types[c]), F.lit(null_text)) for c in columns]
    return F.md5(F.concat_ws(sep, *parts))
