"""Landing: typed raw rows with file lineage, filtering nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.schemas import RAW_COLUMNS, RAW_SOURCE_NAMES

# First "four digits, dash, two digits" in a file name is its load month.
MONTH_PATTERN = r"(\d{4}-\d{2})"


def month_of(file_name) -> Column:
    """Load month of a file name, ``''`` when the name carries none."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, MONTH_PATTERN, 1)


def with_source_month(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    return df.withColumn("source_month", month_of(file_col))


def blank_lineage(c="source_month") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == F.lit(""))


def land_raw(df: DataFrame, file_col: str = "source_file", refuse_blank: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Map landed file rows to the raw trip layout.

    ``source_month`` comes from ``file_col``; the eleven trip columns are taken
    by name (case-blind) and widened to the raw types, values unchanged.  Every
    row is kept.  With ``refuse_blank`` the month expression raises for a row
    with blank lineage, so a write of the result fails as a whole instead of
    publishing rows that no month owns; the check costs no extra pass.
    ``keep`` names source columns carried along after the raw ones (lineage
    for audits).
    """
    by_lower = {c.lower(): c for c in df.columns}
    month = month_of(F.col(f"`{by_lower[file_col.lower()]}`"))
    if refuse_blank:
        month = F.when(
            blank_lineage(month),
            F.raise_error(F.lit("check_source_month_populated FAILED: a landed row has blank source_month")),
        ).otherwise(month)
    cols = [month.cast("string").alias("source_month")]
    for name, dtype in RAW_COLUMNS[1:]:
        src = RAW_SOURCE_NAMES[name].lower()
        if src in by_lower:
            cols.append(F.col(f"`{by_lower[src]}`").cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    cols += [F.col(f"`{by_lower[k.lower()]}`").alias(k) for k in (keep or [])]
    return df.select(*cols)
