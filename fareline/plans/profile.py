"""A profile of every column of every landed file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The names of column types in a profile, whatever their width.
KINDS = {"integer": T.IntegralType, "double": T.FractionalType, "text": T.StringType, "timestamp": (T.TimestampType, T.TimestampNTZType)}


def file_profile(rows: DataFrame, columns: list[str], file_column: str = "source_file") -> DataFrame:
    """Per file and each of ``columns`` (lower case, found ignoring case): its ``kind``, the file's rows,
    rows without a value, exact number of different values, and the least and greatest number.

    A column that ``rows`` lacks has a null kind and no values.  Equal values
    are counted before the shuffle, so a value that most rows have costs one
    counter per task.
    """
    present = {field.name.lower(): field for field in rows.schema}
    values = []
    for name in columns:
        field = present.get(name)
        kind = field and next((k for k, types in KINDS.items() if isinstance(field.dataType, types)), field.dataType.simpleString())
        value = F.col(f"`{field.name}`") if field else F.lit(None)
        # Integers stay apart from doubles, which cannot hold all of them.
        whole, real, text = (value if fits else F.lit(None) for fits in (kind == "integer", kind == "double", kind not in ("integer", "double")))
        values.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(kind).cast("string").alias("kind"),
                whole.cast("long").alias("whole"),
                real.cast("double").alias("real"),
                text.cast("string").alias("text"),
            )
        )
    melted = rows.select(F.col(file_column).alias("source_file"), F.inline(F.array(*values)))
    counted = melted.groupBy("source_file", "column_name", "kind", "whole", "real", "text").agg(F.count(F.lit(1)).alias("n"))
    filled = F.coalesce(F.col("whole").isNotNull() | F.col("real").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    number = F.coalesce(F.col("whole").cast("double"), "real")
    return counted.groupBy("source_file", "column_name", "kind").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("nulls"),
        F.count(F.when(filled, 1)).alias("distinct_values"),
        F.min(number).alias("least"),
        F.max(number).alias("greatest"),
    )
