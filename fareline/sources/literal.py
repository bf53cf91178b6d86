"""Small literal tables built inside the JVM (no Python worker involved)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A DataFrame of a few literal rows, typed by ``schema``.

    Intended for seeds and bookkeeping rows (tens of rows): the rows become
    one array literal exploded in a single partition.
    """
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    out = spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
