"""Scans of monthly trip files and lookups.

Monthly files drift: columns move, change integer width, change case, appear
and disappear.  ``mergeSchema`` refuses conflicting numeric types, so drifting
inputs are read one schema group at a time and aligned by name (case-blind)
onto the widest type of each column before a single ``unionByName``.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def widest_type(types: list[T.DataType]) -> T.DataType:
    """The common type of one column seen with several types.

    Integer codes widen to bigint; integer mixed with floating point or decimals becomes
    double; dates and timestamps become timestamps; anything else that disagrees falls back to string.
    """
    distinct = {t.simpleString(): t for t in types}
    if len(distinct) == 1:
        t = next(iter(distinct.values()))
        return T.LongType() if isinstance(t, _INTEGRAL) else t
    if all(isinstance(t, _INTEGRAL) for t in distinct.values()):
        return T.LongType()
    if all(isinstance(t, _INTEGRAL + _FRACTIONAL) for t in distinct.values()):
        return T.DoubleType()
    if all(isinstance(t, _INTEGRAL + _FRACTIONAL + (T.DecimalType,)) for t in distinct.values()):
        return T.DoubleType()
    if all(isinstance(t, (T.TimestampNTZType, T.TimestampType, T.DateType)) for t in distinct.values()):
        return T.TimestampNTZType()
    return T.StringType()


def align_by_name(frames: list[DataFrame], lower: bool = True) -> DataFrame:
    """Union frames whose columns differ in order, case, type and presence.

    Columns are matched ignoring case and output in first-seen order (lower
    case when ``lower``); each takes the widest type over the frames; a column
    missing from a frame is NULL for that frame's rows.  The work is a
    projection per frame and one union: no shuffle.
    """
    order: list[str] = []
    seen: dict[str, list[T.DataType]] = {}
    for df in frames:
        for f in df.schema.fields:
            k = f.name.lower()
            if k not in seen:
                order.append(k)
                seen[k] = []
            seen[k].append(f.dataType)
    target = {k: widest_type(v) for k, v in seen.items()}
    aligned = []
    for df in frames:
        by_lower = {f.name.lower(): f.name for f in df.schema.fields}
        cols = []
        for k in order:
            out = k if lower else k
            if k in by_lower:
                src = F.col(f"`{by_lower[k]}`")
                if isinstance(target[k], T.TimestampNTZType):
                    cols.append(src.cast(T.TimestampNTZType()).alias(out))
                else:
                    cols.append(src.cast(target[k]).alias(out))
            else:
                cols.append(F.lit(None).cast(target[k]).alias(out))
        aligned.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), aligned)


def scan_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """All rows of the Parquet files matching ``path_glob``, with ``source_file``
    (the file's name, no directory) as the first column.

    The file name comes from the scan's hidden ``_metadata`` column, so it is
    attached per file before any union and never matches a parent directory.
    Files are read in groups of equal schema, by their footers, and aligned by
    name (see :func:`align_by_name`) if there are several.
    """
    groups: dict[str, list[str]] = {}
    for file in sorted(spark.read.parquet(path_glob).inputFiles()):
        groups.setdefault(spark.read.parquet(unquote(file)).schema.json(), []).append(unquote(file))
    scans = []
    for files in groups.values():
        df = spark.read.parquet(*files)
        scans.append(df.select(F.col("_metadata.file_name").alias("source_file"), *[F.col(f"`{c}`") for c in df.columns if c.lower() != "source_file"]))
    return align_by_name(scans) if len(scans) > 1 else scans[0]


def scan_drifting(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read several monthly files (or file groups sharing a schema) as one
    aligned relation; see :func:`align_by_name`."""
    return align_by_name([scan_files(spark, p) for p in paths])


def scan_month(spark: SparkSession, directory: str, month: str, pattern: str = "yellow_tripdata_{month}.parquet") -> DataFrame:
    """The one monthly file named by ``month`` in ``directory``."""
    return scan_files(spark, f"{directory.rstrip('/')}/{pattern.format(month=month)}")


def scan_lookup(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A lookup file: CSV with a header (typed by ``schema`` when given) or Parquet."""
    if path.lower().endswith(".csv"):
        reader = spark.read.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
        else:
            reader = reader.option("inferSchema", True)
        return reader.csv(path)
    return spark.read.parquet(path)
