"""A store of published tables that swaps whole tables or single months atomically.

Parquet folders have no transactions, and dynamic partition overwrite keeps a
month's old files when its new slice is empty.  The store therefore never
overwrites: every write lands under a fresh ``load_id`` partition
(``<table>/source_month=<m>/load_id=<id>/`` for month-partitioned tables,
``<table>/load_id=<id>/`` for the others), and a small append-only log,
``_published``, records after each successful build the complete map
``(table, month) -> load_ids`` (several once rows were added to a month).  Readers resolve the newest map and read only
the listed partitions (partition pruning), so

* an abandoned or failed load is never visible,
* an empty new slice reads as empty (the map points at a folder with no files),
* a publish is one small single-file append, the only step that changes what
  readers see.

One writer at a time is assumed.  Superseded loads stay on disk as history;
the store never deletes files.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.sources.literal import literal_frame
from fareline.sources.scratch import unsorted_write

LOG_TABLE = "_published"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("source_month", T.StringType(), True),
        T.StructField("load_id", T.StringType(), False),
        T.StructField("has_files", T.BooleanType(), False),
        T.StructField("published_at", T.TimestampType(), False),
    ]
)


def new_load_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class Staged:
    """A written but not yet published slice of one table."""

    table: str
    load_id: str
    months: list[str] | None = None  # None for an unpartitioned table
    schema: T.StructType | None = None
    with_files: set = field(default_factory=set)  # months (or {None}) that have files
    file_count: int = 0  # data files written by this load

    def only(self, months: list[str]) -> "Staged":
        """The same load restricted to some of its months."""
        keep = [m for m in (self.months or []) if m in months]
        return Staged(self.table, self.load_id, keep, self.schema, {m for m in self.with_files if m in keep}, self.file_count)


class TableStore:
    """Published tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ------------------------------------------------------------------ log
    def _versions(self) -> list[int]:
        """Published versions, from the log's folder listing (no data read)."""
        try:
            files = self.spark.read.schema(LOG_SCHEMA).parquet(self.path(LOG_TABLE)).inputFiles()
        except AnalysisException:
            return []
        found = set()
        for f in files:
            m = re.search(r"/version=(\d+)/", f)
            if m:
                found.add(int(m.group(1)))
        return sorted(found)

    def current_map(self) -> tuple[int, list[tuple[str, str | None, str, bool]]]:
        """Newest published version and its ``(table, month, load_id, has_files)`` entries.

        Each version's complete map is one small file under
        ``_published/version=<n>/``; only the newest one is read.
        """
        versions = self._versions()
        if not versions:
            return 0, []
        return versions[-1], self.map_at(versions[-1])

    def map_at(self, version: int) -> list[tuple[str, str | None, str, bool]]:
        """The entries of one published version; with :meth:`read`, its tables as they were."""
        rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path(LOG_TABLE)}/version={version}").collect()
        return sorted((r["table_name"], r["source_month"], r["load_id"], bool(r["has_files"])) for r in rows)

    def months(self, table: str) -> list[str]:
        _, entries = self.current_map()
        return sorted({m for t, m, _, _ in entries if t == table and m is not None})

    def has(self, table: str) -> bool:
        _, entries = self.current_map()
        return any(t == table for t, _, _, _ in entries)

    # ---------------------------------------------------------------- write
    def stage(self, table: str, df: DataFrame, by_month: bool = True, months: list[str] | None = None) -> Staged:
        """Write ``df`` under a fresh load id without publishing it.

        For a month-partitioned table the months covered are ``months`` when
        given (a slice may be empty), else those found in the written files.
        """
        load_id = new_load_id()
        out = df.withColumn("load_id", F.lit(load_id))
        if by_month:
            with unsorted_write(self.spark):
                out.write.mode("append").option("compression", "zstd").partitionBy("source_month", "load_id").parquet(self.path(table))
            written, n_files = self._written_months(table, load_id)
            declared = sorted(set(months if months is not None else written))
            return Staged(table, load_id, declared, df.schema, set(written) & set(declared), n_files)
        out.write.mode("append").option("compression", "zstd").partitionBy("load_id").parquet(self.path(table))
        return Staged(table, load_id, None, df.schema, {None})

    def _written_months(self, table: str, load_id: str) -> tuple[list[str], int]:
        """Months and number of files of one load, from listing that load's
        folders (no data is read)."""
        pattern = f"{self.path(table)}/source_month=*/load_id={load_id}"
        try:
            files = self.spark.read.option("basePath", self.path(table)).parquet(pattern).inputFiles()
        except AnalysisException:
            return [], 0
        found = set()
        marker = f"/load_id={load_id}/"
        for f in files:
            if marker in f:
                part = f.split(marker)[0].rsplit("/", 1)[-1]
                if part.startswith("source_month="):
                    found.add(_unescape(part[len("source_month=") :]))
        return sorted(found), len(files)

    def after(self, entries, staged: list[Staged], replace_tables: set[str] | None = None, add_to: set[str] | None = None):
        """The entries that publishing ``staged`` would leave; see :meth:`publish`."""
        left = [e for e in entries if e[0] not in (replace_tables or ())]
        for s in staged:
            slots = [None] if s.months is None else s.months
            if s.table in (add_to or ()):
                slots = [m for m in slots if m in s.with_files]
            else:
                left = [e for e in left if e[0] != s.table or (s.months is not None and e[1] not in slots)]
            left += [(s.table, m, s.load_id, m in s.with_files) for m in slots]
        return sorted(left, key=lambda e: (e[0], e[1] or "", e[2]))

    def publish(self, staged: list[Staged], replace_tables: set[str] | None = None, add_to: set[str] | None = None) -> int:
        """Make staged slices visible together; returns the new version.

        A staged month-partitioned slice replaces exactly its months; tables in
        ``replace_tables`` are replaced as a whole (months absent from the new
        load disappear).  In tables in ``add_to`` the staged rows join those
        already there, which are not written again.  Everything else keeps its
        current entries.
        """
        version, entries = self.current_map()
        return self._log(version, self.after(entries, staged, replace_tables, add_to))

    def undo(self) -> int:
        """Publish the tables as they were before the newest version; returns the new version.

        All tables change together, and no table is written again.  The undone
        version stays in the log, so a second undo brings it back.  Without an
        earlier version this raises :class:`LookupError` and changes nothing.
        """
        versions = self._versions()
        if len(versions) < 2:
            raise LookupError("there is no earlier publish to return to")
        return self._log(versions[-1], self.map_at(versions[-2]))

    def _log(self, version: int, entries: list[tuple[str, str | None, str, bool]]) -> int:
        """Make ``entries`` the published map, as the version that follows ``version``."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [(*entry, now) for entry in entries]
        # A new folder per version; a number whose folder exists (taken by a
        # crashed publish that left no committed file) is skipped, never reused.
        log_rows = literal_frame(self.spark, rows, LOG_SCHEMA).coalesce(1)
        for attempt in range(1, 101):
            target = f"{self.path(LOG_TABLE)}/version={version + attempt}"
            try:
                log_rows.write.mode("errorifexists").parquet(target)
                return version + attempt
            except AnalysisException as err:
                if "PATH_ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
                    raise
        raise RuntimeError("no free version number in the publish log")

    # ----------------------------------------------------------------- read
    def _full_schema(self, schema: T.StructType, by_month: bool) -> T.StructType:
        partition_cols = ("source_month", "load_id") if by_month else ("load_id",)
        fields = [f for f in schema.fields if f.name not in partition_cols]
        parts = [T.StructField("source_month", T.StringType())] if by_month else []
        return T.StructType(fields + parts + [T.StructField("load_id", T.StringType())])

    def _read_folders(self, table: str, schema: T.StructType, folders: list[str], by_month: bool) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        full = self._full_schema(schema, by_month)
        df = self.spark.read.schema(full).option("basePath", self.path(table)).parquet(*folders)
        return df.select(*schema.fieldNames())

    def _folder(self, table: str, month: str | None, load_id: str) -> str:
        if month is None:
            return f"{self.path(table)}/load_id={load_id}"
        return f"{self.path(table)}/source_month={_escape(month)}/load_id={load_id}"

    def read(self, table: str, schema: T.StructType, entries=None) -> DataFrame:
        """The published rows of ``table`` in ``schema``'s column order.

        Only the folders named by the newest map are listed and read, so the
        cost of a read does not grow with superseded loads; with nothing
        published the result is empty.
        """
        if entries is None:
            _, entries = self.current_map()
        mine = [(m, lid) for t, m, lid, has in entries if t == table and has]
        by_month = any(m is not None for t, m, _, _ in entries if t == table)
        return self._read_folders(table, schema, [self._folder(table, m, lid) for m, lid in mine], by_month)

    def read_staged(self, s: Staged, schema: T.StructType | None = None) -> DataFrame:
        """Rows of a staged (possibly unpublished) load."""
        schema = schema or s.schema
        by_month = s.months is not None
        folders = [self._folder(s.table, m, s.load_id) for m in sorted(s.with_files, key=lambda x: x or "")]
        return self._read_folders(s.table, schema, folders, by_month)


# Characters Spark escapes in partition folder names.
_PATH_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^')


def _escape(value: str) -> str:
    return "".join(f"%{ord(c):02X}" if (c in _PATH_ESCAPES or ord(c) < 0x20) else c for c in value)


def _unescape(value: str) -> str:
    """Undo the %XX escaping Spark applies to partition values in paths."""
    return unquote(value)
