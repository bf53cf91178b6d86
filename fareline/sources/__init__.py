"""Reading landed files and the published-table store."""

from fareline.sources.files import (
    align_by_name,
    scan_drifting,
    scan_files,
    scan_lookup,
    scan_month,
    widest_type,
)
from fareline.sources.landing import land_raw, month_of, with_source_month
from fareline.sources.scratch import checkpoint_dir, work_dir, written
from fareline.sources.tables import TableStore

__all__ = [
    "TableStore",
    "align_by_name",
    "land_raw",
    "month_of",
    "scan_drifting",
    "scan_files",
    "scan_lookup",
    "scan_month",
    "widest_type",
    "with_source_month",
    "checkpoint_dir",
    "work_dir",
    "written",
]
