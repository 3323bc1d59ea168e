"""Typed sources and sinks: feed tables, CSV exports, catalog tables, staging."""

from starmart.sources.schemas import SOURCE_SCHEMAS, CSV_HEADERS
from starmart.sources.tables import Sources, read_source, load_sources
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.catalog import ensure_database, write_table, read_table, qualified
from starmart.sources.storage import checkpoint_root, scratch_path, checkpoint_stage
from starmart.sources.generators import date_spine, minute_spine

__all__ = [
    "SOURCE_SCHEMAS",
    "CSV_HEADERS",
    "Sources",
    "read_source",
    "load_sources",
    "read_csv",
    "write_csv",
    "ensure_database",
    "write_table",
    "read_table",
    "qualified",
    "checkpoint_root",
    "scratch_path",
    "checkpoint_stage",
    "date_spine",
    "minute_spine",
]
