"""Reading stored tables and feeds, and writing job output."""

from stockwise.sources.tables import read_feed, read_table, stream_source_path, table_path
from stockwise.sources.store import Warehouse, new_run_dir, open_run, work_root

__all__ = [
    "Warehouse",
    "new_run_dir",
    "open_run",
    "read_feed",
    "read_table",
    "stream_source_path",
    "table_path",
    "work_root",
]
