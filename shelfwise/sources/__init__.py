"""Table scans, SQL views and CSV in/out."""

from shelfwise.sources.csv import export_csv, read_catalog_csv, read_export
from shelfwise.sources.tables import (
    append_table,
    init_tables,
    read_table,
    read_tables,
    register_views,
    table_path,
    write_table,
)

__all__ = [
    "append_table",
    "export_csv",
    "init_tables",
    "read_catalog_csv",
    "read_export",
    "read_table",
    "read_tables",
    "register_views",
    "table_path",
    "write_table",
]
