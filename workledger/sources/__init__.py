"""Typed scans, appends and loaders."""

from workledger.sources.tables import (
    typed_scan, read_tables, table_path, bulk_append, apply_defaults, read_evolved,
    rows_as_of, rows_entered_from,
)

__all__ = ["typed_scan", "read_tables", "table_path", "bulk_append", "apply_defaults",
           "read_evolved", "rows_as_of", "rows_entered_from"]
