"""Readers and writers for the source extracts and the refreshed tables."""

from spendscope.sources.tables import (
    SOURCE_COLUMNS,
    SourceTables,
    read_stored,
    read_table,
    table_path,
    write_table,
)

__all__ = ["SOURCE_COLUMNS", "SourceTables", "read_stored", "read_table", "table_path", "write_table"]
