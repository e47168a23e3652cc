"""Table schemas, typed loading and the Parquet sink."""

from farebox.sources.tables import TABLE_NAMES, TABLES, SchemaMismatch, empty_table, load_tables, read_table

__all__ = ["TABLE_NAMES", "TABLES", "SchemaMismatch", "empty_table", "load_tables", "read_table"]
