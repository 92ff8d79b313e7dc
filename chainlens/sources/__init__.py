"""Table sources: declared schemas, readers and file listings."""

from chainlens.sources.tables import FOREIGN_KEYS, TABLES, read_table, table_path

__all__ = ["FOREIGN_KEYS", "TABLES", "read_table", "table_path"]
