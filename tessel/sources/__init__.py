"""Declared schemas and readers for the input tables."""

from tessel.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
