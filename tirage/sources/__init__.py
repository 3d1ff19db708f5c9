"""Declared schemas and readers for the sales export and the dispatch record."""

from tirage.sources.tables import TABLE_NAMES, Tables, read_table

__all__ = ["TABLE_NAMES", "Tables", "read_table"]
