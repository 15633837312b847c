"""Readers and writers: landed feed tables, raw archive, REST, CSV, JDBC."""

from tallyhall.sources.tables import InputTables

__all__ = ["InputTables"]
