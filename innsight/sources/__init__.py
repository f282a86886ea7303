"""Readers and writers for the lodging tables."""

from innsight.sources.tables import load_table, read_table

__all__ = ["load_table", "read_table"]
