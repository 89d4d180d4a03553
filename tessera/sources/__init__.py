"""Table sources and sinks."""

from tessera.sources.tables import read_table, register_tables

__all__ = ["read_table", "register_tables"]
