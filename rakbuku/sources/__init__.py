"""Table sources with explicit schemas, sinks and shared work folders."""

from rakbuku.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
