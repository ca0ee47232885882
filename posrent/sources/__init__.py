"""Reading the source tables by their declared schemas, and writing versioned state."""

from posrent.sources.schemas import LEASE_COLUMNS, TABLE_SCHEMAS
from posrent.sources.tables import LeaseTables, SchemaMismatch, conform, read_table

__all__ = ["LEASE_COLUMNS", "TABLE_SCHEMAS", "LeaseTables", "SchemaMismatch", "conform", "read_table"]
