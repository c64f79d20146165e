"""Table sources and sinks: declared schemas, reads, writes, updates and streams."""

from tripweave.sources.schemas import LEG_SCHEMA, SCHEMAS, SCORE_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA
from tripweave.sources.tables import (read_stored, read_table, table_location, update_table, update_where,
                                      write_table)

__all__ = [
    "LEG_SCHEMA", "SCHEMAS", "SCORE_SCHEMA", "TRIP_SCHEMA", "ZONE_SCHEMA",
    "read_stored", "read_table", "table_location", "update_table", "update_where", "write_table",
]
