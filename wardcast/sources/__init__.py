"""Readers and writers for the planning tables."""

from wardcast.sources.tables import SCHEMAS, read_csv_set, read_table, schema_of
from wardcast.sources.sheets import read_sheets
from wardcast.sources.sinks import publish_bundle, read_bundle, read_published, write_bundle, write_table

__all__ = [
    "SCHEMAS",
    "publish_bundle",
    "read_bundle",
    "read_csv_set",
    "read_published",
    "read_sheets",
    "read_table",
    "schema_of",
    "write_bundle",
    "write_table",
]
