"""Declared schemas and readers for the HR extract logs."""

from plantilla.sources.schemas import SOURCE_SCHEMAS, SOURCE_KEYS, EXTRACT_LOGS
from plantilla.sources.extracts import SourceTables, read_source, latest_state, distinct_rows

__all__ = [
    "SOURCE_SCHEMAS",
    "SOURCE_KEYS",
    "EXTRACT_LOGS",
    "SourceTables",
    "read_source",
    "latest_state",
    "distinct_rows",
]
