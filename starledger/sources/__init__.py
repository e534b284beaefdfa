"""Readers and writers: declared-schema source tables, CSV staging files,
JDBC tables and the warehouse's stored tables."""

from starledger.sources.csv import csv_scan, csv_sink
from starledger.sources.tables import (
    MissingColumnError,
    SourceTables,
    conform,
    preview_source_rows,
    read_source,
)
from starledger.sources.warehouse import (
    load_fact_with_fallback,
    scan_first_available,
    warehouse_scan,
    warehouse_write,
)

__all__ = [
    "MissingColumnError", "SourceTables", "conform", "csv_scan", "csv_sink",
     "load_fact_with_fallback",
    "preview_source_rows", "read_source", "scan_first_available", "warehouse_scan",
    "warehouse_write",
]
