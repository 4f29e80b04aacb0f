"""Typed scans, catalog tables and sinks."""

from meterlens.sources.catalog import (
    create_database, delimited_table, json_table, load_into_table, recreate_table, sql_over_view,
)
from meterlens.sources.files import (
    csv_scan_inferred, csv_scan_typed, parquet_sink, read_table, write_csv,
)

__all__ = [
    "create_database", "delimited_table", "json_table", "load_into_table", "recreate_table",
    "sql_over_view", "csv_scan_inferred", "csv_scan_typed", "parquet_sink", "read_table",
    "write_csv",
]
