"""Readers at the input edge: lake files, catalog tables, JDBC and HTTP feeds."""

from tidewater.sources.files import (
    read_table,
    scan_csv,
    scan_json_multiline,
    scan_month,
    scan_parquet,
    scan_table,
    sql_over_views,
)
from tidewater.sources.http import fetch_pages, http_get, raise_for_status, recorded_attempts
from tidewater.sources.jdbc import scan_jdbc_query, scan_jdbc_table

__all__ = [
    "fetch_pages",
    "http_get",
    "raise_for_status",
    "read_table",
    "recorded_attempts",
    "scan_csv",
    "scan_jdbc_query",
    "scan_jdbc_table",
    "scan_json_multiline",
    "scan_month",
    "scan_parquet",
    "scan_table",
    "sql_over_views",
]
