"""Writers at the output edge: lake files, catalog tables and JDBC."""

from tidewater.sinks.files import (
    complete_folders,
    replace_partitions,
    replace_table,
    write_csv,
    write_csv_single,
    write_month,
    write_parquet,
    write_parquet_partitioned,
)
from tidewater.sinks.jdbc import conform_schema, write_jdbc_append, write_jdbc_overwrite

__all__ = [
    "complete_folders",
    "conform_schema",
    "replace_partitions",
    "replace_table",
    "write_csv",
    "write_csv_single",
    "write_jdbc_append",
    "write_jdbc_overwrite",
    "write_month",
    "write_parquet",
    "write_parquet_partitioned",
]
