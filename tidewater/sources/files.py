"""Lake and catalog readers.

All readers are lazy: filters and projections applied later reach the Parquet scan
as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.dates import valid_month


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory (schema from the footers)."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the lake table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_month(spark: SparkSession, source: str, month: str,
               column: str = "LoadMonth") -> DataFrame:
    """Read only one month's fact file.

    ``source`` is either a path template holding ``{month}`` (one file per month,
    as monthly landing folders are usually named) or a table path with a ``column``
    that names the file month; then the equality filter prunes partitions, or row
    groups through Parquet statistics, before any row is decoded.
    """
    month = valid_month(month)
    if "{month}" in source:
        return spark.read.parquet(source.format(month=month))
    return spark.read.parquet(source).where(F.col(column) == int(month))


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read header CSV files with every column as text (no inference pass)."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_json_multiline(spark: SparkSession, path: str,
                        schema: StructType | None = None) -> DataFrame:
    """Read whole-file JSON documents; pass ``schema`` to skip the inference job.

    A whole-file document cannot be split, so each file is one task: the file count,
    not the byte count, sets the parallelism of this scan.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(name)


def sql_over_views(spark: SparkSession, sql: str, views: Mapping[str, DataFrame],
                   args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``views`` as temporary views and run ``sql`` over them.

    Values are passed as named parameters (``:name`` in the text), never spliced
    into the SQL string.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
