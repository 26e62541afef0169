"""Warehouse reads over JDBC.

A whole-table read is split into ``num_partitions`` range queries on a numeric
column so executors read in parallel; a query read is wrapped as a derived table so
it can be partitioned the same way.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a whole warehouse table, in parallel ranges when a partition column is given."""
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column,
                           lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=props)


def scan_jdbc_query(spark: SparkSession, url: str, sql: str,
                    properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read the result of a query the warehouse evaluates."""
    if partition_column is None:
        reader = spark.read.format("jdbc").option("url", url).option("query", sql)
        for k, v in dict(properties or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    return scan_jdbc_table(spark, url, f"({sql}) src", properties, partition_column,
                           lower_bound, upper_bound, num_partitions)
