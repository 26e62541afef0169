"""Warehouse writes over JDBC, and conforming rows to a target's column definitions.

JDBC writes commit per partition, so ``num_partitions`` bounds both the parallel
connections and the size of what a failure can leave behind.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _writer(df: DataFrame, num_partitions: int | None, batch_size: int):
    # A shuffle to the connection count keeps every upstream stage at full
    # parallelism; coalesce would shrink the upstream scan to that many tasks.
    out = df.repartition(num_partitions) if num_partitions else df
    return out.write.option("batchsize", str(batch_size))


def varchar_columns(limits: Mapping[str, int]) -> str:
    """``createTableColumnTypes`` text declaring each limited column as ``VARCHAR(n)``."""
    return ", ".join(f"{name} VARCHAR({n})" for name, n in limits.items())


def write_jdbc_overwrite(df: DataFrame, url: str, table: str,
                         properties: Mapping[str, str] | None = None,
                         truncate: bool = True, num_partitions: int | None = 8,
                         batch_size: int = 10000,
                         text_limits: Mapping[str, int] | None = None) -> None:
    """Fully reload a warehouse table; ``truncate`` keeps the target's column definitions.

    ``text_limits`` declares text columns as ``VARCHAR(n)`` when the table has to be
    created; an existing table keeps its own definitions.
    """
    writer = _writer(df, num_partitions, batch_size).option("truncate", str(truncate).lower())
    if text_limits:
        writer = writer.option("createTableColumnTypes", varchar_columns(text_limits))
    writer.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def write_jdbc_append(df: DataFrame, url: str, table: str,
                      properties: Mapping[str, str] | None = None,
                      num_partitions: int | None = 8, batch_size: int = 10000) -> None:
    """Append rows to a warehouse table; running it twice appends the rows twice."""
    (_writer(df, num_partitions, batch_size)
        .jdbc(url, table, mode="append", properties=dict(properties or {})))


def conform_schema(df: DataFrame, columns: Sequence[tuple[str, str]],
                   renames: Mapping[str, str] | None = None) -> DataFrame:
    """Select, rename and cast ``df`` to a target's ordered ``(name, type)`` columns.

    ``renames`` maps target names to source names where they differ.
    """
    renames = dict(renames or {})
    return df.select(*[F.col(renames.get(name, name)).cast(dtype).alias(name)
                       for name, dtype in columns])


def length_violations(df: DataFrame, key: str, limits: Mapping[str, int]) -> DataFrame:
    """One row per (row, column) whose text is longer than the column's limit.

    Lengths count Unicode code points, spaces included; NULL is never too long.
    Runs as a single narrow pass: each row yields an array of its findings, which
    is exploded, so no shuffle is needed.
    """
    findings: list[Column] = []
    for name, limit in limits.items():
        n = F.length(F.col(name))
        findings.append(F.when(n > limit, F.struct(F.lit(name).alias("column_name"),
                                                   n.cast("int").alias("text_length"),
                                                   F.lit(limit).cast("int").alias("max_length"))))
    arr = F.filter(F.array(*findings), lambda x: x.isNotNull())
    return (df.select(F.col(key), F.explode(arr).alias("f"))
              .select(key, "f.column_name", "f.text_length", "f.max_length"))
