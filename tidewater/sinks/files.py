"""Lake and catalog writers.

Writers never pick a parallelism silently: single-file outputs shuffle to one task
only after the upstream work has run in parallel, and partitioned outputs spread
each partition value over a bounded number of files with a deterministic salt, so a
hot value does not land in one giant task and a retried task writes the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import valid_month

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def write_csv(df: DataFrame, path: str, date_format: str | None = None,
              header: bool = True) -> None:
    """Overwrite ``path`` with header CSV; ``date_format`` applies to date columns."""
    writer = df.write.mode("overwrite").option("header", header)
    if date_format:
        writer = writer.option("dateFormat", date_format)
    writer.csv(path)


def write_csv_single(df: DataFrame, path: str, header: bool = False) -> None:
    """Overwrite ``path`` with exactly one headerless CSV file.

    An empty string is written as a quoted empty field and NULL as nothing. The final shuffle to one partition
    keeps every upstream stage parallel; only the file write is a single task.
    """
    (df.repartition(1).write.mode("overwrite")
       .option("header", header)
       .csv(path))


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Overwrite ``path`` with unpartitioned Parquet."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def _salted_layout(df: DataFrame, keys: list[str], files_per_key: int) -> DataFrame:
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_key))
    return df.repartition(*[F.col(k) for k in keys], salt)


def write_parquet_partitioned(df: DataFrame, path: str, key: str | list[str],
                              files_per_key: int | None = None, compression: str = "snappy",
                              dynamic: bool = False) -> None:
    """Overwrite Parquet with one directory per value of ``key``.

    By default Spark rebalances the rows by key while the job runs, so small values get
    one file each and those holding a large share of the rows are split over
    several tasks and files. With ``files_per_key`` rows are instead hashed on the
    key plus a salt, giving each directory up to that many files. With ``dynamic``
    only the directories present in ``df`` are replaced; otherwise the whole output
    is. NULL keys land in Spark's default partition directory.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = _salted_layout(df, keys, files_per_key) if files_per_key else df.hint("rebalance", *keys)
    writer = out.write.mode("overwrite").option("compression", compression).partitionBy(*keys)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, key: str | list[str],
                       files_per_key: int | None = None) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for.

    Spark writes the new files to a staging folder and swaps each partition in at
    job commit, so a failed job leaves every partition as it was.
    """
    write_parquet_partitioned(df, path, key, files_per_key=files_per_key, dynamic=True)


def write_month(df: DataFrame, root: str, month: str, folder: str = "load_month") -> str:
    """Replace one month's single-file output under ``root``; other months stay as they are.

    The month gets its own folder ``<root>/<folder>=<month>``, written with dynamic
    partition overwrite: Spark stages the file and moves the folder into place at
    job commit, so a half-written month is never visible and no other month is
    touched. Returns the folder written.
    """
    month = valid_month(month)
    out = df.withColumn(folder, F.lit(month))
    (out.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(folder).parquet(root))
    return f"{root.rstrip('/')}/{folder}={month}"


def complete_folders(spark: SparkSession, root: str, folder: str) -> list[str]:
    """Values of the ``<root>/<folder>=<value>`` folders that hold committed data files.

    Folders written by dynamic partition overwrite only appear at job commit, so a
    folder holding a data file is complete.
    """
    pattern = f"{root.rstrip('/')}/{folder}=*/*.parquet"
    try:
        rows = (spark.read.format("binaryFile").load(pattern)
                .select(F.regexp_extract("path", rf"{folder}=([^/]+)/[^/]+$", 1).alias("v"))
                .distinct().collect())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted(r.v for r in rows)


def replace_table(spark: SparkSession, df: DataFrame, name: str,
                  location: str | None = None) -> DataFrame:
    """Drop the catalog table ``name`` if present and recreate it from ``df``.

    With ``location`` the table is external and its files live there, so a stale
    folder left behind by another session's managed table cannot block the load.
    """
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a table identifier: {name!r}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)
