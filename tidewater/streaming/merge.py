"""Idempotent merges of micro-batches into partitioned lake tables.

Structured Streaming replays a micro-batch after a failure with the same batch id,
so every merge here is written to give the same table whether a batch is applied
once or twice. A merge reads only the partitions the batch touches, computes their
new content and swaps the partitions in with dynamic partition overwrite, which leaves the
old files in place until all new ones are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.dedup import latest_per_key
from tidewater.session import checkpoint_root
from tidewater.sinks.files import replace_partitions


def _exists(df_reader, path: str) -> bool:
    try:
        df_reader.format("binaryFile").load(f"{path.rstrip('/')}/*/*.parquet").limit(1).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def _among(partition_col: str, values: Sequence[object]) -> Column:
    """Whether a row is in one of the listed partitions; None stands for Spark's default partition."""
    listed = F.coalesce(F.col(partition_col).isin([v for v in values if v is not None]), F.lit(False))
    return listed | F.col(partition_col).isNull() if None in values else listed


def read_partitions(batch: DataFrame, target: str, schema: StructType, partition_col: str,
                    values: Sequence[object]) -> DataFrame | None:
    """Rows of ``target`` in the listed partitions, or None when the table is empty."""
    spark = batch.sparkSession
    if not values or not _exists(spark.read, target):
        return None
    return spark.read.schema(schema).parquet(target).where(_among(partition_col, values))


def _touched(df: DataFrame, partition_col: str) -> list[object]:
    # Partition values of one batch: bounded by the table's partitioning (months, buckets).
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def upsert_latest(batch: DataFrame, target: str, keys: Sequence[str], order: Sequence[Column],
                  partition_col: str, find_moved: bool = True) -> None:
    """Merge ``batch`` into ``target`` keeping, per ``keys``, the first row by ``order``.

    With ``find_moved`` a key whose stored row sits in a partition the batch does
    not touch is still found: the key columns of all other partitions are semi-joined
    with the batch's keys (a scan of a few columns, whose cost grows with the
    table). Turn it off when a key never changes partition.
    """
    spark = batch.sparkSession
    parts = set(_touched(batch, partition_col))
    if find_moved and _exists(spark.read, target):
        others = spark.read.schema(batch.schema).parquet(target).where(~_among(partition_col, list(parts)))
        parts |= set(_touched(others.join(batch.select(*keys), list(keys), "left_semi"), partition_col))
    values = sorted(parts, key=str)
    existing = read_partitions(batch, target, batch.schema, partition_col, values)
    merged = latest_per_key(batch if existing is None else existing.unionByName(batch), keys, order)
    written = Observation()
    found = [F.count(F.lit(1)).alias("rows")] + [F.max(F.col(partition_col).eqNullSafe(F.lit(v))).alias(f"p{k}") for k, v in enumerate(values)]
    replace_partitions(merged.observe(written, *found), target, partition_col)
    # A partition whose last row has moved away isn't among the rows written, so it is emptied apart.
    for k, value in enumerate(values if existing is not None else []):
        if not written.get[f"p{k}"]:
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            batch.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{partition_col}={folder}")


def replace_groups(batch: DataFrame, target: str, group_cols: Sequence[str],
                   partition_col: str) -> None:
    """Replace, in ``target``, the rows of every group that ``batch`` holds.

    Groups are compared with NULL equal to NULL; all other rows of the touched
    partitions are kept as they are.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    parts = _touched(batch, partition_col)
    existing = read_partitions(batch, target, batch.schema, partition_col, parts)
    if existing is None:
        merged = batch
    else:
        right = batch.select(*[F.col(c).alias(f"_b_{c}") for c in group_cols])
        cond = None
        for c in group_cols:
            e = existing[c].eqNullSafe(right[f"_b_{c}"])
            cond = e if cond is None else cond & e
        kept = existing.join(right, cond, "left_anti")
        merged = kept.unionByName(batch)
    replace_partitions(merged.checkpoint(eager=True), target, partition_col)
