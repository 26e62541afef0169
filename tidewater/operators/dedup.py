"""Version selection and duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (put the newest first).

    One shuffle on the keys; Spark's window group limit keeps only each map task's
    best row per key before the shuffle, so repeated versions never cross the
    network. Key groups are small (a handful of versions), so no task holds a large
    group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1).drop("_version_rank"))


def copies_of_rows(df: DataFrame, columns: Sequence[str] | None = None,
                   min_copies: int = 2, count_name: str = "copies") -> DataFrame:
    """Distinct rows occurring at least ``min_copies`` times, with their count.

    Grouping treats NULL as equal to NULL and an empty string as different from
    NULL. The count is partially aggregated before the shuffle, so a row repeated
    very often costs one partial count per map task.
    """
    cols = list(columns or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) >= min_copies))
