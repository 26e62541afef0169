"""Rows that succeed one another: the version valid at a moment, and each version beside the one before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions_as_of(moments: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """The version of ``key`` valid at each distinct moment: columns ``key``, ``at`` and ``version``.

    That is the row of ``versions`` with the greatest ``since`` not after ``at`` or, if none is
    that early, the one with the smallest; ``version`` is a struct of its columns other than
    ``key``. Rows of ``versions`` equal in key and ``since`` must be copies. Moments with a NULL
    key or time, or whose key has no version, give no row.

    Work is cut by key and day: within a day moments and versions are put in order, and
    from day to day only the day's last version is handed on. So neither a key with very many
    moments nor one with very many versions is sorted in one task.
    """
    asked = moments.select(key, at).where(F.col(key).isNotNull() & F.col(at).isNotNull()).distinct()
    version = F.struct(*[c for c in versions.columns if c != key])
    known = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        key, F.col(since).alias(at), version.alias("version"))
    none = F.lit(None).cast(known.schema["version"].dataType)

    days = (known.groupBy(key, F.to_date(at).alias("day"))
            .agg(F.min_by("version", at).alias("oldest"), F.max_by("version", at).alias("newest"))
            .unionByName(asked.select(key, F.to_date(at).alias("day")).distinct(), allowMissingColumns=True)
            .groupBy(key, "day").agg(F.first("oldest", True).alias("oldest"), F.first("newest", True).alias("newest")))
    by_day = Window.partitionBy(key).orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    after = by_day.rowsBetween(0, Window.unboundedFollowing)
    # Nothing came before a key's first version, so there the next one counts.
    carried = days.select(key, "day", F.coalesce(F.last("newest", True).over(before), F.first("oldest", True).over(after)).alias("carried"))

    both = known.withColumn("asked", F.lit(False)).unionByName(
        asked.select(key, at, none.alias("version"), F.lit(True).alias("asked")))
    in_day = Window.partitionBy(key, "day").orderBy(at, "asked").rowsBetween(Window.unboundedPreceding, 0)
    found = (both.withColumn("day", F.to_date(at)).withColumn("found", F.last("version", True).over(in_day))
             .where("asked").select(key, "day", at, "found"))
    return (found.join(carried, [key, "day"]).select(key, at, F.coalesce("found", "carried").alias("version"))
            .where(F.col("version").isNotNull()))


def with_previous(versions: DataFrame, keys: Sequence[str], since: str) -> DataFrame:
    """Each version of a key once, with the row before it in ``previous`` (a struct, NULL for a key's first).

    Rows equal in ``keys`` and ``since`` must be copies; one of them stays. One shuffle and one sort.
    """
    in_order = Window.partitionBy(*keys).orderBy(since)
    row = F.struct(*versions.columns)
    # Of several copies the first stays: what comes before it is the version before, or a copy of that.
    return (versions.withColumn("previous", F.lag(row).over(in_order))
            .where(F.col("previous").isNull() | ~F.col(f"previous.{since}").eqNullSafe(F.col(since))))
