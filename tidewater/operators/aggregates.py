"""Grouped sums, profiles and cleaning funnels, each computed in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys: Sequence[Column | str], measure: str,
              alias: str = "total") -> DataFrame:
    """Sum ``measure`` per ``keys``; NULL keys form their own groups, an all-NULL sum is NULL."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(alias))


def count_rows(df: DataFrame) -> DataFrame:
    """One-row table with the row count."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def cleaning_funnel(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows left after each cumulative rule, in one scan.

    ``rules`` is an ordered list of ``(step name, predicate)``; a row survives step
    k when it satisfies predicates 1..k (a NULL predicate counts as failed). The
    first output row is the raw count. Columns: ``step_no``, ``step``, ``rows``,
    ``dropped`` (previous step's rows minus this step's).
    """
    cumulative: list[Column] = []
    acc: Column | None = None
    for _, pred in rules:
        p = F.coalesce(pred, F.lit(False))
        acc = p if acc is None else (acc & p)
        cumulative.append(acc)
    counts = [F.count(F.lit(1)).alias("c0")] + [
        F.count_if(c).alias(f"c{i + 1}") for i, c in enumerate(cumulative)]
    names = ["raw"] + [name for name, _ in rules]
    totals = df.agg(*counts)
    steps = F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                 F.col(f"c{i}").alias("rows"),
                 (F.col(f"c{i - 1}") - F.col(f"c{i}") if i else F.lit(0).cast("bigint"))
                 .alias("dropped"))
        for i, name in enumerate(names)])
    return totals.select(F.inline(steps))


def profile_columns(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per measure, in one scan.

    ``measures`` maps an output name to a numeric Column; NULL values are left out.
    The output has one row per measure: ``measure, n, mean, stddev, min, max``.
    """
    aggs = []
    for i, (_, c) in enumerate(measures.items()):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"),
                 F.stddev_samp(c).alias(f"sd{i}"), F.min(c).alias(f"min{i}"),
                 F.max(c).alias(f"max{i}")]
    rows = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"n{i}").alias("n"),
                 F.col(f"mean{i}").cast("double").alias("mean"),
                 F.col(f"sd{i}").cast("double").alias("stddev"),
                 F.col(f"min{i}").cast("double").alias("min"),
                 F.col(f"max{i}").cast("double").alias("max"))
        for i, name in enumerate(measures)])
    return df.agg(*aggs).select(F.inline(rows))
