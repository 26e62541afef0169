"""Row filters, renames and limits used by the jobs, as ``DataFrame -> DataFrame`` steps.

Every filter is a built-in predicate, so Catalyst merges consecutive filters and
pushes the ones on bare columns (NULL checks, ranges, equality) to the Parquet scan.
A NULL predicate drops the row, as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import month_key_prefix_filter
from tidewater.functions.numbers import finite_number


def keep_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every listed column is set (an empty string counts as set)."""
    cond = None
    for c in cols:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return df.where(cond)


def positive_numbers(cols: Sequence[str], truncate: bool = False) -> Column:
    """All listed text columns read as finite numbers above 0.

    With ``truncate`` the numbers are cut to whole units first, so '0.5' fails: the
    rule text-to-integer comparisons follow when strings are compared with 0
    without ANSI mode.
    """
    cond = None
    for c in cols:
        v = finite_number(c)
        e = (F.floor(v) if truncate else v) > 0
        cond = e if cond is None else cond & e
    return cond


def keep_positive(df: DataFrame, cols: Sequence[str], truncate: bool = False) -> DataFrame:
    """Rows whose listed text columns read as numbers above 0 (see :func:`positive_numbers`)."""
    return df.where(positive_numbers(cols, truncate))


def keep_at_least_rounded(df: DataFrame, col: str, bound: int) -> DataFrame:
    """Rows whose value rounded half-up to whole units is at least ``bound``; NULL fails."""
    return df.where(F.round(F.col(col), 0) >= bound)


def keep_codes(df: DataFrame, col: str, codes: Sequence[str]) -> DataFrame:
    """Rows whose code is exactly one of ``codes`` (case and spaces matter; NULL fails)."""
    return df.where(F.col(col).isin(list(codes)))


def keep_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``."""
    return df.where(F.col(col).between(lo, hi))


def keep_order_month(df: DataFrame, day_key: str, month: str) -> DataFrame:
    """Rows whose integer day key, as text, starts with ``month`` (pushed to the scan)."""
    return df.where(month_key_prefix_filter(day_key, month))


def rename_ignoring_case(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns whose name matches a key of ``renames`` in any letter case.

    A key that matches no column is ignored, as Spark's own rename does.
    """
    wanted = {k.lower(): v for k, v in renames.items()}
    return df.select(*[F.col(f"`{c}`").alias(wanted.get(c.lower(), c)) for c in df.columns])


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` rows; repeatable when ``order_by`` names a unique key.

    With an order Spark takes the top ``n`` of every partition and merges them, so
    no task sorts the whole table.
    """
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
