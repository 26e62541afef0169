"""Ordinary least squares of one variable, from mergeable moments in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_fit(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """One row ``n, intercept, slope, r2`` for ``y = intercept + slope * x``.

    Uses Spark's numerically stable co-moment aggregates. For a least-squares line
    with intercept, r2 equals the squared correlation. Everything but ``n`` is NULL
    when fewer than two points are given or ``x`` has no spread.
    """
    pts = df.select(x.alias("x"), y.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    m = pts.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                F.var_samp("x").alias("vx"), F.covar_samp("x", "y").alias("cxy"),
                F.corr("x", "y").alias("r"), F.var_samp("y").alias("vy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, F.col("r") * F.col("r"))
    return m.select(F.col("n").cast("bigint").alias("n"),
                    F.when(ok, F.col("my") - slope * F.col("mx")).cast("double").alias("intercept"),
                    F.when(ok, slope).cast("double").alias("slope"),
                    F.when(ok, r2).cast("double").alias("r2"))
