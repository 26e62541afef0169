"""Approximate queries against exact brute force, and the segment model against its own centres."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions import finite_number, lenient_int, month_key
from tidewater.plans import cases, sales, segments, trips


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def lower_quantile(values, p):
    """Smallest v with at least p * n values at or below it."""
    s = sorted(values)
    k = max(1, math.ceil(p * len(s)))
    return s[k - 1]


def test_distinct_customers_per_month(spark, root):
    got = {r.month_key: r.customers_estimate for r in sales.approx_customers_per_month(spark, root).collect()}
    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet")
    exact = {r.m: r.n for r in fact.groupBy(month_key("OrderDateKey").alias("m")).agg(
        F.countDistinct("CustomerKey").alias("n")).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        if n < 100:
            assert got[m] == n
        else:
            assert abs(got[m] - n) <= 0.05 * n


def test_distinct_patients_per_state(spark, root):
    got = {r.detectedstate: r.patients_estimate
           for r in cases.approx_distinct_patients_by_state(spark, root).collect()}
    recs = cases.records(spark.read.parquet(f"{root}/case_documents.parquet"))
    exact = {r.s: r.n for r in recs.groupBy(F.col("detectedstate").alias("s")).agg(
        F.countDistinct("patientnumber").alias("n")).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert got[s] == n if n < 100 else abs(got[s] - n) <= 0.05 * n


def test_trip_distance_quartiles(spark, root):
    got = {r.quantile: r.distance for r in trips.approx_trip_distance_quantiles(spark, root).collect()}
    raw = spark.read.parquet(f"{root}/taxi_trips_raw.parquet")
    values = [r[0] for r in trips.clean(raw).select(finite_number("trip_distance")).collect()]
    for p in (0.25, 0.5, 0.75):
        exact = lower_quantile(values, p)
        assert abs(got[p] - exact) <= 0.05 * abs(exact)


def test_sales_quantiles_per_month(spark, root):
    got = {r.month_key: (r.p50, r.p90) for r in sales.approx_sales_quantiles_per_month(spark, root).collect()}
    lines = sales.current_lines(spark.read.parquet(f"{root}/fact_internet_sales.parquet"))
    per_month = {}
    for r in lines.where(F.col("SalesAmount").isNotNull()).select(
            month_key("OrderDateKey").alias("m"), F.col("SalesAmount").cast("double").alias("a")).collect():
        per_month.setdefault(r.m, []).append(r.a)
    assert set(got) == set(per_month)
    for m, vals in per_month.items():
        for est, p in zip(got[m], (0.5, 0.9)):
            exact = lower_quantile(vals, p)
            assert abs(est - exact) <= 0.05 * abs(exact)


def test_case_age_median(spark, root):
    got = {r.detectedstate: (r.records, r.median_age)
           for r in cases.approx_case_age_median_by_state(spark, root).collect()}
    latest = cases.latest_records(spark.read.parquet(f"{root}/case_documents.parquet"))
    ages = {}
    for r in latest.select("detectedstate", F.coalesce(lenient_int("agebracket"), F.lit(-1)).alias("a")).collect():
        if r.a >= 0:
            ages.setdefault(r.detectedstate, []).append(r.a)
    assert set(got) == set(ages)
    for s, vals in ages.items():
        exact = lower_quantile(vals, 0.5)
        assert got[s][0] == len(vals)
        assert abs(got[s][1] - exact) <= max(0.05 * exact, 1)


def test_heavy_pickup_zones(spark, root):
    got = {r.PickupLocationId: r.trips_estimate for r in trips.approx_top_pickup_zones(spark, root).collect()}
    counts = {r.PickupLocationId: r.trips for r in trips.trip_pickup_zone_counts(spark, root).collect()}
    n = sum(counts.values())
    for zone, c in counts.items():
        if c >= 0.01 * n:
            assert zone in got and abs(got[zone] - c) <= 0.05 * c
        if c < 0.005 * n:
            assert zone not in got


def test_segments_assign_nearest_centre(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    feats = segments.customer_features(spark.read.parquet(f"{root}/fact_internet_sales.parquet"),
                                       spark.read.parquet(f"{root}/customer_staging.parquet"))
    out = segments.spend_segments(feats, k=4).toPandas()
    assert out["CustomerKey"].is_unique
    assert len(out) == feats.count()
    x = out[list(segments.FEATURES)].to_numpy(dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    centres = np.stack([z[out["segment"] == k].mean(axis=0) for k in sorted(out["segment"].unique())])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    labels = np.array(sorted(out["segment"].unique()))[nearest]
    assert (labels == out["segment"].to_numpy()).mean() > 0.98
