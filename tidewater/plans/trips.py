"""Taxi-trip profiling, cleaning and reports over the raw text extract.

Every raw column is text. Numbers are read with :func:`finite_number` (trimmed,
finite decimal notation only, else NULL) and times with
:func:`parse_local_timestamp`, so dirty values never fail a job, whatever the
session's ANSI setting.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import finite_number, parse_local_timestamp
from tidewater.operators.aggregates import cleaning_funnel, profile_columns
from tidewater.operators.approx import approx_quantiles, heavy_hitters
from tidewater.operators.dedup import copies_of_rows
from tidewater.operators.filters import positive_numbers, rename_ignoring_case
from tidewater.operators.fit import linear_fit
from tidewater.session import fresh_dir
from tidewater.sinks.files import write_csv, write_parquet
from tidewater.sources.files import read_table, scan_csv

LOG = logging.getLogger(__name__)
RAW = "taxi_trips_raw"
ZONE_RENAMES = {"PULocationID": "PickupLocationId", "DOLocationID": "DropLocationId"}
PERIOD_START = "2020-01-01 00:00:00"
PERIOD_END = "2021-01-01 00:00:00"


def has_vendor() -> Column:
    return F.col("VendorID").isNotNull()


def positive_counts() -> Column:
    return positive_numbers(["passenger_count", "trip_distance"])


def located() -> Column:
    return F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()


CLEANING_RULES = (("vendor", has_vendor), ("positive", positive_counts), ("located", located))


def keep_clean(raw: DataFrame) -> DataFrame:
    """Rows with a vendor, positive passengers and distance, and both zones; text unchanged."""
    cond = None
    for _, rule in CLEANING_RULES:
        cond = rule() if cond is None else cond & rule()
    return raw.where(cond)


def clean(raw: DataFrame) -> DataFrame:
    """Cleaned trips with the zone columns renamed."""
    return rename_ignoring_case(keep_clean(raw), ZONE_RENAMES)


def funnel(raw: DataFrame) -> DataFrame:
    """Rows after each cumulative cleaning rule, in one scan."""
    return cleaning_funnel(raw, [(name, rule()) for name, rule in CLEANING_RULES])


def export_clean_trips(raw: DataFrame, out_root: str) -> dict[str, int]:
    """Write cleaned trips as Parquet and header CSV under ``out_root``; return funnel counts.

    The funnel is observed while the Parquet export scans the input, so the raw
    rows are read once for both; the CSV export then reads the Parquet copy
    instead of cleaning again. ``out_root`` must not lie inside the input folder.
    """
    obs = Observation("trip_funnel")
    cum = None
    metrics = [F.count(F.lit(1)).alias("raw")]
    for name, rule in CLEANING_RULES:
        cum = F.coalesce(rule(), F.lit(False)) if cum is None else cum & F.coalesce(rule(), F.lit(False))
        metrics.append(F.count_if(cum).alias(name))
    observed = raw.observe(obs, *metrics)
    parquet_path = f"{out_root.rstrip('/')}/trips.parquet"
    write_parquet(clean(observed), parquet_path)
    spark = raw.sparkSession
    write_csv(spark.read.parquet(parquet_path), f"{out_root.rstrip('/')}/trips.csv")
    # The optimizer removes the observed node from a plan that it proves empty.
    counts = {k: int(v) for k, v in obs.get.items()} or {r.step: int(r.rows) for r in funnel(raw).collect()}
    LOG.info("trips left after each cleaning rule: %s", counts)
    return counts


def clean_trips(spark: SparkSession, root: str, out_root: str | None = None, csv: str | None = None) -> DataFrame:
    """Clean raw trips, export them as CSV and Parquet, and return the exported rows.

    ``csv`` names header CSV files to read instead of the raw trips table. The rows left
    after each rule are logged.
    """
    out_root = out_root or fresh_dir(spark, "clean_trips")
    export_clean_trips(scan_csv(spark, csv) if csv else read_table(spark, root, RAW), out_root)
    return spark.read.parquet(f"{out_root}/trips.parquet")


def trip_cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after each cleaning rule, computed together in one table."""
    return funnel(read_table(spark, root, RAW)).select(
        F.col("step_no").cast("int"), "step", "rows", "dropped")


def trip_profile_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed count, mean, sample deviation, min and max of passengers and distance."""
    raw = read_table(spark, root, RAW).where(has_vendor())
    return profile_columns(raw, {"passenger_count": finite_number("passenger_count"),
                                 "trip_distance": finite_number("trip_distance")})


def trip_profile_lexical(spark: SparkSession, root: str) -> DataFrame:
    """Spark's ``describe`` on the text columns of trips with a vendor, as first profiled.

    Statistics are strings; min and max compare text, so '10' sorts before '9'.
    """
    return read_table(spark, root, RAW).where(has_vendor()).describe("passenger_count",
                                                                      "trip_distance")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean(read_table(spark, root, RAW))


def trip_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Trips, distance and mean fare per pickup and drop-off zone pair."""
    return _clean(spark, root).groupBy("PickupLocationId", "DropLocationId").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(finite_number("trip_distance")).alias("total_distance"),
        F.avg(finite_number("fare_amount")).alias("avg_fare"))


def trip_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Trips, passengers and distance per pickup date and hour."""
    t = _clean(spark, root).withColumn("ts", parse_local_timestamp("tpep_pickup_datetime"))
    return t.where(F.col("ts").isNotNull()).groupBy(
        F.to_date("ts").alias("pickup_date"), F.hour("ts").cast("int").alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("trips"),
          F.sum(finite_number("passenger_count")).alias("passengers"),
          F.sum(finite_number("trip_distance")).alias("distance"))


def trip_vendor_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips, revenue and mean distance per vendor."""
    t = _clean(spark, root).withColumn("ts", parse_local_timestamp("tpep_pickup_datetime"))
    return t.where(F.col("ts").isNotNull()).groupBy(
        "VendorID", F.to_date("ts").alias("pickup_date")
    ).agg(F.count(F.lit(1)).alias("trips"),
          F.sum(finite_number("total_amount")).alias("revenue"),
          F.avg(finite_number("trip_distance")).alias("avg_distance"))


def trip_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows occurring more than once, with their copy count."""
    return copies_of_rows(read_table(spark, root, RAW))


def out_of_range_reason(start: str = PERIOD_START, end: str = PERIOD_END) -> Column:
    """First failing check of a raw trip's times, or NULL when they are fine."""
    pu = parse_local_timestamp("tpep_pickup_datetime")
    do = parse_local_timestamp("tpep_dropoff_datetime")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return (F.when(pu.isNull() | do.isNull(), "unparseable")
             .when((pu < lo) | (pu >= hi), "outside_period")
             .when(do < pu, "negative_duration"))


def trip_out_of_range_times(spark: SparkSession, root: str, start: str = PERIOD_START,
                            end: str = PERIOD_END) -> DataFrame:
    """Raw trips with unreadable times, a pickup outside the period, or a negative duration."""
    raw = read_table(spark, root, RAW)
    return raw.withColumn("reason", out_of_range_reason(start, end)).where(F.col("reason").isNotNull())


def trip_pickup_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact trips and share of all cleaned trips per pickup zone."""
    counts = _clean(spark, root).groupBy("PickupLocationId").agg(F.count(F.lit(1)).alias("trips"))
    total = counts.agg(F.sum("trips")).scalar()
    return counts.select("PickupLocationId", "trips",
                         (F.col("trips") / total).cast("double").alias("share"))


def approx_trip_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of trip distance over cleaned trips, one row per quantile."""
    probs = [0.25, 0.5, 0.75]
    q = approx_quantiles(_clean(spark, root), [], finite_number("trip_distance"), probs,
                         ["q25", "q50", "q75"])
    rows = F.array(*[F.struct(F.lit(p).alias("quantile"), F.col(n).alias("distance"))
                     for p, n in zip(probs, ["q25", "q50", "q75"])])
    return q.select(F.inline(rows))


def approx_top_pickup_zones(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``min_share`` of cleaned trips, with their counts."""
    hh = heavy_hitters(_clean(spark, root), "PickupLocationId", min_share, "trips")
    return hh.select("PickupLocationId", F.col("trips").cast("double").alias("trips_estimate"))


def trip_fare_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of fare against distance over cleaned trips with a readable fare."""
    t = _clean(spark, root)
    return linear_fit(t, finite_number("trip_distance"), finite_number("fare_amount"))


def trip_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trips, fares, tips and tip share per payment type and pickup month.

    Trips whose pickup time does not parse are left out; amounts that are not
    numbers are left out of the sums; the tip share is NULL when fares sum to 0.
    """
    t = _clean(spark, root).withColumn("ts", parse_local_timestamp("tpep_pickup_datetime"))
    g = t.where(F.col("ts").isNotNull()).groupBy(
        "payment_type", F.date_format("ts", "yyyyMM").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trips"),
          F.sum(finite_number("fare_amount")).alias("fare_total"),
          F.sum(finite_number("tip_amount")).alias("tip_total"))
    share = F.when(F.col("fare_total") != 0, F.col("tip_total") / F.col("fare_total"))
    return g.select("payment_type", "pickup_month", "trips", "fare_total", "tip_total",
                    share.alias("tip_share"))


def fleet_peaks(trips: DataFrame) -> DataFrame:
    """Each vendor's greatest number of trips under way on a day, and when it was first reached.

    ``trips`` are cleaned trips. Pickups and drop-offs are counted per vendor and second. A day is
    counted by itself, starting from the trips that were under way at midnight, so no
    task passes over a vendor's whole history. Trips whose times don't parse or don't run forward are left out.
    """
    times = trips.select("VendorID", parse_local_timestamp("tpep_pickup_datetime").alias("start"),
                         parse_local_timestamp("tpep_dropoff_datetime").alias("end")).where("end > start")
    changes = times.select("VendorID", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended")))))
    seconds = changes.groupBy("VendorID", F.to_date("at").alias("day"), "at").agg(
        F.sum("started").alias("started"), F.sum(F.col("started") - F.col("ended")).alias("change"))
    # One row per vendor and day.
    earlier = Window.partitionBy("VendorID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    nights = seconds.groupBy("VendorID", "day").agg(F.sum("change").alias("change")).select(
        "VendorID", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("overnight"))
    so_far = Window.partitionBy("VendorID", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    under_way = seconds.withColumn("so_far", F.sum("change").over(so_far)).where("started > 0")
    day = under_way.groupBy("VendorID", "day").agg(
        F.sum("started").alias("trips"), F.max("so_far").alias("most"), F.min_by("at", F.struct(-F.col("so_far"), "at")).alias("peak_at"))
    return day.join(nights, ["VendorID", "day"]).select(
        "VendorID", F.col("day").alias("pickup_date"), "trips", (F.col("most") + F.col("overnight")).alias("peak_trips"), "peak_at")


def trip_fleet_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak of the trips under way per vendor."""
    return fleet_peaks(_clean(spark, root))
