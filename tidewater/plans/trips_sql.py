"""DuckDB SQL stating what each trip job returns, over ``taxi_trips_raw``."""


def _num(col: str) -> str:
    """Trimmed text as a double when it is a finite decimal number, else NULL."""
    return (f"(CASE WHEN regexp_matches(trim({col}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)")


def _ts(col: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp, else NULL."""
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


VENDOR = "VendorID IS NOT NULL"
POSITIVE = f"{_num('passenger_count')} > 0 AND {_num('trip_distance')} > 0"
LOCATED = "PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"
KEEP = f"{VENDOR} AND {POSITIVE} AND {LOCATED}"

RAW_COLUMNS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
               "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
               "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
               "congestion_surcharge")
CLEAN_COLUMNS = RAW_COLUMNS.replace("PULocationID", "PULocationID AS PickupLocationId").replace(
    "DOLocationID", "DOLocationID AS DropLocationId")

CLEAN_TRIPS = f"SELECT {CLEAN_COLUMNS} FROM taxi_trips_raw WHERE {KEEP}"
CLEANED = f"(SELECT * FROM taxi_trips_raw WHERE {KEEP})"

TRIP_CLEANING_FUNNEL = f"""
WITH c AS (SELECT count(*) AS c0,
                  count(*) FILTER (WHERE {VENDOR}) AS c1,
                  count(*) FILTER (WHERE {VENDOR} AND coalesce({POSITIVE}, false)) AS c2,
                  count(*) FILTER (WHERE {VENDOR} AND coalesce({POSITIVE}, false) AND {LOCATED}) AS c3
           FROM taxi_trips_raw)
SELECT 1 AS step_no, 'raw' AS step, c0 AS rows, CAST(0 AS BIGINT) AS dropped FROM c
UNION ALL SELECT 2, 'vendor', c1, c0 - c1 FROM c
UNION ALL SELECT 3, 'positive', c2, c1 - c2 FROM c
UNION ALL SELECT 4, 'located', c3, c2 - c3 FROM c"""


def _profile(measure: str) -> str:
    v = _num(measure)
    return (f"SELECT '{measure}' AS measure, count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
            f"min({v}) AS min, max({v}) AS max FROM taxi_trips_raw WHERE {VENDOR}")


TRIP_PROFILE_TYPED = _profile("passenger_count") + "\nUNION ALL\n" + _profile("trip_distance")

TRIP_ZONE_PAIRS = f"""
SELECT PULocationID AS PickupLocationId, DOLocationID AS DropLocationId, count(*) AS trips,
       sum({_num('trip_distance')}) AS total_distance, avg({_num('fare_amount')}) AS avg_fare
FROM {CLEANED} GROUP BY 1, 2"""

TRIP_HOURLY_VOLUME = f"""
SELECT CAST(ts AS DATE) AS pickup_date, CAST(hour(ts) AS INTEGER) AS pickup_hour, count(*) AS trips,
       sum(p) AS passengers, sum(d) AS distance
FROM (SELECT {_ts('tpep_pickup_datetime')} AS ts, {_num('passenger_count')} AS p,
             {_num('trip_distance')} AS d FROM {CLEANED})
WHERE ts IS NOT NULL GROUP BY 1, 2"""

TRIP_VENDOR_DAILY = f"""
SELECT VendorID, CAST(ts AS DATE) AS pickup_date, count(*) AS trips, sum(rev) AS revenue,
       avg(d) AS avg_distance
FROM (SELECT VendorID, {_ts('tpep_pickup_datetime')} AS ts, {_num('total_amount')} AS rev,
             {_num('trip_distance')} AS d FROM {CLEANED})
WHERE ts IS NOT NULL GROUP BY 1, 2"""

TRIP_DUPLICATE_ROWS = f"""
SELECT {RAW_COLUMNS}, count(*) AS copies FROM taxi_trips_raw GROUP BY ALL HAVING count(*) > 1"""

TRIP_OUT_OF_RANGE_TIMES = f"""
SELECT * FROM (
  SELECT {RAW_COLUMNS},
         CASE WHEN pu IS NULL OR dr IS NULL THEN 'unparseable'
              WHEN pu < TIMESTAMP '2020-01-01 00:00:00' OR pu >= TIMESTAMP '2021-01-01 00:00:00'
                THEN 'outside_period'
              WHEN dr < pu THEN 'negative_duration' END AS reason
  FROM (SELECT *, {_ts('tpep_pickup_datetime')} AS pu, {_ts('tpep_dropoff_datetime')} AS dr
        FROM taxi_trips_raw))
WHERE reason IS NOT NULL"""

TRIP_PICKUP_ZONE_COUNTS = f"""
SELECT PULocationID AS PickupLocationId, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM {CLEANED} GROUP BY 1"""

TRIP_FARE_LINEAR_FIT = f"""
WITH p AS (SELECT {_num('trip_distance')} AS x, {_num('fare_amount')} AS y FROM {CLEANED}),
q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN regr_r2(y, x) END AS r2
FROM q"""

TRIP_PAYMENT_MIX = f"""
SELECT payment_type, strftime(ts, '%Y%m') AS pickup_month, count(*) AS trips, sum(fare) AS fare_total,
       sum(tip) AS tip_total, CASE WHEN sum(fare) <> 0 THEN sum(tip) / sum(fare) END AS tip_share
FROM (SELECT payment_type, {_ts('tpep_pickup_datetime')} AS ts, {_num('fare_amount')} AS fare,
             {_num('tip_amount')} AS tip FROM {CLEANED})
WHERE ts IS NOT NULL GROUP BY 1, 2"""

TRIP_FLEET_PEAKS = f"""
WITH t AS (
  SELECT * FROM (SELECT VendorID AS v, {_ts('tpep_pickup_datetime')} AS s, {_ts('tpep_dropoff_datetime')} AS e FROM {CLEANED}) WHERE e > s),
moments AS (SELECT v, s, count(*) AS n FROM t GROUP BY 1, 2),
under_way AS (SELECT m.v, m.s, any_value(m.n) AS n, count(*) AS busy FROM moments m JOIN t ON t.v = m.v AND t.s <= m.s AND t.e > m.s GROUP BY 1, 2)
SELECT v AS VendorID, CAST(s AS DATE) AS pickup_date, CAST(sum(n) AS BIGINT) AS trips, max(busy) AS peak_trips,
       arg_min(s, (-busy, s)) AS peak_at
FROM under_way GROUP BY 1, 2"""
