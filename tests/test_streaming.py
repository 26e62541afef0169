"""Stream jobs on small arrival files written by the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import normalized
from tidewater.session import fresh_dir
from tidewater.streaming import case_dumps, jobs

SCHEMA = ("SalesOrderNumber string, SalesOrderLineNumber int, OrderDateKey int, CustomerKey bigint, "
          "SalesAmount decimal(19,4), OrderDate timestamp_ntz, LoadedAt timestamp_ntz")


def scratch():
    return tempfile.mkdtemp(prefix="tidewater-stream-")


def ts(day, hour=0):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day, hours=hour)


def land(spark, folder, batches):
    """Write each batch of rows as one arrival file, in order."""
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, SCHEMA)
        df.coalesce(1).write.parquet(os.path.join(folder, f"arrival={i:03d}"))


def line(order, n, day, amount, loaded_day, customer=1):
    d = ts(day)
    return (order, n, int(d.strftime("%Y%m%d")), customer, Decimal(amount), d, ts(loaded_day, 2))


def test_case_dumps_in_any_order_and_with_restarts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/case_documents.parquet")
    want = None
    for order in (F.asc("fetched_at"), F.desc("fetched_at")):
        base = fresh_dir(spark, "dumps")
        parts = [r.doc_id for r in docs.orderBy(order, "doc_id").select("doc_id").distinct().collect()]
        for k in range(3):
            # Files arrive between two runs of the stream.
            docs.where(F.col("doc_id").isin(parts[k::3])).coalesce(1).write.parquet(f"{base}/source/{k}")
            case_dumps.follow_case_dumps(spark, f"{base}/source", f"{base}/log", f"{base}/checkpoint", docs.schema)
        got = normalized(case_dumps.current_cases(spark, f"{base}/log").collect())
        want = want or got
        assert got == want and got


def test_fact_ingest_keeps_the_newest_version_whatever_the_arrival_order(spark):
    base = scratch()
    # A correction (loaded on day 40) arrives before the original line (loaded on day 35).
    land(spark, f"{base}/src", [
        [line("SO1", 1, 3, "10", 35), line("SO2", 1, 50, "7", 60)],
        [line("SO1", 1, 3, "12", 40), line("SO1", 1, 3, "12", 40)],
        [line("SO1", 1, 3, "10", 35), line("SO3", 1, 70, "1", 80)],
    ])
    schema = spark.createDataFrame([], SCHEMA).schema
    jobs.ingest_fact_stream(spark, f"{base}/src", f"{base}/t", f"{base}/ck", schema)
    got = {(r.SalesOrderNumber, r.SalesOrderLineNumber): r.SalesAmount
           for r in jobs.read_fact_table(spark, f"{base}/t", schema).collect()}
    assert got == {("SO1", 1): Decimal("12.0000"), ("SO2", 1): Decimal("7.0000"),
                   ("SO3", 1): Decimal("1.0000")}


def brute_daily(rows, lateness_days=35):
    out = {}
    for r in rows:
        earlier = [x[5] for x in rows if x[6] < r[6]]
        mark = max(earlier) - dt.timedelta(days=lateness_days) if earlier else None
        late = mark is not None and r[5] < mark
        k = r[5].date()
        kept, dropped, total = out.get(k, (0, 0, None))
        if late:
            dropped += 1
        else:
            kept += 1
            total = r[4] if total is None else total + r[4]
        out[k] = (kept, dropped, total)
    return out


def test_lateness_rule_does_not_depend_on_batching(spark):
    rows = [line("A", 1, 0, "5", 1), line("A", 2, 60, "6", 61), line("B", 1, 10, "1", 61),
            line("C", 1, 20, "2", 70), line("D", 1, 30, "3", 71), line("E", 1, 100, "4", 101),
            line("F", 1, 40, "8", 102)]
    schema = spark.createDataFrame([], SCHEMA).schema
    want = brute_daily(rows)
    results = []
    for cut in ([rows], [rows[:2], rows[2:5], rows[5:]], [[r] for r in rows]):
        base = scratch()
        land(spark, f"{base}/src", cut)
        jobs.daily_sales_with_lateness(spark, f"{base}/src", f"{base}/out", f"{base}/ck", schema)
        got = {r.order_date: (r.kept_lines, r.dropped_lines, r.total_sales)
               for r in jobs.read_daily_sales(spark, f"{base}/out").collect()}
        results.append(got)
    for got in results:
        assert {k: (a, b, None if c is None else Decimal(c)) for k, (a, b, c) in got.items()} == want


def test_customer_sales_stream_restarts_without_double_counting(spark):
    base = scratch()
    customers = spark.createDataFrame(
        [(1, "A", "B", "C", "a@x", "M", "S"), (2, "D", None, "E", "d@x", "f", "M")],
        "CustomerKey bigint, FirstName string, MiddleName string, LastName string, "
        "EmailAddress string, Gender string, MaritalStatus string")
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, f"{base}/src", [[line("S1", 1, 3, "10", 5, 1), line("S2", 1, 3, "1", 5, 2)]])
    jobs.stream_customer_sales(spark, f"{base}/src", customers, f"{base}/t", f"{base}/ck", schema)
    # A later file lands; the restarted stream adds only its rows.
    spark.createDataFrame([line("S3", 1, 4, "5", 9, 1), line("S4", 1, 40, "2", 50, 9)], SCHEMA) \
        .coalesce(1).write.parquet(f"{base}/src/arrival=001")
    jobs.stream_customer_sales(spark, f"{base}/src", customers, f"{base}/t", f"{base}/ck", schema)
    got = normalized(jobs.read_customer_sales(spark, f"{base}/t").select(
        "month_key", "full_name", "gender", "total_sales").collect())
    assert got == normalized([("202001", "A B C", "Male", Decimal("15")),
                              ("202001", None, "Female", Decimal("1"))])


def test_trip_stream_writes_each_row_once(spark):
    base = scratch()
    cols = ["VendorID", "passenger_count", "trip_distance", "PULocationID", "DOLocationID"]
    schema = ", ".join(f"{c} string" for c in cols)
    rows = [("1", "1", "2.5", "132", "7"), ("1", "0", "1", "1", "2"), ("1", "1", "2.5", "132", "7")]
    for i, chunk in enumerate([rows[:2], rows[2:]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{base}/src/arrival={i:03d}")
    st = spark.createDataFrame([], schema).schema
    for _ in range(2):
        jobs.stream_clean_trips(spark, f"{base}/src", f"{base}/t", f"{base}/ck", st)
    out = spark.read.parquet(f"{base}/t")
    assert out.columns == ["VendorID", "passenger_count", "trip_distance", "PickupLocationId", "DropLocationId"]
    assert out.where(F.col("PickupLocationId") == "132").count() == 2
    assert out.count() == 2


def test_group_replacement_handles_the_null_partition(spark):
    from tidewater.streaming.merge import replace_groups

    target = scratch() + "/t"
    first = spark.createDataFrame([("a", None, 1), ("b", "202001", 2)], "g string, month_key string, v int")
    replace_groups(first, target, ["g", "month_key"], "month_key")
    second = spark.createDataFrame([("a", None, 5)], "g string, month_key string, v int")
    replace_groups(second, target, ["g", "month_key"], "month_key")
    got = sorted(((r.g, r.month_key, r.v) for r in spark.read.schema(
        "g string, v int, month_key string").parquet(target).collect()), key=str)
    assert got == sorted([("a", None, 5), ("b", "202001", 2)], key=str)


def test_merges_are_idempotent_under_a_replayed_batch(spark):
    from tidewater.streaming.merge import replace_groups, upsert_latest

    target = scratch() + "/t"
    batch = spark.createDataFrame([line("X", 1, 3, "4", 5), line("X", 1, 3, "6", 9), line("Y", 2, 40, "1", 9)],
                                  SCHEMA).withColumn("order_month", F.substring(F.col("OrderDateKey").cast("string"), 1, 6))
    for _ in range(2):
        upsert_latest(batch, target, ["SalesOrderNumber", "SalesOrderLineNumber"], [F.col("LoadedAt").desc()],
                      "order_month")
    got = normalized(spark.read.schema(batch.schema).parquet(target).select("SalesOrderNumber", "SalesAmount").collect())
    assert got == normalized([("X", Decimal("6")), ("Y", Decimal("1"))])
    groups = scratch() + "/g"
    rows = spark.createDataFrame([("a", "202001", 1), ("b", "202001", 2)], "g string, month_key string, v int")
    for _ in range(2):
        replace_groups(rows, groups, ["g", "month_key"], "month_key")
    assert spark.read.parquet(groups).count() == 2


def test_a_correction_can_move_the_only_line_of_a_month(spark):
    from tidewater.streaming.merge import upsert_latest

    target = scratch() + "/t"
    for n, day, amount, loaded in ((1, 3, "4", 5), (1, 40, "6", 9)):
        batch = spark.createDataFrame([line("X", n, day, amount, loaded)], SCHEMA).withColumn("part", F.lit(day))
        for _ in range(2):
            upsert_latest(batch, target, ["SalesOrderNumber", "SalesOrderLineNumber"], [F.col("LoadedAt").desc()], "part")
    got = spark.read.schema(batch.schema).parquet(target).select("part", "SalesAmount").collect()
    assert [(r.part, int(r.SalesAmount)) for r in got] == [(40, 6)]


def test_a_merge_stores_its_rows_in_the_target_only(spark):
    from tidewater.streaming.merge import upsert_latest

    target = scratch() + "/t"
    stored = f"{spark.sparkContext.getCheckpointDir()}/rdd-*"
    files = lambda: spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(stored).count()
    spark.range(3).checkpoint()
    before = files()
    for loaded in (5, 9):
        batch = spark.createDataFrame([line("X", 1, 3, str(loaded), loaded), line("Y", 1, 3, "1", 5)], SCHEMA).withColumn("part", F.lit(1))
        upsert_latest(batch, target, ["SalesOrderNumber", "SalesOrderLineNumber"], [F.col("LoadedAt").desc()], "part")
    assert sorted(int(r.SalesAmount) for r in spark.read.parquet(target).collect()) == [1, 9]
    assert files() == before
