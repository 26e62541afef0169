"""Versions, changes between loads and restated months, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tidewater.operators.history import versions_as_of, with_previous
from tidewater.plans import changes, sales, wide_sales


def table(spark, rows, schema):
    """A table whose columns named ``LoadedAt`` and ``at`` become zone-less times."""
    df = spark.createDataFrame(rows, schema)
    for c in df.columns:
        if c in ("LoadedAt", "at"):
            df = df.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return df.repartition(3)


def time_text(day, hour):
    return f"2021-03-{day:02} {hour:02}:00:00"


def test_versions_as_of_equal_a_search_through_all_versions(spark):
    pick = random.Random(4)
    versions = sorted({(k, time_text(pick.randint(5, 20), pick.randint(0, 23))) for k in range(12) for _ in range(3 * k)})
    moments = [(pick.randint(0, 13), time_text(pick.randint(1, 28), pick.randint(0, 23))) for _ in range(800)]
    moments += [versions[5], versions[5], (None, time_text(9, 9)), (3, None)]
    known = [(k, at, f"{k} {at}" if n % 5 else None) for n, (k, at) in enumerate(versions)]
    got = versions_as_of(table(spark, moments, "k int, at string"), table(spark, known + known[:40], "k int, LoadedAt string, v string"),
                         "k", "at", "LoadedAt")
    want = set()
    for k, at in moments:
        mine = [x for x in known if x[0] == k]
        if mine and at:
            want.add((k, at, *([x for x in mine if x[1] <= at] or mine[:1])[-1][1:]))
    assert {(r.k, str(r["at"]), str(r.version.LoadedAt), r.version.v) for r in got.collect()} == want
    assert got.count() == len(want)


def test_one_key_with_most_rows_is_spread_over_tasks(spark):
    # One customer has every moment and every version.
    moments = spark.range(20_000).select(F.lit(1).alias("k"), F.expr("timestamp_ntz'2021-01-01' + make_interval(0,0,0,0,0,id*7)").alias("at"))
    versions = moments.where("minute(at) % 20 = 0").withColumnRenamed("at", "LoadedAt")
    found = versions_as_of(moments, versions, "k", "at", "LoadedAt")
    assert found.count() == 20_000
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Only the windows over one row per day are cut by key alone.
    assert "hashpartitioning(k#" in plan and "day#" in plan
    sizes = found.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 20_000 or len(sizes) == 1


def test_each_version_stands_beside_the_one_before(spark):
    rows = [("a", time_text(1, 0), "x"), ("a", time_text(1, 0), "x"), ("a", time_text(2, 0), None), ("a", time_text(2, 0), None),
            ("a", time_text(3, 0), None), ("b", time_text(1, 0), "z"), (None, time_text(1, 0), "n"), (None, time_text(4, 0), "m")]
    got = with_previous(table(spark, rows, "k string, LoadedAt string, v string"), ["k"], "LoadedAt").collect()
    assert normalized((r.k, r.v, r.previous and (r.previous.v or "null")) for r in got) == normalized(
        [("a", "x", None), ("a", None, "x"), ("a", None, "null"), ("b", "z", None), (None, "n", None), (None, "m", "n")])


def test_value_changes_tell_null_from_empty_text(spark):
    rows = [(1, time_text(1, 0), "a@x", "M"), (1, time_text(2, 0), "A@x", None), (1, time_text(2, 0), "A@x", None),
            (1, time_text(3, 0), "A@x", ""), (1, time_text(4, 0), "a@x", ""), (1, time_text(5, 0), "a@x", ""), (2, time_text(1, 0), None, None)]
    loads = table(spark, rows, "CustomerKey long, LoadedAt string, EmailAddress string, MaritalStatus string")
    got = changes.value_changes(loads, "CustomerKey", "LoadedAt", changes.TRACKED).collect()
    assert {(r.LoadedAt.day, r.column_name, r.old_value, r.new_value) for r in got} == {
        (2, "EmailAddress", "a@x", "A@x"), (2, "MaritalStatus", "M", None), (3, "MaritalStatus", None, ""), (4, "EmailAddress", "A@x", "a@x")}
    assert len(got) == 4


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_every_old_value_is_the_new_value_before(spark, data_root, dataset):
    last = {}
    rows = changes.dim_customer_history(spark, f"{data_root}/{dataset}").collect()
    for r in sorted(rows, key=lambda r: (r.CustomerKey, r.column_name, r.LoadedAt)):
        key = (r.CustomerKey, r.column_name)
        assert r.old_value != r.new_value and (key not in last or last[key] == r.old_value)
        last[key] = r.new_value
    assert len(rows) > 100


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_restated_changes_add_up_to_current_sales(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    history = changes.sales_restatement_history(spark, root)
    months = history.groupBy("month_key").agg(F.sum("change").alias("changes"), F.max_by("total_sales", "LoadedAt").alias("last"))
    assert months.where("changes <> last").count() == 0
    assert months.agg(F.sum("last")).first()[0] == sales.fact_current_lines(spark, root).agg(F.sum("SalesAmount")).first()[0]


def test_a_line_that_moves_leaves_its_month(spark):
    rows = [("o", 1, time_text(1, 0), 20210115, "5.0"), ("o", 1, time_text(2, 0), 20210210, "7.5"), ("p", 1, time_text(2, 0), 20210116, None)]
    fact = table(spark, rows, "SalesOrderNumber string, SalesOrderLineNumber int, LoadedAt string, OrderDateKey int, SalesAmount string") \
        .withColumn("SalesAmount", F.col("SalesAmount").cast("decimal(19,4)"))
    got = {(r.month_key, r.LoadedAt.day): (r.lines, float(r.total_sales), float(r.change)) for r in changes.restatements(fact).collect()}
    assert got == {("202101", 1): (1, 5.0, 5.0), ("202101", 2): (1, 0.0, -5.0), ("202102", 2): (1, 7.5, 7.5)}


def test_stored_tables_join_by_customer_without_a_shuffle(spark, data_root, tmp_path):
    fact, loads = (spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("fact_internet_sales", "customer_loads"))
    lines, versions = wide_sales.store_join_tables(fact, loads, f"{tmp_path}/stored", buckets=4)
    assert set(lines.columns) == set(fact.columns) and set(versions.columns) == set(loads.columns)
    joined = lines.hint("merge").join(versions, "CustomerKey")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert lines.count() == sales.current_lines(fact).count()
    report = wide_sales.customer_completeness(lines, versions)
    assert report.agg(F.sum("lines")).first()[0] == lines.count()
