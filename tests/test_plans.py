"""Physical-plan properties the jobs rely on at scale."""

import os

import pytest

from tidewater.plans import cases, dimensions, sales, trips


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_month_filter_reaches_the_scan(spark, root):
    plan = plan_of(sales.warehouse_customer_sales(spark, root))
    assert "PushedFilters: [Or(" in plan and "OrderDateKey" in plan


def test_version_choice_limits_rows_before_the_shuffle(spark, root):
    plan = plan_of(sales.fact_current_lines(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_limits_rows_before_the_shuffle(spark, root):
    plan = plan_of(sales.top_customers_per_month(spark, root))
    assert plan.count("WindowGroupLimit") >= 4


def test_facts_are_summed_before_the_customer_join(spark, root):
    plan = plan_of(sales.warehouse_customer_sales(spark, root))
    join_at = plan.find("Join")
    assert join_at > 0 and "partial_sum" in plan[join_at:]


def test_reports_read_only_needed_columns(spark, root):
    plan = plan_of(sales.sales_by_customer_month(spark, root))
    assert "ReadSchema: struct<SalesOrderNumber:string,SalesOrderLineNumber:int,OrderDateKey:int," in plan
    assert "TaxAmt" not in plan


@pytest.mark.parametrize("job", [sales.sales_by_gender_marital, dimensions.customer_code_quality,
                                 trips.trip_zone_pairs, cases.cases_status_summary,
                                 trips.trip_fare_linear_fit])
def test_no_python_on_the_row_path(spark, root, job):
    plan = plan_of(job(spark, root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_month_read_prunes_partitions(spark, root):
    import tempfile

    from tidewater.sources.files import scan_month

    folder = tempfile.mkdtemp(prefix="tidewater-pruning-")
    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet").select("LoadMonth", "SalesAmount")
    fact.write.partitionBy("LoadMonth").parquet(folder, mode="overwrite")
    one = scan_month(spark, folder, "202007")
    plan = plan_of(one)
    assert "PartitionFilters: [isnotnull(LoadMonth" in plan and "202007" in plan
    assert one.count() == fact.where("LoadMonth = 202007").count()


@pytest.mark.parametrize("sent_keys", [0, 10])
def test_orphans_are_found_without_sorting_the_fact(spark, root, sent_keys):
    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet").drop("CustomerKey")
    keys = spark.createDataFrame([(k,) for k in (1, 1, 2, 3, None)], "CustomerKey long")
    fact = fact.limit(1).crossJoin(keys).select(*sales.FACT_COLUMNS)
    customer = spark.createDataFrame([(2,), (2,), (4,), (None,)], "CustomerKey long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = sales.orphan_rows(fact, customer, sent_keys)
        assert sorted((r.CustomerKey for r in found.collect()), key=str) == [1, 1, 3, None]
        assert "SortMergeJoin" not in plan_of(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
