"""Round trips through the writers, rerun and restart behaviour, and the URL fetcher."""

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tidewater.plans import cases, sales
from tidewater.sinks.files import complete_folders, write_csv_single
from tidewater.sources.http import fetch_pages, raise_for_status, recorded_attempts


def scratch():
    return tempfile.mkdtemp(prefix="tidewater-sink-")


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_month_rerun_leaves_other_months(spark, root):
    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet")
    cust = spark.read.parquet(f"{root}/customer_staging.parquet")
    out = scratch()
    sales.write_monthly_customer_sales(spark, fact, cust, out, "202006")
    msg = sales.write_monthly_customer_sales(spark, fact, cust, out, "202007")
    assert "202007" in msg
    june = normalized(spark.read.parquet(f"{out}/load_month=202006").collect())
    sales.write_monthly_customer_sales(spark, fact, cust, out, "202007")
    assert normalized(spark.read.parquet(f"{out}/load_month=202006").collect()) == june
    assert len(glob.glob(f"{out}/load_month=202007/*.parquet")) == 1
    with pytest.raises(ValueError):
        sales.write_monthly_customer_sales(spark, fact, cust, out, "2020-07")


def test_backfill_restarts_only_missing_months(spark, root):
    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet")
    cust = spark.read.parquet(f"{root}/customer_staging.parquet")
    out = scratch()
    first = sales.backfill_monthly_customer_sales(spark, fact, cust, out, months=["202001", "202002"])
    assert first == ["202001", "202002"]
    again = sales.backfill_monthly_customer_sales(spark, fact, cust, out, months=["202001", "202002", "202003"])
    assert again == ["202003"]
    assert complete_folders(spark, out, "load_month") == ["202001", "202002", "202003"]
    # Running month by month gives the same rows as the one-job backfill.
    single = scratch()
    for m in ["202001", "202002", "202003"]:
        sales.write_monthly_customer_sales(spark, fact, cust, single, m)
    a = normalized(sales.read_monthly_folders(spark, out).collect())
    b = normalized(sales.read_monthly_folders(spark, single).collect())
    assert a == b


def test_month_replace_is_idempotent_and_order_free(spark, root):
    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet")
    cust = spark.read.parquet(f"{root}/customer_staging.parquet")
    one, two = scratch(), scratch()
    sales.replace_warehouse_months(fact, cust, one, ["202001", "202002", "202003"])
    sales.replace_warehouse_months(fact, cust, two, ["202003"])
    sales.replace_warehouse_months(fact, cust, two, ["202001"])
    sales.replace_warehouse_months(fact, cust, two, ["202002", "202003"])
    a = normalized(sales.read_month_partitioned(spark, one).collect())
    b = normalized(sales.read_month_partitioned(spark, two).collect())
    assert a == b and len(a) > 0


def test_normalized_cases_layout(spark, root):
    out = scratch()
    docs = spark.read.parquet(f"{root}/case_documents.parquet")
    cases.write_normalized_cases(cases.normalize(cases.records(docs)), out)
    dirs = {os.path.basename(d) for d in glob.glob(f"{out}/timekey=*")}
    assert "timekey=__HIVE_DEFAULT_PARTITION__" in dirs
    back = cases.read_normalized_cases(spark, out)
    assert dict(back.dtypes)["timekey"] == "string"
    assert back.count() == cases.records(docs).count()


def test_single_csv_file(spark):
    out = scratch() + "/landing"
    df = spark.createDataFrame([("a", ""), ("b", None)], "x string, y string").repartition(3)
    write_csv_single(df, out)
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        assert sorted(fh.read().splitlines()) == ['a,""', "b,"]


def test_landing_fails_on_error_status(spark):
    # Made-up responses for the test: the final attempt of one URL is a server error.
    rows = [(1, "u1", "2020-01-01 00:00:00", 200, '{"raw_data":[{"agebracket":"3"}]}'),
            (2, "u2", "2020-01-01 00:00:00", 200, '{"raw_data":[]}'),
            (3, "u2", "2020-01-02 00:00:00", 503, "<html>down</html>")]
    df = spark.createDataFrame(rows, "response_id long, url string, requested_at string, status int, body string") \
        .withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
    with pytest.raises(RuntimeError, match="u2"):
        cases.landed_records(df)
    ok = cases.landed_records(df.where(F.col("response_id") != 3)).collect()
    assert [(r.agebracket, r.gender) for r in ok] == [("3", None)]


def test_envelope_parsing_rules(spark):
    # Made-up body: a missing field, an extra field, an escape and a non-string value.
    body = json.dumps({"raw_data": [{"agebracket": 5, "notes": "café", "extra": "x",
                                     "gender": None}]}, ensure_ascii=True)
    df = spark.createDataFrame([("u", body)], "url string, body string")
    r = cases.parse_envelopes(df, "url").collect()[0]
    assert (r.agebracket, r.notes, r.gender, r.detectedstate) == ("5", "café", None, None)


def test_fetch_retries_then_succeeds(spark):
    calls = {"u1": [503, 200], "u2": [404]}
    folder = scratch()

    def fake_get(url, timeout):
        # Made-up transport: answers from a fixed script instead of the network and
        # counts calls in marker files, since each task runs in its own worker.
        marker = os.path.join(folder, url)
        n = len(open(marker).read()) if os.path.exists(marker) else 0
        with open(marker, "a") as fh:
            fh.write("x")
        status = calls[url][min(n, len(calls[url]) - 1)]
        return status, f"body-{status}"

    urls = spark.createDataFrame([("u1",), ("u2",)], "url string")
    got = {r.url: (r.status, r.attempts) for r in fetch_pages(urls, get=fake_get, backoff_seconds=0).collect()}
    assert got == {"u1": (200, 2), "u2": (404, 1)}
    with pytest.raises(RuntimeError, match="u2"):
        raise_for_status(fetch_pages(urls.where("url = 'u2'"), get=fake_get, backoff_seconds=0))


def test_fetch_replays_recorded_log(spark, root):
    log = spark.read.parquet(f"{root}/api_responses.parquet")
    got = fetch_pages(recorded_attempts(log), recorded_col="recorded").collect()
    finals = {r.url: (r.status, r.body) for r in cases.final_responses(log).collect()}
    assert {r.url: (r.status, r.body) for r in got} == finals


def test_month_append_doubles_on_rerun(spark, root):
    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet")
    cust = spark.read.parquet(f"{root}/customer_staging.parquet")
    spark.sql("DROP TABLE IF EXISTS agg_append_check")
    once = sales.append_month_to_table(spark, fact, cust, "202007", "agg_append_check").count()
    twice = sales.append_month_to_table(spark, fact, cust, "202007", "agg_append_check")
    assert twice.count() == 2 * once
    assert dict(twice.dtypes)["TotalSales"] == "decimal(29,4)"
    assert twice.columns[0] == "MonthKey"


def test_employee_flags_must_fit(spark):
    from tidewater.plans.dimensions import EMPLOYEE_FLAG_LIMITS, require_lengths

    ok = spark.createDataFrame([(1, "True", "False", None)],
                               "EmployeeKey bigint, SalariedFlag string, CurrentFlag string, SalesPersonFlag string")
    require_lengths(ok, "EmployeeKey", EMPLOYEE_FLAG_LIMITS)
    bad = spark.createDataFrame([(2, "Unknown", "True", "True")],
                                "EmployeeKey bigint, SalariedFlag string, CurrentFlag string, SalesPersonFlag string")
    with pytest.raises(ValueError, match="SalariedFlag"):
        require_lengths(bad, "EmployeeKey", EMPLOYEE_FLAG_LIMITS)


def test_empty_months_still_replace_their_output(spark, root):
    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet")
    cust = spark.read.parquet(f"{root}/customer_staging.parquet")
    nobody = cust.where("CustomerKey < 0")
    target = scratch()
    sales.replace_warehouse_months(fact, cust, target, ["202001", "202002"])
    sales.replace_warehouse_months(fact, nobody, target, ["202002"])
    months = {r.month_key for r in sales.read_month_partitioned(spark, target).collect()}
    assert months == {"202001"}
    out = scratch()
    sales.write_monthly_customer_sales(spark, fact, cust, out, "202007")
    sales.write_monthly_customer_sales(spark, fact, nobody, out, "202007")
    assert spark.read.parquet(f"{out}/load_month=202007").count() == 0
    assert len(glob.glob(f"{out}/load_month=202007/*.parquet")) == 1


def test_backfill_writes_empty_months_as_empty_files(spark, root):
    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet")
    cust = spark.read.parquet(f"{root}/customer_staging.parquet")
    out = scratch()
    sales.backfill_monthly_customer_sales(spark, fact, cust, out, months=["202001"])
    done = sales.backfill_monthly_customer_sales(spark, fact, cust.where("CustomerKey < 0"), out,
                                                 months=["202001", "202002"], restart=False)
    assert done == ["202001", "202002"]
    assert complete_folders(spark, out, "load_month") == ["202001", "202002"]
    assert sales.read_monthly_folders(spark, out).count() == 0


def test_trip_export_reports_the_funnel(spark, root):
    from tidewater.plans import trips

    raw = spark.read.parquet(f"{root}/taxi_trips_raw.parquet")
    got = trips.export_clean_trips(raw, scratch())
    want = {r.step: r.rows for r in trips.funnel(raw).collect()}
    assert got == want
    empty = trips.export_clean_trips(raw.limit(0), scratch())
    assert empty == {"raw": 0, "vendor": 0, "positive": 0, "located": 0}


def test_fetched_pages_land_like_the_log(spark, root):
    log = spark.read.parquet(f"{root}/api_responses.parquet")
    fetched = fetch_pages(recorded_attempts(log), recorded_col="recorded")
    a = normalized(cases.land_bodies(fetched).collect())
    b = normalized(cases.landed_records(log).collect())
    assert a == b and len(a) > 0


def test_sql_form_of_the_monthly_aggregate_matches(spark, root):
    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet")
    cust = spark.read.parquet(f"{root}/customer_staging.parquet")
    a = normalized(sales.monthly_file_sales(fact, cust, "202007").collect())
    b = normalized(sales.monthly_file_sales_sql(spark, fact, cust, "202007").collect())
    assert a == b and len(a) > 0
    with pytest.raises(ValueError):
        sales.monthly_file_sales_sql(spark, fact, cust, "202007; DROP TABLE x")


def test_grouped_totals_equal_joined_totals(spark, root):
    from pyspark.sql import functions as F

    from tidewater.plans import trips

    fact = spark.read.parquet(f"{root}/fact_internet_sales.parquet")
    cust = spark.read.parquet(f"{root}/customer_staging.parquet")
    grouped = sales.customer_attribute_sales(fact, cust).agg(F.sum("total_sales")).first()[0]
    joined = fact.join(cust, "CustomerKey").agg(F.sum("SalesAmount")).first()[0]
    assert grouped == joined
    funnel = [r.rows for r in trips.funnel(spark.read.parquet(f"{root}/taxi_trips_raw.parquet"))
              .orderBy("step_no").collect()]
    assert funnel == sorted(funnel, reverse=True)


def test_all_recorded_attempts_are_replayed(spark):
    # Made-up log: five failures, then a page.
    log = spark.createDataFrame([("u", k, k, 200 if k == 6 else 503, f"b{k}") for k in range(1, 7)],
                                "url string, requested_at int, response_id int, status int, body string")
    got = fetch_pages(recorded_attempts(log), recorded_col="recorded").collect()
    assert [tuple(r) for r in got] == [("u", 200, "b6", 6)]


def test_only_objects_with_a_record_array_are_envelopes(spark):
    # Made-up response bodies.
    bodies = {'{"raw_data":[]}': True, '\n {"raw_data":[{"notes":"}"}]}\n': True, '{"raw_data":"[1]"}': False,
              '{"raw_data":[]} more': False,
              '{"raw_data":[]} {"x":1}': False, '{"raw_data":[]} more }': False, '{"raw_data":[]},"b":{"x":1}': False,
              '{"raw_data":[],"a":"\\u00e9 {"}': True, '{"raw_data":[]': False, None: False, '[{"raw_data":[]}]': False, "": False, '{"raw_data":null}': False, "<html>": False}
    table = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.ok for r in table.select("body", cases.accepted(F.lit(200), F.col("body")).alias("ok")).collect()}
    assert got == bodies


def test_a_url_with_many_responses_keeps_one_body(spark):
    # Made-up log: one URL fails 300 times and then answers twice, one only fails, and one row has no URL.
    rows = [("u", k, k, 503 if k < 300 else 200, f"{k:05}" * 200) for k in range(302)]
    rows += [("v", k, k, 500, f"v{k}") for k in range(3)] + [(None, 1, 1, 404, "none")]
    log = spark.createDataFrame(rows, "url string, requested_at int, response_id int, status int, body string").repartition(3)
    recorded = recorded_attempts(log)
    assert max(len(r[0]) for r in recorded.selectExpr("to_json(recorded)").collect()) < 2000
    got = {tuple(r) for r in fetch_pages(recorded, recorded_col="recorded").collect()}
    assert got == {("u", 200, "00300" * 200, 301), ("v", 500, "v2", 3), (None, 404, "none", 1)}
