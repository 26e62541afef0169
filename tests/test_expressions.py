"""Edge cases of the column expressions and transforms, on hand-written rows, ANSI on and off."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (
    decode_gender,
    decode_marital_status,
    derive_title,
    finite_number,
    full_name,
    lenient_int,
    month_key_prefix_filter,
    parse_local_timestamp,
    salary_bucket,
    strict_date_key,
    valid_month,
)
from tidewater.plans import dimensions, sales, trips
from tidewater.plans.cases import normalize, records
from tidewater.sinks.jdbc import length_violations

pytestmark = pytest.mark.parametrize("ansi", ["true", "false"], indirect=True)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_full_name_null_and_empty_middle(spark, ansi):
    df = spark.createDataFrame([("A", None, "C"), ("A", "", "C"), ("A", "B", "C")],
                               "f string, m string, l string")
    got = [r[0] for r in df.select(full_name("f", "m", "l")).collect()]
    assert got == [None, "A  C", "A B C"]


def test_gender_and_marital_labels(spark, ansi):
    df = one_col(spark, ["M", "m", "F", "f", "X", " F", None, "S", "s", "D"])
    got = df.select(decode_gender("v"), decode_marital_status("v")).collect()
    assert [r[0] for r in got] == ["Male", "Male", "Female", "Female", "Undefined", "Undefined",
                                   "Undefined", "Undefined", "Undefined", "Undefined"]
    assert [r[1] for r in got] == ["Married", "Undefined", "Undefined", "Undefined", "Undefined",
                                   "Undefined", "Undefined", "Single", "Undefined", "Undefined"]


def test_salary_band_edges(spark, ansi):
    df = one_col(spark, ["99999", "100000", "200000", "300000", "300001", None], "string") \
        .select(F.col("v").cast("decimal(19,4)").alias("v"))
    got = [r[0] for r in df.select(salary_bucket("v")).collect()]
    assert got == ["Low Salary", "Medium Salary", "High Salary", "High Salary", "Low Salary",
                   "Low Salary"]


def test_title_is_case_sensitive(spark, ansi):
    df = spark.createDataFrame([("S", "M"), ("M", "F"), ("S", "m"), (None, "F"), ("S", "F"),
                                ("M", "M")], "ms string, g string")
    got = [r[0] for r in df.select(derive_title("ms", "g")).collect()]
    assert got == ["Master", "Mrs", None, None, "Miss", "Mr"]


def test_lenient_int(spark, ansi):
    df = one_col(spark, ["34", "1.5", "28-35", "", None, ".5", " 7 ", "-3", "+4", "99999999999", "1.", "1..", "1.\n"])
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [34, 1, None, None, None, None, 7, -3, 4, None, 1, None, None]


def test_finite_number(spark, ansi):
    df = one_col(spark, ["0", "0.5", "1.5", "x", "", None, "-1.2", " 2 ", "1e3", "NaN", ".5"])
    got = [r[0] for r in df.select(finite_number("v")).collect()]
    assert got == [0.0, 0.5, 1.5, None, None, None, -1.2, 2.0, None, None, 0.5]


def test_strict_day_key(spark, ansi):
    df = one_col(spark, ["05/07/2020", "25/07/2020", "5/7/2020", "", None, "02/30/2020", "12/31/2020"])
    got = [r[0] for r in df.select(strict_date_key("v")).collect()]
    assert got == ["20200507", None, None, None, None, None, "20201231"]


def test_local_timestamp(spark, ansi):
    df = one_col(spark, ["2020-03-08 02:30:00", "2020-02-30 01:00:00", "2020-1-1 00:00:00", None])
    got = [r[0] for r in df.select(parse_local_timestamp("v")).collect()]
    assert got == [dt.datetime(2020, 3, 8, 2, 30), None, None, None]


def test_month_prefix_filter_is_exact(spark, ansi):
    keys = [20200701, 20200731, 2020071, 202007, 2020070000, 20200801, 20190701, 202007999, None]
    df = one_col(spark, keys, "int")
    got = sorted(r[0] for r in df.where(month_key_prefix_filter("v", "202007")).collect())
    want = sorted(k for k in keys if k is not None and str(k).startswith("202007"))
    assert got == want


def test_month_validation(spark, ansi):
    assert valid_month("202007") == "202007"
    for bad in ["2020-07", "202013", "20207", "abcdef", "202000"]:
        with pytest.raises(ValueError):
            valid_month(bad)


def test_distance_rules_of_trip_cleaning(spark, ansi):
    rows = [("1", "1", d, "1", "2") for d in ["0", "0.5", "1.5", "x"]] + [(None, "1", "3", "1", "2"),
                                                                           ("", "1", "3", "1", "2"),
                                                                           ("1", "1", "3", None, "2")]
    df = spark.createDataFrame(rows, "VendorID string, passenger_count string, trip_distance string, "
                                     "pulocationid string, DOLocationID string")
    out = trips.clean(df)
    assert out.columns == ["VendorID", "passenger_count", "trip_distance", "PickupLocationId",
                           "DropLocationId"]
    assert sorted(r.trip_distance for r in out.collect()) == ["0.5", "1.5", "3"]


def test_case_defaults_replace_null_not_empty(spark, ansi):
    fields = ["agebracket", "contractedfromwhichpatientsuspected", "currentstatus", "dateannounced",
              "detectedcity", "detecteddistrict", "detectedstate", "entryid", "gender",
              "nationality", "notes", "numcases", "patientnumber", "source1", "source2", "source3",
              "statecode", "statepatientnumber", "statuschangedate", "typeoftransmission"]
    rec = "struct<" + ",".join(f"{f}:string" for f in fields) + ">"

    def record(**kw):
        return tuple(kw.get(f) for f in fields)

    # Made-up case records, with the dirty values the normalizer has to handle.
    docs = spark.createDataFrame(
        [(1, [record(agebracket="34", detecteddistrict=None, gender=None, numcases="2",
                     dateannounced="05/07/2020"),
              record(agebracket="28-35", detecteddistrict="", gender="", numcases="x",
                     dateannounced="25/07/2020")]),
         (2, []), (3, None)],
        f"doc_id bigint, raw_data array<{rec}>")
    got = normalize(records(docs)).collect()
    assert len(got) == 2
    assert (got[0].agebracket, got[0].detecteddistrict, got[0].gender, got[0].numcases,
            got[0].timekey) == (34, "unassigned", "M", 2, "20200507")
    assert (got[1].agebracket, got[1].detecteddistrict, got[1].gender, got[1].numcases,
            got[1].timekey) == (-1, "", "", None, None)


def _customers(spark, rows):
    # Customer rows in these tests are made up; names and e-mails are placeholders.
    schema = ("CustomerKey bigint, FirstName string, MiddleName string, LastName string, "
              "EmailAddress string, Gender string, MaritalStatus string, YearlyIncome decimal(19,4)")
    return spark.createDataFrame(rows, schema)


def _facts(spark, rows):
    return spark.createDataFrame(rows, "OrderDateKey int, CustomerKey bigint, SalesAmount decimal(19,4), "
                                       "LoadMonth int")


def test_monthly_filters_and_grouping(spark, ansi):
    d = Decimal
    customers = _customers(spark, [
        (1, "A", "B", "C", "a@x", "M", "S", d("7999.49")),   # rounds to 7999: dropped
        (2, "A", "B", "C", "a@x", "M", "S", d("7999.50")),   # rounds to 8000: kept
        (3, "A", "B", "C", "a@x", "M", "S", None),           # NULL income: dropped
        (4, "D", None, "E", "d@x", "m", "M", d("9000")),     # lower-case code: dropped by W1 only
        (5, "D", None, "E", "d@x", "M", "M", d("9000")),
        (6, "G", "H", "I", "g@x", "F", "D", d("9000")),
        (6, "G", "H", "I", "g@x", "F", "D", d("9000")),      # key staged twice: doubles facts
    ])
    facts = _facts(spark, [(20200715, k, d("10"), 202007) for k in (1, 2, 3, 4, 5, 6, 99)]
                   + [(20200601, 2, d("5"), 202007), (20200702, 6, None, 202007)])
    w1 = {(r.month_key, r.full_name, r.gender, r.marital_status): r.total_sales
          for r in sales.monthly_file_sales(facts, customers, "202007").collect()}
    assert w1 == {("202007", "A B C", "Male", "Single"): d("10"),
                  ("202006", "A B C", "Male", "Single"): d("5"),
                  ("202007", None, "Male", "Married"): d("10"),
                  ("202007", "G H I", "Female", "Undefined"): d("20")}
    w2 = sales.order_month_sales(facts, customers, "202007").collect()
    male_married = [r for r in w2 if r.gender == "Male" and r.marital_status == "Married"]
    assert len(male_married) == 2  # raw codes M and m stay two groups
    assert sum(r.total_sales for r in w2) == d("70")  # the June row is another order month


def test_all_null_amounts_sum_to_null(spark, ansi):
    customers = _customers(spark, [(1, "A", "B", "C", "a@x", "M", "S", Decimal("9000"))])
    facts = _facts(spark, [(20200701, 1, None, 202007), (20200702, 1, None, 202007)])
    out = sales.order_month_sales(facts, customers, "202007").collect()
    assert len(out) == 1 and out[0].total_sales is None


def test_conformance_counts_code_points(spark, ansi):
    df = spark.createDataFrame([(1, "é" * 10, "x" * 11)], "CustomerKey bigint, a string, b string")
    got = length_violations(df, "CustomerKey", {"a": 10, "b": 10}).collect()
    assert [(r.column_name, r.text_length, r.max_length) for r in got] == [("b", 11, 10)]


def test_dim_product_defaults(spark, ansi):
    staged = spark.createDataFrame(
        [(1, "P", None, "n", None, "Y", 1, 1, 1, None, "H ", None,
          dt.datetime(2020, 1, 2, 13, 5), None, None)],
        "ProductKey bigint, ProductAlternateKey string, ProductSubcategoryKey int, "
        "EnglishProductName string, StandardCost decimal(19,4), FinishedGoodsFlag string, "
        "SafetyStockLevel int, ReorderPoint int, DaysToManufacture int, DealerPrice decimal(19,4), "
        "Class string, EnglishDescription string, StartDate timestamp_ntz, EndDate timestamp_ntz, "
        "Status string")
    r = dimensions.dim_product(staged).collect()[0]
    assert (r.StandardCost, r.DealerPrice, r.Class, r.StartDate, r.EndDate) == (
        Decimal("0.0000"), Decimal("0.0000"), "H ", dt.date(2020, 1, 2), None)


def test_positive_filter_with_whole_unit_truncation(spark, ansi):
    from tidewater.operators.filters import keep_positive

    df = one_col(spark, ["0", "0.5", "1.5", "x", "-2", None])
    assert sorted(r.v for r in keep_positive(df, ["v"]).collect()) == ["0.5", "1.5"]
    assert [r.v for r in keep_positive(df, ["v"], truncate=True).collect()] == ["1.5"]


def test_line_feeds_and_numbers_out_of_range_are_not_read(spark, ansi):
    from tidewater.functions.dates import parse_local_timestamp, strict_date, strict_day_first_date
    from tidewater.functions.numbers import finite_number

    row = spark.range(1).select(
        strict_date(F.lit("05/07/2020\n")), strict_day_first_date(F.lit("05/07/2020\n")),
        parse_local_timestamp(F.lit("2020-05-07 01:02:03\n")), finite_number(F.lit("9" * 400))).first()
    assert list(row) == [None] * 4
