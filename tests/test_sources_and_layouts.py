"""Readers and write layouts on small files the tests create."""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from tidewater.plans.cases import RECORD_FIELDS, read_case_dumps, records
from tidewater.sinks.files import write_parquet_partitioned
from tidewater.sinks.jdbc import conform_schema
from tidewater.sources.files import scan_csv, scan_month, sql_over_views


def scratch():
    return tempfile.mkdtemp(prefix="tidewater-io-")


def test_header_csv_reads_every_column_as_text(spark):
    folder = scratch()
    with open(os.path.join(folder, "part1.csv"), "w") as fh:
        fh.write("VendorID,passenger_count,trip_distance\n1,1,0.5\n,2,10\n")
    df = scan_csv(spark, folder)
    assert df.dtypes == [("VendorID", "string"), ("passenger_count", "string"),
                         ("trip_distance", "string")]
    assert sorted(((r.VendorID or ""), r.trip_distance) for r in df.collect()) == [("", "10"), ("1", "0.5")]
    assert sum(r.VendorID is None for r in df.collect()) == 1


def test_case_dumps_read_with_declared_schema(spark):
    folder = scratch()
    # Made-up dump files: one with two records (one lacks fields, one adds an extra), one empty.
    docs = [{"raw_data": [{"agebracket": "34", "entryid": "1", "extra": "x"},
                          {"gender": "F", "entryid": "2"}]},
            {"raw_data": []}]
    for i, doc in enumerate(docs):
        with open(os.path.join(folder, f"raw_data_{i}.json"), "w") as fh:
            json.dump(doc, fh, indent=2)
    recs = records(read_case_dumps(spark, folder), "file_name")
    got = sorted((r.entryid, r.agebracket, r.gender) for r in recs.collect())
    assert got == [("1", "34", None), ("2", None, "F")]
    assert recs.columns == ["file_name", "pos", *RECORD_FIELDS]


def test_sql_over_views_binds_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    out = sql_over_views(spark, "SELECT v FROM t WHERE k = :key", {"t": df}, {"key": 2})
    assert [r.v for r in out.collect()] == ["b"]


def test_scan_month_by_template_and_by_column(spark):
    folder = scratch()
    df = spark.createDataFrame([(202006, 1), (202007, 2)], "LoadMonth int, x int")
    df.write.parquet(f"{folder}/all")
    df.where("LoadMonth = 202007").write.parquet(f"{folder}/file_202007")
    assert [r.x for r in scan_month(spark, f"{folder}/all", "202007").collect()] == [2]
    assert [r.x for r in scan_month(spark, folder + "/file_{month}", "202007").collect()] == [2]


def test_conform_schema_renames_and_casts(spark):
    df = spark.createDataFrame([("202007", 1.5)], "month_key string, total double")
    out = conform_schema(df, [("MonthKey", "string"), ("TotalSales", "decimal(29,4)")],
                         {"MonthKey": "month_key", "TotalSales": "total"})
    assert out.dtypes == [("MonthKey", "string"), ("TotalSales", "decimal(29,4)")]


def test_salted_layout_bounds_files_per_key(spark):
    folder = scratch()
    df = spark.range(0, 2000).select((F.col("id") % 3).alias("k"), "id")
    write_parquet_partitioned(df, folder, "k", files_per_key=2)
    for d in glob.glob(f"{folder}/k=*"):
        assert 1 <= len(glob.glob(f"{d}/*.parquet")) <= 2


def test_small_values_get_one_file_each(spark):
    folder = scratch()
    df = spark.range(0, 4000).select((F.col("id") % 40).alias("k"), "id").repartition(6)
    write_parquet_partitioned(df, folder, "k")
    assert [len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{folder}/k=*")] == [1] * 40


def test_csv_export_formats_dates(spark):
    import datetime as dt

    from tidewater.sinks.files import write_csv

    folder = scratch() + "/out"
    df = spark.createDataFrame([(1, dt.date(2020, 7, 4))], "k int, d date")
    write_csv(df.coalesce(1), folder, date_format="yyyy/MM/dd")
    lines = open(glob.glob(f"{folder}/*.csv")[0]).read().splitlines()
    assert lines == ["k,d", "1,2020/07/04"]
    back = scan_csv(spark, folder)
    assert [tuple(r) for r in back.collect()] == [("1", "2020/07/04")]


def test_varchar_declarations_for_created_tables():
    from tidewater.sinks.jdbc import varchar_columns

    assert varchar_columns({"Gender": 10, "Title": 500}) == "Gender VARCHAR(10), Title VARCHAR(500)"


def test_group_sum_and_row_count(spark):
    from decimal import Decimal

    from tidewater.operators.aggregates import count_rows, group_sum

    df = spark.createDataFrame([("a", Decimal("1.5")), ("a", None), (None, Decimal("2")), ("b", None)],
                               "k string, v decimal(19,4)")
    got = {r.k: r.total for r in group_sum(df, ["k"], "v").collect()}
    assert got == {"a": Decimal("1.5000"), None: Decimal("2.0000"), "b": None}
    assert count_rows(df).first().rows == 4
