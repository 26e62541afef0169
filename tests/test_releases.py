"""Releases that appear as a whole, and erased customers. Names and addresses are made up."""

import pytest
from pyspark.sql import functions as F

from tidewater.plans import releases, trips
from tidewater.session import fresh_dir


def test_readers_see_the_old_release_until_the_new_one_is_complete(spark):
    location = fresh_dir(spark, "releases")
    table = lambda n: {"release_a": spark.range(n), "release_b": spark.range(n).withColumn("v", F.lit(str(n)))}
    sizes = lambda: [spark.sql(f"SELECT count(*) FROM {name}").first()[0] for name in ("release_a", "release_b")]
    releases.publish(spark, table(3), location)
    assert sizes() == [3, 3]
    broken = table(5) | {"release_b": spark.range(5).select("id", F.raise_error(F.lit("no such file")).cast("string").alias("v"))}
    with pytest.raises(Exception, match="no such file"):
        releases.publish(spark, broken, location)
    assert sizes() == [3, 3]
    releases.publish(spark, table(7), location)
    assert sizes() == [7, 7] and spark.sql("SELECT * FROM release_b").columns == ["id", "v"]


def test_erasing_twice_changes_nothing_and_leaves_no_value_behind(spark, data_root):
    fact, staged, loads = (spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in
                           ("fact_internet_sales", "customer_staging", "customer_loads"))
    first, second = fresh_dir(spark, "forget"), fresh_dir(spark, "forget")
    releases.forget_inactive_customers(fact, staged, loads, first, "2021-06-01")
    kept = [spark.read.parquet(f"{first}/{name}.parquet") for name in ("customer_staging", "customer_loads")]
    releases.forget_inactive_customers(fact, *kept, second, "2021-06-01")
    again = [spark.read.parquet(f"{second}/{name}.parquet") for name in ("customer_staging", "customer_loads")]
    active = releases.active_customers(fact, staged, "2021-06-01")
    for before, once, twice in zip((staged, loads), kept, again):
        assert once.exceptAll(twice).isEmpty() and once.count() == twice.count() == before.count()
        forgotten = once.join(active, "CustomerKey", "left_anti")
        assert forgotten.count() > 0 and forgotten.where("EmailAddress IS NOT NULL OR Phone IS NOT NULL").isEmpty()
        untouched = before.join(active, "CustomerKey", "left_semi")
        assert untouched.exceptAll(once.join(active, "CustomerKey", "left_semi")).isEmpty()


def test_text_profile_compares_text(spark, data_root):
    got = {r["summary"]: r for r in trips.trip_profile_lexical(spark, f"{data_root}/odd").collect()}
    raw = [r[0] for r in spark.read.parquet(f"{data_root}/odd/taxi_trips_raw.parquet").where("VendorID IS NOT NULL").select("trip_distance").collect()]
    found = [v for v in raw if v is not None]
    assert got["count"]["trip_distance"] == str(len(found))
    assert (got["min"]["trip_distance"], got["max"]["trip_distance"]) == (min(found), max(found))


def test_jobs_read_csv_and_json_folders(spark, data_root, tmp_path, caplog):
    from tidewater.plans import cases

    raw = spark.read.parquet(f"{data_root}/odd/taxi_trips_raw.parquet").where("VendorID <> ''").na.drop()
    raw.write.option("header", True).csv(f"{tmp_path}/csv")
    with caplog.at_level("INFO"):
        cleaned = trips.clean_trips(spark, "unused", csv=f"{tmp_path}/csv")
    assert cleaned.exceptAll(trips.clean(raw)).isEmpty() and cleaned.count() == trips.clean(raw).count() > 0
    assert f"'raw': {raw.count()}" in caplog.text
    docs = spark.read.parquet(f"{data_root}/odd/case_documents.parquet").where("raw_data IS NOT NULL")
    docs.select("raw_data").limit(1).coalesce(1).write.json(f"{tmp_path}/json")
    assert cases.normalize_cases(spark, "unused", json=f"{tmp_path}/json").count() == cases.records(docs.limit(1)).count()
