"""Order lines joined with their dimensions for analysts, and stored so that later joins are cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import month_key
from tidewater.operators.history import versions_as_of
from tidewater.plans.changes import LOADS
from tidewater.plans.sales import CUSTOMER, FACT, MONEY, current_lines
from tidewater.session import fresh_dir
from tidewater.sinks.files import replace_table
from tidewater.sources.files import read_table

GEOGRAPHY = "geography_staging"
WIDE_COLUMNS = (
    "SalesOrderNumber", "SalesOrderLineNumber", "month_key", "OrderDate", "CustomerKey", "version_loaded_at",
    "MaritalStatus", "YearlyIncome", "GeographyKey", "City", "StateProvinceName", "EnglishCountryRegionName",
    "ProductKey", "ProductAlternateKey", "EnglishProductName", "CurrencyAlternateKey", "OrderQuantity", "SalesAmount",
)


def wide_lines(fact: DataFrame, loads: DataFrame, geography: DataFrame, product: DataFrame,
               currency: DataFrame) -> DataFrame:
    """Every current order line with product, currency and the customer as of the order.

    The customer's version is the newest one loaded by the order date or, for orders before
    the first load, the oldest. The versions are found for the distinct order times of
    each customer and joined to the lines by customer and time, so a bulk buyer's
    lines spread over many keys. Lines without a match keep NULLs.
    """
    versions = loads.select("CustomerKey", "LoadedAt", "MaritalStatus", "YearlyIncome", "GeographyKey")
    as_of = versions_as_of(fact, versions, "CustomerKey", "OrderDate", "LoadedAt").select(
        "CustomerKey", "OrderDate", F.col("version.LoadedAt").alias("version_loaded_at"), "version.MaritalStatus",
        "version.YearlyIncome", "version.GeographyKey")
    lines = current_lines(fact).select(
        "SalesOrderNumber", "SalesOrderLineNumber", month_key("OrderDateKey").alias("month_key"), "OrderDate",
        "CustomerKey", "ProductKey", "CurrencyKey", "OrderQuantity", "SalesAmount")
    return (lines.join(as_of, ["CustomerKey", "OrderDate"], "left")
            .join(geography.select("GeographyKey", "City", "StateProvinceName", "EnglishCountryRegionName"),
                  "GeographyKey", "left")
            .join(product.select("ProductKey", "ProductAlternateKey", "EnglishProductName"), "ProductKey", "left")
            .join(currency.select("CurrencyKey", "CurrencyAlternateKey"), "CurrencyKey", "left")
            .select(*WIDE_COLUMNS))


def sales_wide_table(spark: SparkSession, root: str, table: str = "sales_wide") -> DataFrame:
    """Replace the catalog table ``table`` by the wide order lines and return it."""
    wide = wide_lines(*(read_table(spark, root, name) for name in
                        (FACT, LOADS, GEOGRAPHY, "product_staging", "currency_staging")))
    return replace_table(spark, wide, table, location=fresh_dir(spark, table))


def geography_sales(fact: DataFrame, customer: DataFrame, geography: DataFrame) -> DataFrame:
    """Monthly customers, order lines and sales per geography of the customer.

    Every staged row of a customer counts the customer's lines; a NULL geography is a group of its own.
    """
    partial = current_lines(fact).groupBy(month_key("OrderDateKey").alias("month_key"), "CustomerKey").agg(
        F.count(F.lit(1)).alias("n"), F.sum("SalesAmount").alias("s"))
    per_customer = (partial.join(customer.select("CustomerKey", "GeographyKey"), "CustomerKey")
                    .groupBy("month_key", "GeographyKey", "CustomerKey").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    totals = per_customer.groupBy("month_key", "GeographyKey").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n").alias("lines"), F.sum("s").cast(MONEY).alias("total_sales"))
    names = geography.select(F.col("GeographyKey").alias("named"), "City", "StateProvinceName", "EnglishCountryRegionName")
    return totals.join(names, F.col("GeographyKey") == F.col("named"), "left").select(
        "month_key", "GeographyKey", "City", "StateProvinceName", "EnglishCountryRegionName", "customers", "lines", "total_sales")


def customer_geography_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per customer geography, named from the geography dimension."""
    return geography_sales(*(read_table(spark, root, name) for name in (FACT, CUSTOMER, GEOGRAPHY)))


def store_by_customer(df: DataFrame, table: str, buckets: int, location: str) -> DataFrame:
    """Replace ``table`` by the rows of ``df``, dealt into ``buckets`` files by CustomerKey.

    Rows are rebalanced by customer while the job runs, so that a customer with a large share of
    them is written by several tasks.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    (df.hint("rebalance", "CustomerKey").write.bucketBy(buckets, "CustomerKey").option("path", location)
       .mode("overwrite").saveAsTable(table))
    return spark.table(table)


def store_join_tables(fact: DataFrame, loads: DataFrame, location: str, buckets: int | None = None,
                      lines_table: str = "order_lines_by_customer",
                      versions_table: str = "customer_versions_by_customer") -> tuple[DataFrame, DataFrame]:
    """Store the current order lines and the customer versions so that they join by customer without a shuffle.

    ``buckets`` defaults to the session's number of shuffle partitions; choose it so that one
    bucket of order lines fits a task. All lines of a customer are in one bucket: for a join in which
    one customer dominates, turn ``spark.sql.sources.bucketing.enabled`` off, and Spark deals the rows
    anew and splits that customer.
    """
    spark = fact.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    versions = loads.dropDuplicates(["CustomerKey", "LoadedAt"])
    return (store_by_customer(current_lines(fact), lines_table, buckets, f"{location}/{lines_table}"),
            store_by_customer(versions, versions_table, buckets, f"{location}/{versions_table}"))


def customer_completeness(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Per customer of either table: order lines, their sales, versions and the newest one's time.

    Both tables are summed per customer before they meet, so neither multiplies the other.
    """
    sold = lines.groupBy("CustomerKey").agg(F.count(F.lit(1)).alias("lines"), F.sum("SalesAmount").cast(MONEY).alias("total_sales"))
    known = versions.groupBy("CustomerKey").agg(F.count(F.lit(1)).alias("versions"), F.max("LoadedAt").alias("newest_version"))
    return sold.join(known, "CustomerKey", "full").select(
        "CustomerKey", F.coalesce("lines", F.lit(0)).alias("lines"), "total_sales",
        F.coalesce("versions", F.lit(0)).alias("versions"), "newest_version")


def customer_join_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store both tables and report per customer what they hold."""
    stored = store_join_tables(read_table(spark, root, FACT), read_table(spark, root, LOADS),
                               fresh_dir(spark, "customer_join_tables"))
    return customer_completeness(*stored)
