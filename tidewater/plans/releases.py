"""Tables that are published or cleaned as a whole: a release of the star schema, and customers' right to be forgotten."""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.changes import LOADS
from tidewater.plans.dimensions import dim_account, dim_customer, dim_employee, dim_product
from tidewater.plans.sales import CUSTOMER, FACT, current_lines
from tidewater.plans.wide_sales import GEOGRAPHY
from tidewater.session import fresh_dir
from tidewater.sinks.files import write_parquet
from tidewater.sources.files import read_table

LOG = logging.getLogger(__name__)
#: The references of the star schema: table, column, and the table and column that it refers to.
REFERENCES = (
    ("FactInternetSales", "CustomerKey", "DimCustomer", "CustomerKey"),
    ("FactInternetSales", "ProductKey", "DimProduct", "ProductKey"),
    ("FactInternetSales", "CurrencyKey", "DimCurrency", "CurrencyKey"),
    ("DimCustomer", "GeographyKey", "DimGeography", "GeographyKey"),
    ("DimEmployee", "ParentEmployeeKey", "DimEmployee", "EmployeeKey"),
    ("DimAccount", "ParentAccountKey", "DimAccount", "AccountKey"),
)
PERSONAL = ("FirstName", "MiddleName", "LastName", "BirthDate", "EmailAddress", "AddressLine1", "AddressLine2", "Phone")
FORGET_BEFORE = "2020-01-01"


def star_schema(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven tables of the star schema by name."""
    staged = {name: read_table(spark, root, f"{name}_staging") for name in ("customer", "employee", "account", "product", "currency")}
    return {"FactInternetSales": current_lines(read_table(spark, root, FACT)), "DimCustomer": dim_customer(staged["customer"]),
            "DimEmployee": dim_employee(staged["employee"]), "DimAccount": dim_account(staged["account"]),
            "DimProduct": dim_product(staged["product"]), "DimGeography": read_table(spark, root, GEOGRAPHY), "DimCurrency": staged["currency"]}


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Publish ``tables`` under ``location`` as one release and return the released tables.

    Every table is written to the release's own folder. Then one row that names the release is added
    to ``location/published``, in one file: from then on the views named like the tables show the new release, and until
    then the old one. A load that fails adds no row, and its files are never read. Columns must keep their
    types from release to release.
    """
    release = f"r{time.time_ns():020}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        if not re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"not a table name: {name!r}")
        table.write.parquet(f"{location}/{name}/release={release}")
    spark.createDataFrame([(release,)], "name string").coalesce(1).write.mode("append").parquet(f"{location}/published")
    for name, table in tables.items():
        columns = ", ".join(f"`{c}`" for c in table.columns)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{location}/{name}` "
                  f"WHERE release = (SELECT max(name) FROM parquet.`{location}/published`)")
    LOG.info("published release %s of %d tables", release, len(tables))
    return {name: spark.read.parquet(f"{location}/{name}/release={release}") for name in tables}


def broken_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference of the star schema: rows, NULLs, and rows and distinct keys without a target.

    Rows are counted per key first, so a frequent key meets its target once.
    """
    checks = []
    for table, column, target, key in REFERENCES:
        used = tables[table].groupBy(F.col(column).cast("bigint").alias("used")).agg(F.count(F.lit(1)).alias("n"))
        there = tables[target].select(F.col(key).cast("bigint").alias("there")).distinct()
        orphan = F.col("there").isNull() & F.col("used").isNotNull()
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
        checks.append(used.join(there, F.col("used") == F.col("there"), "left").agg(
            total(F.lit(True)).alias("rows"), total(F.col("used").isNull()).alias("null_rows"),
            total(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, checks)


def star_schema_release(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publish the star schema as one release and report its broken references."""
    return broken_references(publish(spark, star_schema(spark, root), location or fresh_dir(spark, "star_schema")))


def active_customers(fact: DataFrame, staged: DataFrame, cutoff: str) -> DataFrame:
    """Keys of customers with an order or a first purchase on or after ``cutoff``."""
    day = F.lit(cutoff).cast("date")
    return (fact.where(F.col("OrderDate") >= day.cast("timestamp_ntz")).select("CustomerKey")
            .union(staged.where(F.col("DateFirstPurchase") >= day).select("CustomerKey")).distinct())


def forget(customers: DataFrame, active: DataFrame) -> DataFrame:
    """``customers`` with personal values NULL for keys that aren't ``active``; all other values and all rows stay."""
    marked = customers.join(active.select("CustomerKey", F.lit(True).alias("_active")), "CustomerKey", "left")
    return marked.select(*[F.when(F.col("_active"), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in customers.columns])


def forget_inactive_customers(fact: DataFrame, staged: DataFrame, loads: DataFrame, location: str, cutoff: str = FORGET_BEFORE) -> None:
    """Store both customer tables under ``location`` without the personal data of customers inactive since ``cutoff``.

    Files already there are replaced, so none keeps an erased value. ``location`` must not hold the tables that are read.
    """
    active = active_customers(fact, staged, cutoff)
    write_parquet(forget(staged, active), f"{location}/{CUSTOMER}.parquet")
    write_parquet(forget(loads, active), f"{location}/{LOADS}.parquet")


def customer_data_retention(spark: SparkSession, root: str, location: str | None = None, cutoff: str = FORGET_BEFORE) -> DataFrame:
    """Erase inactive customers' personal data from the stored customer tables and return the staged customers."""
    location = location or fresh_dir(spark, "customer_data_retention")
    forget_inactive_customers(*(read_table(spark, root, name) for name in (FACT, CUSTOMER, LOADS)), location, cutoff)
    return read_table(spark, location, CUSTOMER)
