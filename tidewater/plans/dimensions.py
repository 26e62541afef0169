"""Dimension loads and dimension-quality reports.

Each load derives its columns with built-in expressions in one narrow pass (no
shuffle), materialises the result as a catalog table when the flow stages one, and
optionally reloads a warehouse table over JDBC, keeping the target's column
definitions (truncate instead of drop).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import (
    decode_gender,
    decode_marital_status,
    derive_title,
    full_name,
    normalized_email,
    salary_bucket,
)
from tidewater.operators.graph import connected_components
from tidewater.operators.filters import keep_not_null, limit_rows
from tidewater.session import fresh_dir
from tidewater.sinks.files import replace_table
from tidewater.sinks.jdbc import length_violations, write_jdbc_overwrite
from tidewater.sources.files import read_table
from tidewater.sources.jdbc import scan_jdbc_table

CUSTOMER_STAGED = (
    "CustomerKey", "GeographyKey", "CustomerAlternateKey", "FirstName", "MiddleName", "LastName",
    "BirthDate", "MaritalStatus", "Gender", "EmailAddress", "YearlyIncome", "TotalChildren",
    "NumberChildrenAtHome", "EnglishEducation", "EnglishOccupation", "HouseOwnerFlag",
    "NumberCarsOwned", "AddressLine1", "AddressLine2", "Phone", "DateFirstPurchase",
    "CommuteDistance",
)
EMPLOYEE_COLUMNS = (
    "EmployeeKey", "ParentEmployeeKey", "EmployeeNationalIDAlternateKey", "SalesTerritoryKey",
    "FirstName", "LastName", "MiddleName", "FullName", "Title", "HireDate", "BirthDate", "LoginID",
    "EmailAddress", "Phone", "MaritalStatus", "EmergencyContactName", "EmergencyContactPhone",
    "SalariedFlag", "Gender", "PayFrequency", "BaseRate", "VacationHours", "SickLeaveHours",
    "CurrentFlag", "SalesPersonFlag", "DepartmentName", "StartDate", "EndDate", "Status",
)
ACCOUNT_COLUMNS = (
    "AccountKey", "ParentAccountKey", "AccountCodeAlternateKey", "ParentAccountCodeAlternateKey",
    "AccountDescription", "AccountType", "ValueType",
)
PRODUCT_COLUMNS = (
    "ProductKey", "ProductAlternateKey", "ProductSubcategoryKey", "EnglishProductName",
    "StandardCost", "FinishedGoodsFlag", "SafetyStockLevel", "ReorderPoint", "DaysToManufacture",
    "DealerPrice", "Class", "EnglishDescription", "StartDate", "EndDate", "Status",
)
# The employee flags are five-character text columns in the warehouse ('False' fits).
EMPLOYEE_FLAG_LIMITS: Mapping[str, int] = {"SalariedFlag": 5, "CurrentFlag": 5, "SalesPersonFlag": 5}
# Longest text, in characters, that each warehouse column of the customer dimension holds.
CUSTOMER_TEXT_LIMITS: Mapping[str, int] = {
    "CustomerAlternateKey": 50, "Title": 500, "FirstName": 500, "MiddleName": 500,
    "LastName": 500, "FullName": 500, "MaritalStatus": 10, "Gender": 10, "EmailAddress": 500,
    "SalaryBucket": 50, "EnglishEducation": 50, "EnglishOccupation": 50, "HouseOwnerFlag": 50,
    "AddressLine1": 500, "AddressLine2": 500, "Phone": 50, "CommuteDistance": 50,
}


# ---------------------------------------------------------------------------
# Shapes of the four dimension loads


def dim_customer(staged: DataFrame) -> DataFrame:
    """The 25-column customer dimension: staged columns plus Title, FullName, SalaryBucket."""
    c = F.col
    return staged.select(
        c("CustomerKey"), c("GeographyKey"), c("CustomerAlternateKey"),
        derive_title("MaritalStatus", "Gender").alias("Title"),
        c("FirstName"), c("MiddleName"), c("LastName"),
        full_name("FirstName", "MiddleName", "LastName").alias("FullName"),
        c("BirthDate"), c("MaritalStatus"), c("Gender"), c("EmailAddress"), c("YearlyIncome"),
        salary_bucket("YearlyIncome").alias("SalaryBucket"),
        c("TotalChildren"), c("NumberChildrenAtHome"), c("EnglishEducation"),
        c("EnglishOccupation"), c("HouseOwnerFlag"), c("NumberCarsOwned"), c("AddressLine1"),
        c("AddressLine2"), c("Phone"), c("DateFirstPurchase"), c("CommuteDistance"))


def dim_employee(staged: DataFrame) -> DataFrame:
    """The 29-column employee dimension: staged values plus FullName; Title passes through."""
    derived = {"FullName": full_name("FirstName", "MiddleName", "LastName")}
    return staged.select(*[derived[n].alias(n) if n in derived else F.col(n)
                           for n in EMPLOYEE_COLUMNS])


def dim_account(staged: DataFrame) -> DataFrame:
    """The seven account columns, values unchanged; extra staged columns dropped."""
    return staged.select(*ACCOUNT_COLUMNS)


def dim_product(staged: DataFrame) -> DataFrame:
    """The product dimension: missing cost and dealer price become 0, times become dates."""
    derived = {
        "StandardCost": F.coalesce(F.col("StandardCost"), F.lit(0)).cast("decimal(19,4)"),
        "DealerPrice": F.coalesce(F.col("DealerPrice"), F.lit(0)).cast("decimal(19,4)"),
        "StartDate": F.to_date("StartDate"),
        "EndDate": F.to_date("EndDate"),
    }
    return staged.select(*[derived[n].alias(n) if n in derived else F.col(n)
                           for n in PRODUCT_COLUMNS])


def load_dimension(spark: SparkSession, dim: DataFrame, staging_table: str | None,
                   jdbc_url: str | None = None, warehouse_table: str | None = None,
                   jdbc_properties: Mapping[str, str] | None = None,
                   location: str | None = None,
                   text_limits: Mapping[str, int] | None = None) -> DataFrame:
    """Materialise ``dim`` as a catalog table (if named) and reload the warehouse table.

    The catalog table is dropped and recreated; the warehouse table is truncated and
    refilled so its column definitions survive. Returns what was loaded, read back
    from the catalog table when there is one.
    """
    loaded = replace_table(spark, dim, staging_table, location) if staging_table else dim
    if jdbc_url and warehouse_table:
        write_jdbc_overwrite(loaded, jdbc_url, warehouse_table, jdbc_properties,
                             text_limits=text_limits)
    return loaded


def dim_customer_load(spark: SparkSession, root: str, table: str = "dim_customer_tgt",
                      jdbc_url: str | None = None) -> DataFrame:
    """Customer dimension load: derive, replace the catalog table, reload DimCustomer."""
    return load_dimension(spark, dim_customer(read_table(spark, root, "customer_staging")),
                          table, jdbc_url, "DimCustomer", location=fresh_dir(spark, table),
                          text_limits=CUSTOMER_TEXT_LIMITS)


def require_lengths(df: DataFrame, key: str, limits: Mapping[str, int]) -> DataFrame:
    """Fail before loading when any value is longer than its target column allows."""
    found = length_violations(df, key, limits).limit(5).collect()
    if found:
        listed = ", ".join(f"{r[key]}.{r.column_name} ({r.text_length} > {r.max_length})" for r in found)
        raise ValueError(f"values too long for the target columns: {listed}")
    return df


def dim_employee_load(spark: SparkSession, root: str, table: str = "dim_employee_tgt",
                      jdbc_url: str | None = None) -> DataFrame:
    """Employee dimension load: derive, check the flags fit, replace the catalog table, reload."""
    dim = require_lengths(dim_employee(read_table(spark, root, "employee_staging")), "EmployeeKey",
                          EMPLOYEE_FLAG_LIMITS)
    return load_dimension(spark, dim, table, jdbc_url, "DimEmployee", location=fresh_dir(spark, table),
                          text_limits=EMPLOYEE_FLAG_LIMITS)


def dim_account_load(spark: SparkSession, root: str, jdbc_url: str | None = None) -> DataFrame:
    """Account dimension load: project seven columns and reload DimAccount (no staging table)."""
    return load_dimension(spark, dim_account(read_table(spark, root, "account_staging")),
                          None, jdbc_url, "DimAccount")


def dim_product_load(spark: SparkSession, root: str, table: str = "dim_product_tgt",
                     jdbc_url: str | None = None) -> DataFrame:
    """Product dimension load: default money to 0, dates from times, reload DimProduct."""
    return load_dimension(spark, dim_product(read_table(spark, root, "product_staging")),
                          table, jdbc_url, "DimProduct", location=fresh_dir(spark, table))


def read_currency_dimension(spark: SparkSession, url: str, table: str = "DimCurrency",
                            lower: int = 0, upper: int = 1000, partitions: int = 4,
                            properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read the warehouse currency dimension in parallel key ranges."""
    return scan_jdbc_table(spark, url, table, properties, "CurrencyKey", lower, upper, partitions)


def currency_dimension_read(spark: SparkSession, root: str, jdbc_url: str | None = None) -> DataFrame:
    """The whole currency dimension, unchanged; from the warehouse when a URL is given."""
    if jdbc_url:
        return read_currency_dimension(spark, jdbc_url)
    return read_table(spark, root, "currency_staging").select(
        "CurrencyKey", "CurrencyAlternateKey", "CurrencyName")


# ---------------------------------------------------------------------------
# Customer dimension quality


def customer_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Every staged row of the ``n`` smallest distinct customer keys (a repeatable preview).

    The key list is a top-n, taken per partition and merged, so it never sorts the
    whole table; the rows then come from a semi-join with that short list.
    """
    staged = read_table(spark, root, "customer_staging")
    keys = limit_rows(keep_not_null(staged.select("CustomerKey"), "CustomerKey").distinct(), n,
                      ["CustomerKey"])
    # The key list holds at most n rows, so broadcasting it is bounded.
    return staged.join(F.broadcast(keys), "CustomerKey", "left_semi").select(*CUSTOMER_STAGED)


def dim_customer_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension values longer than the warehouse's text columns allow."""
    dim = dim_customer(read_table(spark, root, "customer_staging"))
    return length_violations(dim, "CustomerKey", CUSTOMER_TEXT_LIMITS)


def customer_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys staged more than once, with the number of copies and distinct versions.

    Grouping first by all 22 columns (NULL equal to NULL) yields the distinct
    versions and their copy counts; a second grouping by key adds them up.
    """
    staged = read_table(spark, root, "customer_staging")
    versions = staged.groupBy(*CUSTOMER_STAGED).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("CustomerKey").agg(F.sum("n").cast("bigint").alias("copies"),
                                                  F.count(F.lit(1)).alias("versions"))
    return (per_key.where(F.col("copies") > 1)
                   .select("CustomerKey", "copies", "versions",
                           (F.col("versions") > 1).alias("conflicting")))


def customer_code_quality(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each raw Gender and MaritalStatus code, with the label it decodes to."""
    staged = read_table(spark, root, "customer_staging")
    codes = staged.select(F.inline(F.array(
        F.struct(F.lit("Gender").alias("column_name"), F.col("Gender").alias("code")),
        F.struct(F.lit("MaritalStatus").alias("column_name"), F.col("MaritalStatus").alias("code")))))
    counts = codes.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("rows"))
    decoded = F.when(F.col("column_name") == "Gender", decode_gender("code")).otherwise(
        decode_marital_status("code"))
    return counts.select("column_name", "code", "rows", decoded.alias("decoded"))


def salary_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows, distinct customers and NULL incomes per salary band."""
    staged = read_table(spark, root, "customer_staging")
    return staged.groupBy(salary_bucket("YearlyIncome").alias("salary_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("CustomerKey").alias("customers"),
        F.count_if(F.col("YearlyIncome").isNull()).alias("null_income"))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys linked by a shared e-mail (trimmed, lower-cased) or an equal phone.

    Every shared value links its keys to the value's smallest key (a star, never
    all pairs), and the connected components of those links form the clusters.
    Only clusters of two or more keys are returned.
    """
    staged = read_table(spark, root, "customer_staging")
    phone = F.when(F.col("Phone") != "", F.col("Phone"))
    values = staged.select("CustomerKey", F.inline(F.array(
        F.struct(F.lit("email").alias("kind"), normalized_email("EmailAddress").alias("value")),
        F.struct(F.lit("phone").alias("kind"), phone.alias("value")))))
    pairs = values.where(F.col("value").isNotNull()).distinct()
    hubs = (pairs.groupBy("kind", "value").agg(F.min("CustomerKey").alias("hub"),
                                               F.count(F.lit(1)).alias("keys"))
                 .where(F.col("keys") > 1))
    hubs = hubs.select(F.col("kind").alias("h_kind"), F.col("value").alias("h_value"), "hub")
    edges = (pairs.join(hubs, (F.col("kind") == F.col("h_kind")) & (F.col("value") == F.col("h_value")))
             .where(F.col("CustomerKey") != F.col("hub"))
             .select(F.col("CustomerKey").alias("src"), F.col("hub").alias("dst")))
    comp = connected_components(edges)
    sizes = comp.groupBy(F.col("component").alias("c_id")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, F.col("component") == F.col("c_id")).select(
        F.col("vertex").alias("CustomerKey"), F.col("component").alias("cluster_id"), "cluster_size")


# ---------------------------------------------------------------------------
# Employee and product reports


def employee_current_roster(spark: SparkSession, root: str) -> DataFrame:
    """Open employee versions with department, title and the manager's name."""
    emp = read_table(spark, root, "employee_staging")
    current = emp.where(F.col("EndDate").isNull())
    names = emp.select(F.col("EmployeeKey").alias("m_key"),
                       F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName")).alias("manager_name"))
    j = current.withColumn("manager_key", F.col("ParentEmployeeKey")).join(names, F.col("manager_key") == F.col("m_key"), "left")
    return j.select("EmployeeKey", "EmployeeNationalIDAlternateKey",
                    full_name("FirstName", "MiddleName", "LastName").alias("FullName"),
                    "DepartmentName", "Title", "manager_key", "manager_name")


def employee_department_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Current headcount, salaried and sales people, and mean base rate per department."""
    emp = read_table(spark, root, "employee_staging").where(F.col("EndDate").isNull())
    return emp.groupBy("DepartmentName").agg(
        F.countDistinct("EmployeeNationalIDAlternateKey").alias("headcount"),
        F.count_if(F.col("SalariedFlag") == "True").alias("salaried"),
        F.count_if(F.col("SalesPersonFlag") == "True").alias("sales_people"),
        # Exact decimal sum over the count, in double: avg() of a decimal rounds at scale 8.
        F.try_divide(F.sum("BaseRate").cast("double"), F.count("BaseRate")).alias("avg_base_rate"))


def product_current_version(spark: SparkSession, root: str) -> DataFrame:
    """The open version of each product, latest start first, shaped like the product load."""
    staged = read_table(spark, root, "product_staging")
    open_rows = staged.where(F.col("EndDate").isNull())
    keyed = open_rows.where(F.col("ProductAlternateKey").isNotNull())
    w = Window.partitionBy("ProductAlternateKey").orderBy(F.col("StartDate").desc(),
                                                          F.col("ProductKey").desc())
    latest = keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    unkeyed = open_rows.where(F.col("ProductAlternateKey").isNull())
    return dim_product(latest.unionByName(unkeyed))


def product_cost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products with several versions: first and latest key and standard cost."""
    staged = read_table(spark, root, "product_staging").where(F.col("ProductAlternateKey").isNotNull())
    order = F.struct("StartDate", "ProductKey")
    v = F.struct("ProductKey", "StandardCost")
    g = staged.groupBy("ProductAlternateKey").agg(
        F.count(F.lit(1)).alias("versions"), F.min_by(v, order).alias("first"),
        F.max_by(v, order).alias("latest"))
    return g.where(F.col("versions") >= 2).select(
        "ProductAlternateKey", "versions", F.col("first.ProductKey").alias("first_key"),
        F.col("latest.ProductKey").alias("latest_key"),
        F.col("first.StandardCost").alias("first_cost"),
        F.col("latest.StandardCost").alias("latest_cost"),
        (F.col("latest.StandardCost") - F.col("first.StandardCost")).cast("decimal(20,4)")
        .alias("cost_change"))
