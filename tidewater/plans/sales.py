"""Internet-sales jobs: monthly customer aggregates, fact versioning and sales reports.

Conventions shared by every job here:

* ``month_key`` is the first six characters of ``OrderDateKey`` as text.
* "Current lines" are the fact with each order line once, as of its greatest
  ``LoadedAt`` (in-file repeats collapse, later corrections win).
* Facts are joined to customers only after they are summed per (month, customer):
  the join then sees one row per customer and month however many lines a bulk
  buyer has, and summing the partial sums again gives the same totals as joining
  first, because every staged row of a key receives the key's whole partial sum.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidewater.functions import (
    decode_gender,
    decode_marital_status,
    derive_title,
    full_name,
    month_key,
    month_key_prefix_filter,
    order_month,
    salary_bucket,
    valid_month,
)
from tidewater.operators.approx import approx_distinct, approx_quantiles
from tidewater.operators.dedup import latest_per_key
from tidewater.operators.filters import keep_at_least_rounded, keep_codes, keep_order_month
from tidewater.session import checkpoint_root, fresh_dir
from tidewater.sinks.files import complete_folders, replace_partitions, write_month, write_parquet
from tidewater.sinks.jdbc import conform_schema, write_jdbc_append
from tidewater.sources.files import read_table, sql_over_views

LOG = logging.getLogger(__name__)
_TABLE_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")
FACT = "fact_internet_sales"
CUSTOMER = "customer_staging"
MONEY = DecimalType(29, 4)
ORDER_LINE = ("SalesOrderNumber", "SalesOrderLineNumber")
DEFAULT_MONTH = "202007"
MIN_INCOME = 8000
FILTER_GENDERS = ("M", "F")
#: Customer keys that may be sent to every task.
SENT_KEYS = 500_000

FACT_COLUMNS = (
    "SalesOrderNumber", "SalesOrderLineNumber", "RevisionNumber", "ProductKey", "OrderDateKey",
    "DueDateKey", "ShipDateKey", "CustomerKey", "PromotionKey", "CurrencyKey", "SalesTerritoryKey",
    "OrderQuantity", "UnitPrice", "UnitPriceDiscountPct", "ProductStandardCost", "SalesAmount",
    "TaxAmt", "Freight", "CarrierTrackingNumber", "CustomerPONumber", "OrderDate", "LoadMonth",
    "LoadedAt",
)
AGG_COLUMNS = ("month_key", "first_name", "last_name", "full_name", "email_address", "gender",
               "marital_status", "total_sales")
# Column names and types of the warehouse aggregate table.
WAREHOUSE_AGG_COLUMNS = (
    ("MonthKey", "string"), ("FirstName", "string"), ("LastName", "string"),
    ("FullName", "string"), ("EmailAddress", "string"), ("Gender", "string"),
    ("MaritalStatus", "string"), ("TotalSales", "decimal(29,4)"),
)
WAREHOUSE_AGG_RENAMES = {"MonthKey": "month_key", "FirstName": "first_name",
                         "LastName": "last_name", "FullName": "full_name",
                         "EmailAddress": "email_address", "Gender": "gender",
                         "MaritalStatus": "marital_status", "TotalSales": "total_sales"}


# ---------------------------------------------------------------------------
# Building blocks


def current_lines(fact: DataFrame) -> DataFrame:
    """Each order line once: its row with the greatest ``LoadedAt``.

    Rows equal in order line and ``LoadedAt`` are copies, so which of them survives
    does not matter.
    """
    return latest_per_key(fact, ORDER_LINE, [F.col("LoadedAt").desc()])


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def customer_attribute_sales(fact: DataFrame, customer: DataFrame, *,
                             income_min: int | None = None,
                             genders: Sequence[str] | None = None,
                             extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sales per month and customer attribute group, labels decoded after grouping.

    Groups are (``extra_keys``, month_key, FirstName, LastName, full name,
    EmailAddress, raw Gender, raw MaritalStatus); two groups whose raw codes differ
    but decode alike stay two rows. ``income_min`` keeps customers whose income
    rounded half-up is at least the bound; ``genders`` keeps exact gender codes.
    Unmatched facts vanish; a key staged twice counts its facts twice.
    """
    keys = [*extra_keys]
    partial = (fact.groupBy(*keys, month_key("OrderDateKey").alias("month_key"), "CustomerKey")
                   .agg(F.sum("SalesAmount").alias("part_sales")))
    cust = customer.select("CustomerKey", "FirstName", "MiddleName", "LastName", "EmailAddress",
                           "Gender", "MaritalStatus", "YearlyIncome")
    if income_min is not None:
        cust = keep_at_least_rounded(cust, "YearlyIncome", income_min)
    if genders is not None:
        cust = keep_codes(cust, "Gender", genders)
    joined = partial.join(cust, "CustomerKey", "inner")
    grouped = joined.groupBy(
        *keys, "month_key", "FirstName", "LastName",
        full_name("FirstName", "MiddleName", "LastName").alias("full_name"),
        "EmailAddress", "Gender", "MaritalStatus",
    ).agg(F.sum("part_sales").alias("total_sales"))
    return grouped.select(
        *keys, "month_key", F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"), "full_name",
        F.col("EmailAddress").alias("email_address"),
        decode_gender("Gender").alias("gender"),
        decode_marital_status("MaritalStatus").alias("marital_status"),
        _money(F.col("total_sales")).alias("total_sales"))


def monthly_file_sales(fact: DataFrame, customer: DataFrame, month: str) -> DataFrame:
    """Sales of one monthly fact file per customer attribute group, filtered customers only.

    Rows of file ``month`` only (``LoadMonth``); late rows keep their own earlier
    month_key. Customers need a rounded income of at least 8000 and gender code
    exactly 'M' or 'F'.
    """
    rows = fact.where(F.col("LoadMonth") == int(valid_month(month)))
    return customer_attribute_sales(rows, customer, income_min=MIN_INCOME, genders=FILTER_GENDERS)


# The monthly file aggregate as Spark SQL over named views; the month is a bound parameter.
MONTHLY_FILE_SALES_SPARK_SQL = """
SELECT month_key, FirstName AS first_name, LastName AS last_name, full_name,
       EmailAddress AS email_address,
       CASE WHEN upper(Gender) = 'M' THEN 'Male' WHEN upper(Gender) = 'F' THEN 'Female'
            ELSE 'Undefined' END AS gender,
       CASE WHEN MaritalStatus = 'S' THEN 'Single' WHEN MaritalStatus = 'M' THEN 'Married'
            ELSE 'Undefined' END AS marital_status,
       CAST(sum(part_sales) AS DECIMAL(29,4)) AS total_sales
FROM (SELECT substr(CAST(OrderDateKey AS STRING), 1, 6) AS month_key, CustomerKey,
             sum(SalesAmount) AS part_sales
      FROM fact_rows WHERE LoadMonth = :month GROUP BY 1, 2) f
JOIN (SELECT CustomerKey, FirstName, LastName, EmailAddress, Gender, MaritalStatus,
             concat(FirstName, ' ', MiddleName, ' ', LastName) AS full_name
      FROM customer_rows
      WHERE round(YearlyIncome, 0) >= :min_income AND Gender IN ('M', 'F')) c
  ON f.CustomerKey = c.CustomerKey
GROUP BY month_key, FirstName, LastName, full_name, EmailAddress, Gender, MaritalStatus
"""


def monthly_file_sales_sql(spark: SparkSession, fact: DataFrame, customer: DataFrame,
                           month: str) -> DataFrame:
    """:func:`monthly_file_sales` written as SQL over temporary views, for SQL-first teams."""
    return sql_over_views(spark, MONTHLY_FILE_SALES_SPARK_SQL,
                          {"fact_rows": fact, "customer_rows": customer},
                          {"month": int(valid_month(month)), "min_income": MIN_INCOME})


def order_month_sales(fact: DataFrame, customer: DataFrame, month: str) -> DataFrame:
    """Sales of one order month per customer attribute group, with no customer filter.

    Every fact row whose OrderDateKey text starts with ``month`` counts, whatever
    file it came in; the test is written as integer ranges so it is pushed to the scan.
    """
    return customer_attribute_sales(keep_order_month(fact, "OrderDateKey", month), customer)


# ---------------------------------------------------------------------------
# Monthly file jobs


def write_monthly_customer_sales(spark: SparkSession, fact: DataFrame, customer: DataFrame,
                                 out_root: str, month: str) -> str:
    """Replace month ``month``'s single-file aggregate under ``out_root``.

    The month's folder ``load_month=<month>`` is swapped in at job commit, so other
    months are untouched and a half-written month is never visible. Returns the
    completion message.
    """
    month = valid_month(month)
    # The aggregate is small next to the fact: materialise it once, then test and write it.
    checkpoint_root(spark)
    rows = monthly_file_sales(fact, customer, month).checkpoint(eager=True)
    if rows.isEmpty():
        # No rows: the month's folder is still replaced, by one empty file.
        rows.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/load_month={month}")
    else:
        write_month(rows, out_root, month)
    return f"Sales monthly aggregate completed for month key: {month}"


def monthly_customer_sales(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                           out_root: str | None = None) -> DataFrame:
    """Run the monthly file job for ``month`` and return the rows it wrote."""
    month = valid_month(month)
    out_root = out_root or fresh_dir(spark, "monthly_customer_sales")
    fact = read_table(spark, root, FACT)
    write_monthly_customer_sales(spark, fact, read_table(spark, root, CUSTOMER), out_root, month)
    return spark.read.parquet(f"{out_root}/load_month={month}").select(*AGG_COLUMNS)


def backfill_monthly_customer_sales(spark: SparkSession, fact: DataFrame, customer: DataFrame,
                                    out_root: str, months: Sequence[str] | None = None,
                                    restart: bool = True) -> list[str]:
    """Run the monthly file job for many file months in one Spark job.

    ``months`` defaults to every LoadMonth of the fact. With ``restart`` months
    whose folder already exists are skipped; a folder only appears when its write
    commits, so a stopped run leaves no folder that looks complete. Each pending
    month's folder is replaced as a whole. Returns the months written.
    """
    if months is None:
        months = [str(r.m) for r in fact.select(F.col("LoadMonth").alias("m")).distinct().collect()]
    months = sorted({valid_month(m) for m in months})
    done = set(complete_folders(spark, out_root, "load_month")) if restart else set()
    todo = [m for m in months if m not in done]
    if not todo:
        return []
    rows = fact.where(F.col("LoadMonth").isin([int(m) for m in todo]))
    out = customer_attribute_sales(rows, customer, income_min=MIN_INCOME, genders=FILTER_GENDERS,
                                   extra_keys=["LoadMonth"])
    out = out.withColumn("load_month", F.col("LoadMonth").cast("string")).drop("LoadMonth")
    # The aggregate is small next to the fact: materialise it once, then list and write it.
    checkpoint_root(spark)
    out = out.checkpoint(eager=True)
    with_rows = {r.load_month for r in out.select("load_month").distinct().collect()}
    (out.repartition("load_month").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("load_month").parquet(out_root))
    empty = out.drop("load_month").limit(0)
    for m in sorted(set(todo) - with_rows):
        # No rows for this month: its folder is still replaced, by one empty file.
        empty.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/load_month={m}")
    return todo


def monthly_customer_sales_backfill(spark: SparkSession, root: str,
                                    out_root: str | None = None) -> DataFrame:
    """Backfill every file month and return all folders, tagged with their load month."""
    out_root = out_root or fresh_dir(spark, "monthly_customer_sales_backfill")
    backfill_monthly_customer_sales(spark, read_table(spark, root, FACT),
                                    read_table(spark, root, CUSTOMER), out_root)
    return read_monthly_folders(spark, out_root)


def read_monthly_folders(spark: SparkSession, out_root: str) -> DataFrame:
    """Read every committed ``load_month=`` folder, load_month as text."""
    months = complete_folders(spark, out_root, "load_month")
    if not months:
        raise FileNotFoundError(f"no committed month folders under {out_root}")
    paths = [f"{out_root}/load_month={m}" for m in months]
    df = spark.read.option("basePath", out_root).parquet(*paths)
    return df.select(F.col("load_month").cast("string").alias("load_month"), *AGG_COLUMNS)


# ---------------------------------------------------------------------------
# Warehouse aggregate jobs


def warehouse_month_rows(fact: DataFrame, customer: DataFrame, month: str) -> DataFrame:
    """The aggregate rows for order month ``month`` in the warehouse table's columns."""
    return conform_schema(order_month_sales(fact, customer, month), WAREHOUSE_AGG_COLUMNS,
                          WAREHOUSE_AGG_RENAMES)


def append_warehouse_month(fact: DataFrame, customer: DataFrame, month: str, url: str,
                           table: str = "FactInternetSalesAgg",
                           properties: dict[str, str] | None = None) -> None:
    """Append one order month to the warehouse aggregate; a rerun appends it again."""
    write_jdbc_append(warehouse_month_rows(fact, customer, month), url, table, properties)


def append_month_to_table(spark: SparkSession, fact: DataFrame, customer: DataFrame, month: str,
                          table: str) -> DataFrame:
    """Append one order month to a catalog table in the warehouse columns; reruns append again."""
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"not a table identifier: {table!r}")
    warehouse_month_rows(fact, customer, month).write.mode("append").saveAsTable(table)
    return spark.table(table)


def warehouse_customer_sales(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Order-month aggregate with no customer filter, as appended to the warehouse."""
    return order_month_sales(read_table(spark, root, FACT), read_table(spark, root, CUSTOMER),
                             valid_month(month))


def replace_warehouse_months(fact: DataFrame, customer: DataFrame, target: str,
                             months: Sequence[str]) -> None:
    """Load order months into a month-partitioned aggregate, replacing their rows.

    All months go through one Spark job; each month's partition is swapped in at
    commit (dynamic partition overwrite), so rows of other months stay, reruns and
    reordering give the same table, and a failed load keeps the previous rows. Every
    loaded month also gets one marker row (``loaded_marker`` true), so its partition
    is rewritten even when its aggregate has no rows; readers drop the markers.
    """
    months = sorted({valid_month(m) for m in months})
    wanted = reduce(Column.__or__, [month_key_prefix_filter("OrderDateKey", m) for m in months], F.lit(False))
    out = customer_attribute_sales(fact.where(wanted), customer).withColumn("loaded_marker", F.lit(False))
    spark = fact.sparkSession
    markers = spark.createDataFrame([(m,) for m in months], "month_key string").select(
        *[F.lit(None).cast(out.schema[c].dataType).alias(c) if c != "month_key" else F.col(c)
          for c in out.columns if c != "loaded_marker"], F.lit(True).alias("loaded_marker"))
    # Aggregated rows per month are bounded by its customer groups: hash on the month alone.
    replace_partitions(out.unionByName(markers), target, "month_key", files_per_key=1)


def read_month_partitioned(spark: SparkSession, target: str) -> DataFrame:
    """Read a month-partitioned aggregate, month_key kept as text, markers left out."""
    schema = ("first_name string, last_name string, full_name string, email_address string, "
              "gender string, marital_status string, total_sales decimal(29,4), "
              "loaded_marker boolean, month_key string")
    t = spark.read.schema(schema).parquet(target)
    return t.where(~F.col("loaded_marker")).select(*AGG_COLUMNS)


def warehouse_sales_month_replace(spark: SparkSession, root: str,
                                  target: str | None = None) -> DataFrame:
    """Load every order month present into the idempotent aggregate and return the table."""
    target = target or fresh_dir(spark, "warehouse_sales_month_replace")
    fact = read_table(spark, root, FACT)
    months = [r.m for r in fact.select(month_key("OrderDateKey").alias("m")).distinct().collect()
              if r.m is not None]
    replace_warehouse_months(fact, read_table(spark, root, CUSTOMER), target, months)
    return read_month_partitioned(spark, target)


# ---------------------------------------------------------------------------
# Fact versioning and reconciliation


def fact_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated fact: each order line once, as of its latest load."""
    return current_lines(read_table(spark, root, FACT)).select(*FACT_COLUMNS)


def late_arrivals(fact: DataFrame) -> DataFrame:
    """Per file month: rows, rows of earlier or later order months, oldest month, late amount."""
    om = order_month("OrderDateKey")
    late = om < F.col("LoadMonth")
    return fact.groupBy("LoadMonth").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(om > F.col("LoadMonth")).alias("early_rows"),
        F.min(om).alias("oldest_order_month"),
        _money(F.sum(F.when(late, F.col("SalesAmount")))).alias("late_amount"))


def fact_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each monthly file belong to earlier order months."""
    return late_arrivals(read_table(spark, root, FACT))


def month_reconciliation(fact: DataFrame) -> DataFrame:
    """Sales by file month against sales by order month, in one aggregate.

    Each row is emitted twice, once under its file month and once under its order
    month, so a single grouping yields both sides without a join.
    """
    sides = F.array(
        F.struct(F.col("LoadMonth").alias("month"), F.col("SalesAmount").alias("file_amt"),
                 F.lit(None).cast("decimal(19,4)").alias("order_amt")),
        F.struct(order_month("OrderDateKey").alias("month"),
                 F.lit(None).cast("decimal(19,4)").alias("file_amt"),
                 F.col("SalesAmount").alias("order_amt")))
    both = fact.select(F.inline(sides))
    g = both.groupBy("month").agg(_money(F.sum("file_amt")).alias("by_file"),
                                  _money(F.sum("order_amt")).alias("by_order"))
    diff = (F.coalesce("by_file", F.lit(0)) - F.coalesce("by_order", F.lit(0))).cast("decimal(30,4)")
    return g.select(F.col("month").cast("int").alias("month"), "by_file", "by_order",
                    diff.alias("difference"))


def load_vs_order_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile sales counted by file month with sales counted by order month."""
    return month_reconciliation(read_table(spark, root, FACT))


def orphan_rows(fact: DataFrame, customer: DataFrame, sent_keys: int = SENT_KEYS) -> DataFrame:
    """Fact rows whose CustomerKey names no staged customer (NULL keys included).

    The orphan keys are found first, from keys alone. Up to ``sent_keys`` of them go to every task, and
    the fact stays where it is. More are dealt out with the fact, whose rows then pass by a
    hashed table of keys: neither way sorts or holds the rows of a customer with very many.
    """
    checkpoint_root(fact.sparkSession)
    sides = fact.select("CustomerKey", F.lit(False).alias("staged")).union(customer.select("CustomerKey", F.lit(True)))
    orphans = (sides.groupBy("CustomerKey").agg(F.max("staged").alias("staged"))
               .where(~F.col("staged") | F.col("CustomerKey").isNull()).select(F.col("CustomerKey").alias("orphan")).checkpoint())
    orphans = orphans.hint("broadcast" if orphans.count() <= sent_keys else "shuffle_hash")
    return fact.join(orphans, F.col("CustomerKey").eqNullSafe(F.col("orphan")), "left_semi").select(*FACT_COLUMNS)


def quarantine_orphans(fact: DataFrame, customer: DataFrame, folder: str) -> int:
    """Write orphan fact rows to ``folder`` and return how many there are."""
    write_parquet(orphan_rows(fact, customer), folder)
    orphans = fact.sparkSession.read.parquet(folder).count()
    LOG.info("%d fact rows without a staged customer written to %s", orphans, folder)
    return orphans


def orphan_sales_quarantine(spark: SparkSession, root: str,
                            folder: str | None = None) -> DataFrame:
    """Set orphan fact rows aside in a quarantine folder and return them."""
    folder = folder or fresh_dir(spark, "orphan_sales_quarantine")
    quarantine_orphans(read_table(spark, root, FACT), read_table(spark, root, CUSTOMER), folder)
    return spark.read.parquet(folder).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Sales reports over current lines


def _lines_with_month(spark: SparkSession, root: str) -> DataFrame:
    return current_lines(read_table(spark, root, FACT)).withColumn(
        "month_key", month_key("OrderDateKey"))


def sales_by_customer_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, lines, quantity and sales per customer key (orphans included).

    Summed first per order, so the distinct order count is a plain count and the
    bulk buyer's lines are spread over many order groups.
    """
    lines = _lines_with_month(spark, root)
    per_order = lines.groupBy("month_key", "CustomerKey", "SalesOrderNumber").agg(
        F.count(F.lit(1)).alias("n"), F.sum("OrderQuantity").alias("q"),
        F.sum("SalesAmount").alias("s"))
    return per_order.groupBy("month_key", "CustomerKey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n").alias("lines"),
        F.sum("q").cast("bigint").alias("quantity"), _money(F.sum("s")).alias("total_sales"))


def _customer_label_sales(lines: DataFrame, customer: DataFrame, label: Column,
                          label_name: str) -> DataFrame:
    partial = lines.groupBy("month_key", "CustomerKey").agg(F.sum("SalesAmount").alias("s"))
    labelled = customer.select("CustomerKey", label.alias(label_name))
    joined = partial.join(labelled, "CustomerKey", "inner")
    per_key = joined.groupBy("month_key", label_name, "CustomerKey").agg(F.sum("s").alias("s"))
    return per_key.groupBy("month_key", label_name).agg(
        F.count(F.lit(1)).alias("customers"), _money(F.sum("s")).alias("total_sales"))


def sales_by_salary_bucket_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales and distinct customers per salary band."""
    return _customer_label_sales(_lines_with_month(spark, root), read_table(spark, root, CUSTOMER),
                                 salary_bucket("YearlyIncome"), "salary_bucket")


def sales_by_title_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales and distinct customers per derived title (NULL title its own group)."""
    return _customer_label_sales(_lines_with_month(spark, root), read_table(spark, root, CUSTOMER),
                                 derive_title("MaritalStatus", "Gender"), "title")


def sales_by_gender_marital(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines and sales per decoded gender and marital label, all fact rows counted."""
    fact = read_table(spark, root, FACT)
    partial = fact.groupBy(month_key("OrderDateKey").alias("month_key"), "CustomerKey").agg(
        F.count(F.lit(1)).alias("n"), F.sum("SalesAmount").alias("s"))
    cust = read_table(spark, root, CUSTOMER).select(
        "CustomerKey", decode_gender("Gender").alias("gender"),
        decode_marital_status("MaritalStatus").alias("marital_status"))
    joined = partial.join(cust, "CustomerKey", "inner")
    return joined.groupBy("month_key", "gender", "marital_status").agg(
        F.sum("n").cast("bigint").alias("lines"), _money(F.sum("s")).alias("total_sales"))


def customer_lifetime_sales(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history first and last order, active months, orders, lines, sales and returns."""
    lines = _lines_with_month(spark, root)
    per_order = lines.groupBy("CustomerKey", "SalesOrderNumber", "month_key").agg(
        F.min("OrderDate").alias("first"), F.max("OrderDate").alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum("SalesAmount").alias("s"),
        F.count_if(F.col("SalesAmount") < 0).alias("r"))
    return per_order.groupBy("CustomerKey").agg(
        F.min("first").alias("first_order"), F.max("last").alias("last_order"),
        F.countDistinct("month_key").alias("months_active"),
        F.countDistinct("SalesOrderNumber").alias("orders"),
        F.sum("n").cast("bigint").alias("lines"), _money(F.sum("s")).alias("total_sales"),
        F.sum("r").cast("bigint").alias("returns"))


def top_customers_per_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest sales per order month, ties kept (SQL RANK).

    Spark applies the rank limit per map task before the shuffle (window group
    limit), so a month never gathers all its customers in one task.
    """
    lines = _lines_with_month(spark, root)
    totals = (lines.groupBy("month_key", "CustomerKey")
                   .agg(_money(F.sum("SalesAmount")).alias("total_sales"))
                   .where(F.col("total_sales").isNotNull()))
    w = Window.partitionBy("month_key").orderBy(F.col("total_sales").desc())
    return (totals.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
                  .select("month_key", "CustomerKey", "total_sales", F.col("rank").cast("int")))


def _previous_month_key(mk: Column) -> Column:
    first = F.make_date(F.substring(mk, 1, 4).cast("int"), F.substring(mk, 5, 2).cast("int"), F.lit(1))
    return F.date_format(F.add_months(first, -1), "yyyyMM")


def monthly_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per order month and the change against the previous calendar month.

    The previous month is found with an equi-join on the computed previous month
    key; both sides hold one row per month.
    """
    lines = _lines_with_month(spark, root)
    totals = lines.groupBy("month_key").agg(F.count(F.lit(1)).alias("lines"),
                                            _money(F.sum("SalesAmount")).alias("total_sales"))
    prev = totals.select(F.col("month_key").alias("prev_key"), F.col("total_sales").alias("previous_sales"))
    valid = F.col("month_key").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")
    keyed = totals.withColumn("prev_key", F.when(valid, _previous_month_key(F.col("month_key"))))
    joined = keyed.join(prev, "prev_key", "left")
    growth = F.when(F.col("previous_sales") != 0,
                    (F.col("total_sales") - F.col("previous_sales")).cast("double")
                    / F.col("previous_sales").cast("double"))
    return joined.select("month_key", "lines", "total_sales", "previous_sales",
                         growth.alias("growth"))


def product_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly quantity, sales, cost and margin per product version, named from the dimension."""
    lines = _lines_with_month(spark, root)
    g = lines.groupBy("month_key", "ProductKey").agg(
        F.sum("OrderQuantity").cast("bigint").alias("quantity"),
        _money(F.sum("SalesAmount")).alias("total_sales"),
        F.sum(F.col("ProductStandardCost") * F.col("OrderQuantity")).cast("decimal(38,4)").alias("total_cost"))
    product = read_table(spark, root, "product_staging").select(
        "ProductKey", "ProductAlternateKey", "EnglishProductName")
    j = g.join(product, "ProductKey", "left")
    margin = (F.col("total_sales") - F.col("total_cost")).cast("decimal(38,4)")
    return j.select("month_key", "ProductKey", "ProductAlternateKey", "EnglishProductName",
                    "quantity", "total_sales", "total_cost", margin.alias("margin"))


def customer_cohort_sales(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales by customers grouped by the year of their first purchase."""
    lines = current_lines(read_table(spark, root, FACT))
    partial = lines.groupBy(F.year("OrderDate").alias("order_year"), "CustomerKey").agg(
        F.sum("SalesAmount").alias("s"))
    cohorts = read_table(spark, root, CUSTOMER).groupBy("CustomerKey").agg(
        F.year(F.min("DateFirstPurchase")).alias("cohort_year"))
    j = partial.join(cohorts, "CustomerKey", "inner")
    return j.groupBy("cohort_year", "order_year").agg(
        F.count(F.lit(1)).alias("customers"), _money(F.sum("s")).alias("total_sales")
    ).select(F.col("cohort_year").cast("int"), F.col("order_year").cast("int"), "customers",
             "total_sales")


def sales_by_currency_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines and sales per currency, named from the currency dimension."""
    lines = _lines_with_month(spark, root)
    g = lines.groupBy("month_key", "CurrencyKey").agg(
        F.count(F.lit(1)).alias("lines"), _money(F.sum("SalesAmount")).alias("total_sales"))
    cur = read_table(spark, root, "currency_staging").select("CurrencyKey", "CurrencyAlternateKey",
                                                             "CurrencyName")
    return g.join(cur, "CurrencyKey", "left").select(
        "month_key", "CurrencyKey", "CurrencyAlternateKey", "CurrencyName", "lines", "total_sales")


def territory_sales_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per territory with the number of current sales people there."""
    lines = _lines_with_month(spark, root)
    g = lines.groupBy("month_key", "SalesTerritoryKey").agg(
        F.count(F.lit(1)).alias("lines"), _money(F.sum("SalesAmount")).alias("total_sales"))
    emp = read_table(spark, root, "employee_staging")
    people = (emp.where(F.col("EndDate").isNull() & (F.col("SalesPersonFlag") == "True"))
                 .groupBy("SalesTerritoryKey")
                 .agg(F.countDistinct("EmployeeNationalIDAlternateKey").alias("sales_people")))
    j = g.join(people, "SalesTerritoryKey", "left")
    return j.select("month_key", "SalesTerritoryKey", "lines", "total_sales",
                    F.coalesce("sales_people", F.lit(0)).cast("bigint").alias("sales_people"))


def approx_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per order month (exact for small months)."""
    fact = read_table(spark, root, FACT).select(month_key("OrderDateKey").alias("month_key"),
                                                "CustomerKey")
    return approx_distinct(fact, ["month_key"], "CustomerKey", alias="customers_estimate")


def approx_sales_quantiles_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of line sales per order month."""
    lines = _lines_with_month(spark, root).where(F.col("SalesAmount").isNotNull())
    return approx_quantiles(lines, ["month_key"], F.col("SalesAmount").cast("double"),
                            [0.5, 0.9], ["p50", "p90"])
