"""Reports answered from small summaries: subtotals of the monthly aggregate, and trailing spans of months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import decode_gender, decode_marital_status, month_key
from tidewater.operators.dedup import latest_per_key
from tidewater.plans.sales import CUSTOMER, FACT, MONEY, ORDER_LINE, current_lines
from tidewater.plans.wide_sales import GEOGRAPHY
from tidewater.session import checkpoint_root, fresh_dir
from tidewater.sinks.files import replace_partitions
from tidewater.sources.files import read_table

DIMENSIONS = ("month_key", "country", "gender", "marital_status")


def subtotals(fact: DataFrame, customer: DataFrame, geography: DataFrame) -> DataFrame:
    """Order lines, distinct customers and sales for every subset of month, country, gender and marital status.

    Facts are summed per month and customer first. The grouping sets keep the customer, so
    distinct customers are then a plain count and no group gathers its customers.
    ``grouped_by`` names the columns of the subset, which tells a NULL country from a subtotal.
    """
    partial = fact.groupBy(month_key("OrderDateKey").alias("month_key"), "CustomerKey").agg(
        F.count(F.lit(1)).alias("n"), F.sum("SalesAmount").alias("s"))
    countries = geography.select("GeographyKey", F.col("EnglishCountryRegionName").alias("country"))
    people = customer.join(countries, "GeographyKey", "left").select(
        "CustomerKey", "country", decode_gender("Gender").alias("gender"), decode_marital_status("MaritalStatus").alias("marital_status"))
    joined = partial.join(people, "CustomerKey")
    subsets = [[d for k, d in enumerate(DIMENSIONS) if chosen >> k & 1] for chosen in range(1 << len(DIMENSIONS))]
    sets = [[F.col(d) for d in subset] + [F.col("CustomerKey")] for subset in subsets]
    inside = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    per_customer = joined.groupingSets(sets, *DIMENSIONS, "CustomerKey").agg(
        inside.alias("grouped_by"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    return per_customer.groupBy("grouped_by", *DIMENSIONS).agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("customers"), F.sum("s").cast(MONEY).alias("total_sales"))


def sales_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """The monthly aggregate with all its subtotals."""
    return subtotals(*(read_table(spark, root, name) for name in (FACT, CUSTOMER, GEOGRAPHY)))


# ---------------------------------------------------------------------------
# Monthly summaries that add up

#: Neighbouring amounts of a summary differ by this factor, so an estimate is within 1 % of the exact value.
STEP = 1.02
#: A distinct count's sketch holds 2 to this power entries: a standard error of 0.8 %.
CUSTOMER_ENTRIES = 14
SPANS = (1, 3, 12)
_SUMMARY = "lines bigint, customers binary, amounts array<struct<step: int, n: bigint>>, month_key string"


def amount_step(amount: Column) -> Column:
    """The number of an amount's step: 0 for zero, else it grows with the logarithm of its size, below 0 for negative ones.

    Amounts have four decimals, so the smallest step is 1 and none has two signs.
    """
    size = F.floor(F.log(F.abs(amount.cast("double")) * 10_000) / F.log(F.lit(STEP)) + 1e-9) + 1
    return F.when(amount == 0, 0).otherwise(F.signum(amount.cast("double")) * size).cast("int")


def step_amount(step: Column) -> Column:
    """The amount in the middle of a step."""
    size = F.pow(F.lit(STEP), F.abs(step) - 0.5) / 10_000
    return F.when(step == 0, 0.0).otherwise(F.signum(step.cast("double")) * size)


def month_summaries(lines: DataFrame) -> DataFrame:
    """One row per order month: exact ``lines``, a sketch of its ``customers``, and counts of its ``amounts`` by size.

    A summary has a few thousand entries at most, whatever the number of lines, and
    summaries of several months can be added up.
    """
    rows = lines.select(month_key("OrderDateKey").alias("month_key"), "CustomerKey", amount_step(F.col("SalesAmount")).alias("step"))
    sizes = (rows.groupBy("month_key", "step").agg(F.count(F.lit(1)).alias("n")).groupBy("month_key").agg(
        F.sum("n").alias("lines"),
        F.array_sort(F.collect_list(F.when(F.col("step").isNotNull(), F.struct("step", "n")))).alias("amounts")))
    customers = rows.groupBy("month_key").agg(F.theta_sketch_agg("CustomerKey", CUSTOMER_ENTRIES).alias("customers"))
    return sizes.join(customers, "month_key").select("lines", "customers", "amounts", "month_key")


def renew_month_summaries(fact: DataFrame, store: str, loaded_after: str | None = None) -> None:
    """Write the summaries of the order months that loads after ``loaded_after`` touch; by default of all.

    Touched are the months of the new rows, and those that a corrected order line has left.
    Other months' summaries stay as they are. A month whose last line has left keeps an empty summary.
    """
    checkpoint_root(fact.sparkSession)
    month = month_key("OrderDateKey")
    if loaded_after is None:
        summaries = month_summaries(current_lines(fact))
    else:
        new = fact.where(F.col("LoadedAt") > F.lit(loaded_after).cast("timestamp_ntz")).select(*ORDER_LINE).distinct()
        # One row per month.
        touched = fact.join(new, list(ORDER_LINE), "left_semi").select(month.alias("month_key")).distinct().checkpoint()
        there = fact.withColumn("month_key", month).join(touched, "month_key", "left_semi").select(*ORDER_LINE).distinct()
        # A line counts where its newest version is, so all versions of the touched months' lines are needed.
        newest = latest_per_key(fact.join(there, list(ORDER_LINE), "left_semi"), ORDER_LINE, [F.desc("LoadedAt")])
        found = month_summaries(newest.withColumn("month_key", month).join(touched, "month_key", "left_semi").drop("month_key"))
        summaries = touched.join(found, "month_key", "left").select(
            F.coalesce("lines", F.lit(0)).alias("lines"), "customers", "amounts", "month_key")
    replace_partitions(summaries, store, "month_key", files_per_key=1)


def read_month_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The stored summaries of months with order lines."""
    return spark.read.schema(_SUMMARY).parquet(store).where("lines > 0")


def _month_number(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int")


def trailing_profiles(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For each month and span of months up to it: lines, estimated customers, median and 90th percentile of the amounts.

    Answered from the summaries alone: each is handed to the months whose spans it is in.
    """
    numbered = summaries.withColumn("number", _month_number(F.col("month_key")))
    ends = numbered.select(F.col("number").alias("end"), F.col("month_key").alias("end_key"))
    spans_of = F.array(*[F.lit(s) for s in spans])
    reach = F.explode(F.sequence(F.col("number"), F.col("number") + max(spans) - 1))
    parts = (numbered.withColumn("end", reach).join(ends, "end")
             .withColumn("months", F.explode(F.filter(spans_of, lambda s: s > F.col("end") - F.col("number"))))
             .select(F.col("end_key").alias("month_key"), "months", "lines", "customers", "amounts"))
    totals = parts.groupBy("month_key", "months").agg(
        F.sum("lines").alias("lines"),
        F.theta_sketch_estimate(F.theta_union_agg("customers", CUSTOMER_ENTRIES)).cast("double").alias("customers_estimate"))
    counts = parts.select("month_key", "months", F.inline("amounts")).groupBy("month_key", "months", "step").agg(F.sum("n").alias("n"))
    span = Window.partitionBy("month_key", "months")
    placed = (counts.withColumn("up_to", F.sum("n").over(span.orderBy("step"))).withColumn("all", F.sum("n").over(span))
              .groupBy("month_key", "months").agg(*[
                  step_amount(F.min(F.when(F.col("up_to") >= p * F.col("all"), F.col("step")))).alias(name)
                  for p, name in ((0.5, "p50"), (0.9, "p90"))]))
    return totals.join(placed, ["month_key", "months"], "left").select(
        "month_key", "months", "lines", "customers_estimate", "p50", "p90")


def trailing_sales_profiles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store a summary per order month and answer the spans of 1, 3 and 12 months from these."""
    store = store or fresh_dir(spark, "trailing_sales_profiles")
    renew_month_summaries(read_table(spark, root, FACT), store)
    return trailing_profiles(read_month_summaries(spark, store))
