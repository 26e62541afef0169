"""What changed from load to load: restated months of sales, and customer attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import month_key
from tidewater.operators.history import with_previous
from tidewater.plans.sales import FACT, ORDER_LINE
from tidewater.sources.files import read_table

LOADS = "customer_loads"
#: Customer attributes whose changes are reported.
TRACKED = ("EmailAddress", "MaritalStatus")


def restatements(fact: DataFrame) -> DataFrame:
    """How each order month's sales stood after every load that touched it.

    A new version of an order line takes back what the version before it had added: one line
    and its amount leave the old version's month, and the new ones enter theirs. These
    entries are summed per month and load, so the running totals pass over one row for
    each. Returns ``month_key``, ``LoadedAt``, ``lines`` and ``total_sales`` after the load, and the ``change``
    of the total. NULL amounts count as 0.
    """
    rows = fact.select(*ORDER_LINE, "LoadedAt", month_key("OrderDateKey").alias("month_key"),
                       F.coalesce("SalesAmount", F.lit(0).cast("decimal(19,4)")).alias("amount"))
    old = F.col("previous")
    entries = F.array(
        F.struct(F.col("month_key"), F.lit(1).alias("lines"), F.col("amount")),
        F.when(old.isNotNull(), F.struct(old["month_key"].alias("month_key"), F.lit(-1).alias("lines"),
                                         (-old["amount"]).cast("decimal(19,4)").alias("amount"))))
    moves = (with_previous(rows, ORDER_LINE, "LoadedAt")
             .select("LoadedAt", F.inline(F.filter(entries, lambda e: e.isNotNull())))
             .groupBy("month_key", "LoadedAt").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("change")))
    so_far = Window.partitionBy("month_key").orderBy("LoadedAt").rowsBetween(Window.unboundedPreceding, 0)
    return moves.select("month_key", "LoadedAt", F.sum("lines").over(so_far).alias("lines"),
                        F.sum("change").over(so_far).cast("decimal(38,4)").alias("total_sales"),
                        F.col("change").cast("decimal(38,4)").alias("change"))


def sales_restatement_history(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each order month as restated by every load of the fact."""
    return restatements(read_table(spark, root, FACT))


def value_changes(versions: DataFrame, key: str, since: str, columns: Sequence[str]) -> DataFrame:
    """One row per version of ``key`` and text column whose value differs from the version before.

    Values are compared exactly; NULL equals NULL and differs from every text, the empty one included.
    """
    pairs = with_previous(versions.select(key, since, *columns), [key], since).where(F.col("previous").isNotNull())
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"previous.{c}").alias("old_value"),
                                F.col(c).alias("new_value")) for c in columns])
    differs = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return pairs.select(key, since, F.inline(differs))


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a customer's e-mail address or marital code between loads."""
    return value_changes(read_table(spark, root, LOADS), "CustomerKey", "LoadedAt", TRACKED)
