"""Products bought together, and what each customer is likely to buy next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import order_month, valid_month
from tidewater.operators.baskets import pair_counts
from tidewater.plans.sales import FACT, current_lines
from tidewater.session import checkpoint_root
from tidewater.sources.files import read_table

CUTOFF = "2021-10-01 00:00:00"
#: Purchases of a customer that are taken to follow from one before them, and that tell what comes next.
NEARBY = 10
#: Products whose purchase is followed by this many others more often than chance keep the strongest ones.
STRONGEST = 50
#: Best-selling products that every customer's choice starts from, sent to all tasks.
LEADERS = 200

FIRST_FORECAST = "202110"
#: Months that a product's mean may be taken over, and factors that may correct it. The best pair is learned.
MEMORIES = (3, 6, 12, 24)
FACTORS = (0.7, 0.8, 0.9, 1.0, 1.1, 1.2)
AHEAD = 3


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance they do (``lift``).

    ``lines`` has each order line once. A product on several lines of an order counts once.
    """
    items = lines.select("SalesOrderNumber", "ProductKey").distinct()
    pairs = pair_counts(items, "SalesOrderNumber", "ProductKey")
    held = items.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("orders"))
    orders = lines.select("SalesOrderNumber").distinct().agg(F.count(F.lit(1))).scalar()
    a = held.select(F.col("ProductKey").alias("item_a"), F.col("orders").alias("orders_a"))
    b = held.select(F.col("ProductKey").alias("item_b"), F.col("orders").alias("orders_b"))
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(a, "item_a").join(b, "item_b").select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("together").alias("orders_together"),
        "orders_a", "orders_b", (F.col("together").cast("double") * orders / expected).alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products that occurs together in an order."""
    return bought_together(current_lines(read_table(spark, root, FACT)))


def first_purchases(lines: DataFrame) -> DataFrame:
    """Each product that a customer bought, once, with its place among that customer's products by time.

    ``place`` counts from 1 for the newest, and ``products`` is how many the customer has.
    """
    newest_first = Window.partitionBy("CustomerKey").orderBy(F.desc("at"), F.desc("ProductKey"))
    return (lines.where(F.col("CustomerKey").isNotNull() & F.col("ProductKey").isNotNull())
            .groupBy("CustomerKey", "ProductKey").agg(F.min("OrderDate").alias("at"))
            .select("CustomerKey", "ProductKey", "at", F.row_number().over(newest_first).alias("place"),
                    F.count(F.lit(1)).over(Window.partitionBy("CustomerKey")).alias("products")))


def followers(bought: DataFrame, nearby: int = NEARBY, strongest: int = STRONGEST) -> DataFrame:
    """Products that customers buy soon after ``ProductKey`` more often than chance: ``follower`` and its ``pull``.

    Counted are the ``nearby`` products that each customer first bought next. The work so
    grows with the purchases, not with the square of a customer's. From each count its
    expectation and three standard deviations are taken off; ``pull`` is what is left of it
    for each buyer of the product.
    """
    later = Window.partitionBy("CustomerKey").orderBy(F.desc("place")).rowsBetween(1, nearby)
    # At least three are taken off a count. Most pairs occur less often and end here.
    pairs = (bought.select("ProductKey", F.collect_list("ProductKey").over(later).alias("next"))
             .select("ProductKey", F.explode("next").alias("follower"))
             .groupBy("ProductKey", "follower").agg(F.count(F.lit(1)).alias("n")).where("n > 3"))
    # How often a product leads or follows is known from its places alone.
    held = bought.groupBy("ProductKey").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum(F.least(F.col("place") - 1, F.lit(nearby))).alias("led"),
        F.sum(F.least(F.col("products") - F.col("place"), F.lit(nearby))).alias("came"))
    total = held.agg(F.sum("led")).scalar()
    chance = F.col("led").cast("double") * F.col("came") / total
    pull = (F.col("n") - chance - 3 * F.sqrt(F.greatest(chance, F.lit(1.0)))) / (F.col("buyers") + 20)
    best = Window.partitionBy("ProductKey").orderBy(F.desc("pull"), "follower")
    return (pairs.join(held.select("ProductKey", "buyers", "led"), "ProductKey")
            .join(held.select(F.col("ProductKey").alias("follower"), "came"), "follower")
            .select("ProductKey", "follower", pull.alias("pull")).where("pull > 0")
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= strongest).drop("n"))


def recommend(lines: DataFrame, count: int = 10, leaders: int = LEADERS) -> DataFrame:
    """The ``count`` products that each customer has not bought and is likeliest to buy next.

    A product's score is the share of customers who bought it, plus its pull from each of the
    customer's newest purchases (see :func:`followers`). A product without pull can only be among the
    best if fewer than ``count`` unbought ones sell better. So a customer's candidates are the first
    ``count`` best sellers that they haven't bought, which are among the first ``count`` + b for a customer with b
    products, and what their newest purchases pull: enough for the exact result without pairing
    customers with all products. Ties go to the smaller key. ``lines`` has each order line once, all of them to be learned from.
    """
    checkpoint_root(lines.sparkSession)
    bought = first_purchases(lines).drop("at").checkpoint()
    reach = F.col("products") + count
    share = F.col("buyers") / bought.where("place = 1").agg(F.count(F.lit(1))).scalar()
    # One row per product.
    sellers = (bought.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("buyers"))
               .select("ProductKey", share.alias("share"),
                       F.row_number().over(Window.orderBy(F.desc("buyers"), "ProductKey")).alias("seller"))).checkpoint()
    # Most customers reach into the leaders only, which are few enough to go to every task.
    first = F.broadcast(sellers.where(F.col("seller") <= leaders).agg(
        F.array_sort(F.collect_list(F.struct("seller", "ProductKey", "share"))).alias("first")))
    unbought = F.filter(F.slice("first", F.lit(1), F.size("own") + count), lambda s: ~F.array_contains("own", s["ProductKey"]))
    near = (bought.where(reach <= leaders).groupBy("CustomerKey").agg(F.collect_list("ProductKey").alias("own")).join(first)
            .select("CustomerKey", F.inline(F.slice(unbought, 1, count))))
    far = (bought.where((F.col("place") == 1) & (reach > leaders))
           .select("CustomerKey", F.explode(F.sequence(F.lit(1), reach.cast("int"))).alias("seller")).join(sellers, "seller"))
    pulls = followers(bought).join(sellers.select(F.col("ProductKey").alias("follower"), "share"), "follower")
    pulled = (bought.where(F.col("place") <= NEARBY).select("CustomerKey", "ProductKey").join(pulls, "ProductKey")
              .select("CustomerKey", F.col("follower").alias("ProductKey"), "share", "pull"))
    none = F.lit(0.0)
    candidates = (near.unionByName(far).select("CustomerKey", "ProductKey", "share", none.alias("pull")).unionByName(pulled)
                  .withColumn("had", F.lit(False))
                  .unionByName(bought.select("CustomerKey", "ProductKey", none.alias("share"), none.alias("pull"), F.lit(True).alias("had"))))
    best = Window.partitionBy("CustomerKey").orderBy(F.desc("score"), "ProductKey")
    # All that follows is done where a customer's rows meet, so that they are moved once.
    return (candidates.repartition("CustomerKey").groupBy("CustomerKey", "ProductKey")
            .agg(F.round(F.max("share") + F.sum("pull"), 12).alias("score"), F.max("had").alias("had")).where("NOT had")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("CustomerKey", "rank", "ProductKey", "score"))


def product_recommendations(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Ten products for each customer, learned from the orders before ``cutoff``."""
    before = F.col("OrderDate") < F.lit(cutoff).cast("timestamp_ntz")
    return recommend(current_lines(read_table(spark, root, FACT)).where(before))


def forecast_demand(lines: DataFrame, first: str) -> DataFrame:
    """Expected quantity per product in the month ``first`` and the two after it, from the orders before it.

    A forecast is a product's mean monthly quantity over its last months, times a factor. How many months and
    which factor is decided for all products together: those that would have given the smallest
    absolute error in the last three known months, when only earlier ones are used. A product gets the same
    forecast for all three months. Quantities that were returned can't make a forecast negative.
    """
    checkpoint_root(lines.sparkSession)
    number = int(valid_month(first)[:4]) * 12 + int(first[4:])
    month = order_month("OrderDateKey")
    age = F.lit(number) - F.floor(month / 100) * 12 - F.pmod(month, F.lit(100))  # 1 for the month before the first

    def sold(start: int, months: int) -> Column:
        return F.coalesce(F.sum(F.when(age.between(start, start + months - 1), F.col("OrderQuantity"))), F.lit(0))

    known = (lines.where((age > 0) & F.col("ProductKey").isNotNull()).groupBy("ProductKey").agg(
        *[sold(1, m).alias(f"now{m}") for m in MEMORIES], *[sold(1 + AHEAD, m).alias(f"then{m}") for m in MEMORIES],
        *[sold(k, 1).alias(f"sold{k}") for k in range(1, AHEAD + 1)])).checkpoint()

    def expected(when: str, months: int, factor: float) -> Column:
        return F.greatest(F.lit(0.0), F.col(f"{when}{months}") * (factor / months))

    choices = [(m, f) for m in MEMORIES for f in FACTORS]
    errors = known.agg(*[F.sum(sum(F.abs(expected("then", m, f) - F.col(f"sold{k}")) for k in range(1, AHEAD + 1))) for m, f in choices]).first()
    months, factor = min(zip(choices, errors), key=lambda pair: pair[1] or 0.0)[0]
    keys = F.array(*[F.lit(f"{(number + k - 1) // 12:04}{(number + k - 1) % 12 + 1:02}") for k in range(AHEAD)])
    return known.select("ProductKey", F.explode(keys).alias("month_key"), expected("now", months, factor).alias("quantity"))


def product_demand_forecast(spark: SparkSession, root: str, first: str = FIRST_FORECAST) -> DataFrame:
    """Quantity that each product is expected to sell in each of three months."""
    return forecast_demand(current_lines(read_table(spark, root, FACT)), first)
