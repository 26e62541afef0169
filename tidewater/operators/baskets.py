"""Counting what occurs together, with the work of very large baskets split over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items of one basket that are paired in one place, on average.
BLOCK_ITEMS = 256


def pair_counts(items: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Baskets that hold both of two different items: ``item_a`` (the smaller), ``item_b`` and ``together``.

    ``items`` has a row per basket and distinct item. A basket of more than ``block_items`` items is
    cut into blocks, and each pair of blocks is a piece of work of its own, so no
    basket is paired in one task. Pairs are counted where they arise before they are shuffled.
    Rows with a NULL basket or item count nowhere.
    """
    items = items.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna()
    large = (items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / block_items).alias("blocks")).where("blocks > 1"))
    cut = (items.join(large, "basket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
           .withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks"))))
    # Block k of n meets itself and every other block once.
    meets = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(other, F.col("block")).alias("i"), F.greatest(other, F.col("block")).alias("j")))
    # Without a block of its own in the key a small basket stays one group.
    placed = cut.select("basket", "item", "block", F.explode(meets).alias("work")).select("basket", "work.*", "item", "block")

    def members(block: str) -> Column:
        return F.collect_list(F.when(F.col("block") == F.col(block), F.col("item")))

    work = placed.groupBy("basket", "i", "j").agg(members("i").alias("left"), members("j").alias("right"))
    pairs = (work.select("i", "j", F.explode("left").alias("x"), "right").select("i", "j", "x", F.explode("right").alias("y"))
             .where((F.col("i") < F.col("j")) | (F.col("x") < F.col("y"))))
    return pairs.groupBy(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")).agg(
        F.count(F.lit(1)).alias("together"))
