"""Mix sources to target weights by repeating or leaving out whole documents.

A source's target divided by its size is the number of copies that each of its documents
should have. The whole part is taken as it is. The fraction is a probability, and pivotal
rounding settles these: of two documents, one passes probability to the other until one of
them is surely in or surely out. What passes is measured in words, so the words expected of a
source never change. What is left over from each group of documents meets others of its source one level
up, in a reduction tree, until one document a source remains and is drawn.

That last document may be a large one. So a source's large documents are settled first, and what they took
too much or too little is made up for by the chances of the smaller ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.workspace import Workspace

#: Documents that are settled together, on average; one of them goes on to the next level.
GROUP_DOCUMENTS = 128
#: The smallest documents, which hold up to these shares of a source's words, are settled after the larger ones.
SMALL_SHARES = (2 / 3, 1 / 4, 1 / 32)
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, most_copies: int = 3) -> DataFrame:
    """``source_size`` and ``target`` of each ``source`` of ``sizes``.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, 2, 3 and so on, and share the size
    of everything by weight. None gets more than ``most_copies`` times its size; the others
    share what is over.
    """
    ranked = Window.orderBy(F.asc_nulls_last("source"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.pmod(F.row_number().over(ranked) - 1, F.lit(3)) + 1)
               .withColumn("most", most_copies * F.col("source_size")))
    # In this order the sources that reach their limit come first. The share of one unit of
    # weight grows while they do, and is largest where the first source stays below its limit.
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources.withColumn("unit", (F.sum("source_size").over(everything) - before) / weights)
            .withColumn("unit", F.max("unit").over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("unit") * F.col("weight")).alias("target")))


def _draw(level: int, seed: int) -> Column:
    """A number from 0 to 1 that depends on the document, the level and the seed alone."""
    return (F.pmod(F.xxhash64("doc_id", F.lit(level), F.lit(seed)), F.lit(1 << 53)) + 0.5) / float(1 << 53)


def _settle(items: Column) -> Column:
    """Pair documents in order: the one still open with the next, until one remains open."""

    def pair(state: Column, item: Column) -> Column:
        held = state["open"]
        p, q, s, t = held["p"], item["p"], held["size"], item["size"]
        # Words that can pass to the held document, and from it, before one of the two is settled.
        gain, loss = F.least((1 - p) * s, q * t), F.least(p * s, (1 - q) * t)
        # With these chances either document expects what it had.
        gains = item["u"] * (gain + loss) < loss
        moved = F.when(gains, gain).otherwise(-loss)
        settles_held = F.when(gains, (1 - p) * s <= q * t).otherwise(p * s <= (1 - q) * t)
        settled = F.when(settles_held, held.withField("p", gains.cast("double"))).otherwise(item.withField("p", (~gains).cast("double")))
        rest = F.when(settles_held, q - moved / t).otherwise(p + moved / s)
        left = F.when(settles_held, item).otherwise(held).withField("p", F.greatest(F.lit(0.0), F.least(F.lit(1.0), rest)))
        return F.struct(left.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"))

    start = F.struct(items[0].alias("open"), F.slice(items, 1, 0).alias("settled"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, pair)


def rounded_copies(chances: DataFrame, space: Workspace, seed: int = 0) -> DataFrame:
    """Settle the chance ``p`` of each ``doc_id`` within its ``source``: returns the rows' ``item`` with ``p`` 0 or 1.

    ``chances`` has ``source``, ``doc_id``, ``size`` above 0, ``copies`` and ``p`` from 0 to below 1. The
    words of the documents that are in differ from those expected by less than one document's.
    """
    left, settled, level = chances, [], 0
    while True:
        groups = left.groupBy("source").agg(F.ceil(F.count("*") / GROUP_DOCUMENTS).alias("groups"))
        joined = left.alias("x").join(groups.alias("g"), F.col("x.source").eqNullSafe(F.col("g.source")))
        group = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.col("groups"))
        item = F.struct("size", "doc_id", "copies", "p", _draw(level, seed).alias("u"))
        result = space.keep(
            joined.select("x.source", group.alias("group"), item.alias("item")).groupBy("source", "group")
            .agg(_settle(F.array_sort(F.collect_list("item"))).alias("done")).select("source", "done.*"))
        settled.append(result.select("source", F.explode("settled").alias("item")))
        left = result.select("source", "open.size", "open.doc_id", "open.copies", "open.p")
        if (result.groupBy("source").count().agg(F.max("count")).first()[0] or 0) <= 1:
            drawn = (_draw(-1, seed) < F.col("open.p")).cast("double")
            final = result.select("source", "open", "open.doc_id").select(
                "source", F.col("open").withField("p", drawn).alias("item"))
            return reduce(DataFrame.unionByName, [*settled, final])
        level += 1


def _turns(sizes: DataFrame) -> DataFrame:
    """When documents of each ``source`` and ``band`` of sizes are settled, and how many words are settled then."""
    up_to = Window.partitionBy("source").orderBy("band")
    # A few rows per source and doubling of the size.
    bands = sizes.groupBy("source", "band").agg(F.sum("size").alias("words"))
    share = F.sum("words").over(up_to) / F.sum("words").over(Window.partitionBy("source"))
    turn = sum((F.when(share <= s, 1).otherwise(0) for s in SMALL_SHARES), F.lit(0))
    return bands.withColumn("turn", turn).select(
        "source", "band", "turn", F.sum("words").over(Window.partitionBy("source", "turn")).alias("words"))


def mixed_copies(documents: DataFrame, most_copies: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``.

    Rows that share an id and a source count as one document with the words of all of
    them. A text without words, NULL included, has one copy. The same documents
    and seed give the same mix.
    """
    space = Workspace(documents.sparkSession, "mixing")
    sizes = space.keep(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                       .groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    targets = space.keep(source_targets(sizes, most_copies))
    banded = sizes.where("size > 0").withColumn("band", F.floor(2 * F.log2("size")))
    turns = space.keep(_turns(banded).alias("t").join(targets.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        "t.*", (F.col("target") / F.col("source_size")).alias("rate")))
    # Words that each source still has to take, or took too much.
    owed = targets.select("source", F.lit(0.0).alias("owed"))
    chosen = []
    for turn in range(len(SMALL_SHARES) + 1):
        now = turns.where(F.col("turn") == turn).alias("t").join(owed.alias("o"), F.col("t.source").eqNullSafe(F.col("o.source")))
        fair = F.greatest(F.lit(0.0), F.least(F.lit(float(most_copies)), F.col("rate") + F.col("owed") / F.col("words")))
        rates = now.select("t.source", "band", fair.alias("fair"))
        rated = banded.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.band") == F.col("r.band")))
        chances = rated.select("d.source", "doc_id", "size", F.floor("fair").alias("copies"), (F.col("fair") - F.floor("fair")).alias("p"))
        done = rounded_copies(chances, space, seed).select(
            "source", "item.doc_id", "item.size", (F.col("item.copies") + F.col("item.p").cast("bigint")).alias("copies"))
        chosen.append(done)
        if turn < len(SMALL_SHARES):
            expected = turns.where(F.col("turn") == turn).select("source", "words", "rate").distinct()
            change = expected.select("source", (F.col("words") * F.col("rate")).alias("owed")).unionByName(
                done.select("source", (-F.col("size") * F.col("copies")).cast("double").alias("owed"))).unionByName(owed)
            owed = space.keep(change.groupBy("source").agg(F.round(F.sum("owed"), 3).alias("owed")))
    # A document without words is taken once.
    plain = sizes.where("size = 0").select("source", "doc_id", "size", F.lit(1).cast("bigint").alias("copies"))
    every = reduce(DataFrame.unionByName, [*chosen, plain])
    return (every.alias("d").join(targets.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("doc_id", "d.source", "size", "source_size", "target", "copies"))


def mix_documents(documents: DataFrame, most_copies: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: each document as many times as ``mixed_copies`` says, with its columns as they are."""
    copies = mixed_copies(documents, most_copies, seed).select("doc_id", "source", "copies").where("copies > 0")
    matched = documents.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                                        & F.col("d.source").eqNullSafe(F.col("c.source")))
    return matched.withColumn("copy number", F.explode(F.sequence(F.lit(1), F.col("c.copies")))).select("d.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from every document, with its source's size and target."""
    copies = mixed_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
