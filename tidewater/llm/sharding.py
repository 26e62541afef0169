"""Deal documents into shards of nearly equal bytes, with equal texts kept together.

The sizes are dealt by differencing (Karmarkar and Karp). Every item starts as a partition of its
own: all of it in one shard, nothing in the others. The two partitions with the largest spread
between their fullest and emptiest shard are combined again and again, one's fullest shard
with the other's emptiest, until one partition is left. A corpus has too many texts for
that, so small ones are bundled by a hash of the text first: there are never more than ``2 * BUNDLES``
items, each with few bytes next to a shard, or a text that is large by itself.
"""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.workspace import Workspace

SHARDS = 8
#: Texts that hold more than this part of all bytes, copies included, are dealt alone; the others are bundled.
BUNDLES = 1 << 14
#: Pieces of a shard whose documents are numbered apart.
_PIECES = 1 << 10


def deal(sizes: list[int], shards: int = SHARDS) -> list[int]:
    """The shard of each size, by differencing."""
    order = count(len(sizes))
    # A partition is its loads in descending order, each with a tree of the items in it.
    heap = [(-size, k, [(size, k)] + [(0, None)] * (shards - 1)) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = sorted(((x + y, (m, n)) for (x, m), (y, n) in zip(a, reversed(b))), key=lambda load: -load[0])
        least = joined[-1][0]
        heapq.heappush(heap, (least - joined[0][0], next(order), [(load - least, items) for load, items in joined]))
    found = [0] * len(sizes)
    for shard, (_, items) in enumerate(heap[0][2] if heap else []):
        stack = [items]
        while stack:
            item = stack.pop()
            if isinstance(item, tuple):
                stack += item
            elif item is not None:
                found[item] = shard
    return found


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and one for its end; a NULL text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def with_shards(documents: DataFrame, shards: int = SHARDS, bundles: int = BUNDLES) -> DataFrame:
    """``documents`` with a column ``shard`` after theirs; equal texts share a shard, and NULL counts as empty.

    Only sums of sizes are shuffled, and at most ``2 * bundles`` of them reach the driver. A
    text whose copies hold more than a shard's share fills a shard alone, and the others share the rest. Repeated
    rows are dealt like any others. An empty table stays empty.
    """
    if "shard" in (c.lower() for c in documents.columns):
        raise ValueError("the documents already have a column named shard")
    spark = documents.sparkSession
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = Workspace(spark, "sharding").keep(
        documents.select(key.alias("key"), text_size(F.col("text")).alias("size")).groupBy("key").agg(F.sum("size").alias("size")))
    limit = (texts.agg(F.sum("size")).first()[0] or 0) / bundles
    # Fewer than ``bundles`` texts can be above the limit.
    large = texts.where(F.col("size") > limit).select("key", "size").collect()
    small = texts.where(F.col("size") <= limit).groupBy(F.pmod("key", F.lit(bundles)).alias("bundle")).agg(
        F.sum("size").alias("size")).collect()
    items = sorted([(r["size"], True, r["key"]) for r in large] + [(r["size"], False, r["bundle"]) for r in small], reverse=True)
    dealt = [(alone, number, shard) for (_, alone, number), shard in zip(items, deal([size for size, _, _ in items], shards))]
    places = spark.createDataFrame(dealt, "alone boolean, number bigint, shard int")
    alone = F.broadcast(places.where("alone").select(F.col("number").alias("_text"), F.col("shard").alias("_own")))
    bundled = F.broadcast(places.where("NOT alone").select(F.col("number").alias("_bundle"), F.col("shard").alias("_shared")))
    return (documents.join(alone, key == F.col("_text"), "left").join(bundled, F.pmod(key, F.lit(bundles)) == F.col("_bundle"), "left")
            .select(*[documents[c] for c in documents.columns], F.coalesce("_own", "_shared").alias("shard")))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents to a new folder, with a subfolder ``shard=...`` for each shard."""
    with_shards(documents, shards).write.partitionBy("shard").parquet(path)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``: the place of each row in its ``shard``, from 0 without gaps.

    A shard is numbered in pieces, each after the rows of those before it, so that no
    task sorts a shard. ``order`` should tell rows apart; those that are equal in it may trade places.
    """
    pieces = rows.withColumn("piece", F.pmod(F.xxhash64(*order), F.lit(_PIECES)).cast("int"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # At most _PIECES rows a shard.
    starts = pieces.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy(*order)) - 1
    return (pieces.withColumn("inside", inside).join(F.broadcast(starts), ["shard", "piece"])
            .withColumn("slot", F.col("start") + F.col("inside")).drop("piece", "inside", "start"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, dealt by bytes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = Workspace(spark, "shards").keep(with_shards(documents).select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard"))
    return numbered(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
