"""Exact search for the largest inner products, with bounds that spare most of the arithmetic.

Vectors are taken in descending order of length, since a product is at most the product of
the lengths. All vectors are rotated to the axes of their singular value decomposition, so
the first few coordinates hold most of a product, and the Cauchy-Schwarz inequality bounds
what the others can add. Only candidates whose bound reaches a query's current best are
multiplied in full, in whole numbers.

Queries and candidates meet in blocks: each task multiplies a block of queries with a block
of candidates, and the best of each block are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of a block of queries and of a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
#: Candidates that are bounded together.
SLAB = 512
#: Groups of candidate blocks at least; there are more where the square root of the blocks' number is larger.
LEAST_SLOTS = 32


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down, as ``v``.

    Vectors that are NULL or hold NULL, NaN or an infinity are left out, and repeated rows
    count once.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(x.isNotNull() & finite & F.col("vec_id").isNotNull())
            .select("vec_id", F.transform(x, lambda c: F.floor(scale * c.cast("double"))).alias("v")).distinct())


def _blocks(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """Blocks of vectors: ``ids`` and the matrix ``v`` as packed 64-bit integers. Shorter vectors end in zeros.

    Each partition is sorted, so that a repeated task cuts the same blocks.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([np.array(ids, "<i8").tobytes()], pa.binary()),
                                               pa.array([np.array(rows, "<i8").tobytes()], pa.binary())], names=["ids", "v"])

        for batch in batches:
            for vec_id, v in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(vec_id)
                rows.append(v + [0] * (width - len(v)))
                if len(ids) == size:
                    yield block()
                    ids.clear()
                    rows.clear()
        if ids:
            yield block()

    return vectors.select("vec_id", "v").sortWithinPartitions("vec_id", "v").mapInArrow(packed, "ids binary, v binary")


def rotation(blocks: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all blocks together, from the sum of their small product matrices."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for v in batch.column(0).to_pylist():
                x = np.frombuffer(v, "<i8").reshape(-1, width).astype(float)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.reshape(-1))], names=["cell", "x"])

    cells = blocks.select("v").mapInArrow(products, "cell bigint, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    total = np.zeros(width * width)
    total[cells["cell"].to_numpy()] = cells["x"].to_numpy()
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, axes: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, candidate id and score of each query's ``k`` largest products; of equal ones, the smaller ids."""
    lengths = np.linalg.norm(candidates.astype(float), axis=1)
    order = np.lexsort((ids, -lengths))
    ids, candidates, lengths = ids[order], candidates[order], lengths[order]
    head = max(1, queries.shape[1] // 2)
    q, c = queries @ axes, candidates @ axes
    q_rest, c_rest = np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(c[:, head:], axis=1)
    q_length = np.linalg.norm(queries.astype(float), axis=1)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    least = np.full(len(queries), -np.inf)
    # Rounding in the rotated sums is far below this; products themselves are exact below 2**53.
    slack = 1e-9 * (q_length * lengths.max(initial=0)) + 1e-6
    exact = q_length.max(initial=0) * lengths.max(initial=0) < 2**52
    for a in range(0, len(ids), SLAB):
        live = np.flatnonzero(q_length * lengths[a] + slack >= least)
        if not len(live):
            break
        part = slice(a, a + SLAB)
        bound = q[live, :head] @ c[part, :head].T + np.outer(q_rest[live], c_rest[part]) + slack[live, None]
        hopeful = bound >= least[live, None]
        hopeful &= query_ids[live, None] != ids[None, part]
        columns = np.flatnonzero(hopeful.any(axis=0))
        right = candidates[part][columns]
        score = (queries[live].astype(float) @ right.T.astype(float)).astype(np.int64) if exact else queries[live] @ right.T
        at, column = np.nonzero(hopeful[:, columns] & (score >= least[live, None]))
        found = (live[at], ids[part][columns][column], score[at, column])
        query, vec, value = (np.concatenate(x) for x in zip(best, found))
        rank = np.lexsort((vec, -value, query))
        query, vec, value = query[rank], vec[rank], value[rank]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = (query[place < k], vec[place < k], value[place < k])
        full = place == k - 1
        least[query[full]] = value[full]
    return best


def largest_inner_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the largest inner products.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal scores the smaller id comes
    first. A query without other vectors has no rows. Rows that share an id but not the
    vector are all candidates, and all queries under that id.
    """
    whole = whole_vectors(vectors)
    size = whole.agg(F.max(F.size("v")), F.count_if(F.col("vec_id") % every == 0), F.count("*")).first()
    width, n_queries = max(size[0] or 0, 1), size[1]
    slots = max(LEAST_SLOTS, math.isqrt(size[2] // CANDIDATE_BLOCK))
    candidates = _blocks(whole, CANDIDATE_BLOCK, width)
    axes = vectors.sparkSession.sparkContext.broadcast(rotation(candidates, width))
    queries = whole.where(F.col("vec_id") % every == 0).repartition(max(1, -(-n_queries // QUERY_BLOCK)), "vec_id")
    # Every block of queries goes to each slot, and each block of candidates to one.
    left = _blocks(queries, QUERY_BLOCK, width).select(
        F.col("ids").alias("query_ids"), F.col("v").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    right = candidates.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, q, ids, v = (np.frombuffer(batch.column(c)[row].as_py(), "<i8") for c in range(4))
                query, vec, score = best_products(query_ids, q.reshape(-1, width), ids, v.reshape(-1, width), axes.value, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(vec), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

    found = right.join(left, "slot").select("query_ids", "queries", "ids", "v").mapInArrow(
        searched, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return largest_inner_products(spark.read.parquet(f"{folder}/embeddings.parquet"))
