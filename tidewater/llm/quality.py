"""Text quality by a factorisation machine over hashed words and statistics of a text's structure.

Each feature has a weight and a short vector, and each pair of features adds the product of
their vectors to the score. As the pairs' sum is half of the squared sum less the sum
of squares, scoring takes time in proportion to the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import chunks, text_bytes, word_hashes

WORD_FEATURES = 1 << 15
RANK = 8
#: Labelled rows that the model is fitted on at most: those with the lowest hashes of their ids.
TRAINING_ROWS = 8000
_LEVELS = 24
_SHARES = 7
_N_FEATURES = WORD_FEATURES + _SHARES * _LEVELS
_KIND = np.zeros(256, np.int64)
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"]] = 3


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of each text one after the other, and how many each text has.

    A word's value is its count over the root of the sum of squared counts. Shares of
    capitals, digits, symbols, line feeds and repeated words, the mean length of words and
    the number of words are cut into levels, each a feature of value 1.
    """
    words, n_words = word_hashes(data, offsets)
    n = len(n_words)
    key, count = np.unique(np.repeat(np.arange(n), n_words) * WORD_FEATURES
                           + (words >> np.uint64(40)).astype(np.int64) % WORD_FEATURES, return_counts=True)
    text, feature = np.divmod(key, WORD_FEATURES)
    value = count / np.sqrt(np.maximum(np.bincount(text, weights=count.astype(float) ** 2, minlength=n), 1))[text]
    distinct = np.bincount(text, minlength=n)
    size = np.diff(offsets)
    owner = np.repeat(np.arange(n), size)
    kinds = np.bincount(owner * 4 + _KIND[data], minlength=4 * n).reshape(n, 4)
    lines = np.bincount(owner[data == 10], minlength=n)
    some = np.maximum(size, 1)
    shares = np.column_stack([kinds[:, 1] / some, kinds[:, 2] / some, kinds[:, 3] / some, lines / some,
                              1 - distinct / np.maximum(n_words, 1)])
    levels = np.column_stack([np.where(shares > 0, 1 + np.clip(2 * np.log2(np.maximum(shares, 1e-9)) + 21, 0, 21), 0),
                              np.minimum(2 * size / np.maximum(n_words, 1), _LEVELS - 1),
                              np.minimum(np.log2(n_words + 1), _LEVELS - 1)]).astype(np.int64)
    structure = WORD_FEATURES + np.arange(_SHARES) * _LEVELS + levels
    order = np.argsort(np.concatenate([text, np.repeat(np.arange(n), _SHARES)]), kind="stable")
    return (np.concatenate([feature, structure.reshape(-1)])[order], np.concatenate([value, np.ones(structure.size)])[order],
            distinct + _SHARES)


@dataclass
class FactorisationMachine:
    """``bias``, a weight for each feature, and a vector of ``RANK`` numbers for each."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, feature: np.ndarray, value: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of label 1 for each text, and the summed vectors."""
        heads = np.cumsum(counts) - counts
        part = self.vectors[feature] * value[:, None]
        total = np.add.reduceat(part, heads)
        pairs = (total**2).sum(axis=1) - np.add.reduceat((part**2).sum(axis=1), heads)
        return self.bias + np.add.reduceat(self.weights[feature] * value, heads) + pairs / 2, total


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, rate: float = 0.1) -> FactorisationMachine:
    """Fit by AdaGrad on small batches; both labels weigh the same in all."""
    random = np.random.default_rng(7)
    if not len(rows):
        return FactorisationMachine(0.0, np.zeros(_N_FEATURES), np.zeros((_N_FEATURES, RANK)))
    model = FactorisationMachine(0.0, np.zeros(_N_FEATURES), random.normal(0, 0.01, (_N_FEATURES, RANK)))
    share = np.clip(labels.mean(), 0.01, 0.99)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    squares, bias_squares = np.full((_N_FEATURES, RANK + 1), 1e-6), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for batch in np.array_split(order, -(-len(order) // 64)):
            counts = np.array([len(rows[k][0]) for k in batch])
            feature = np.concatenate([rows[k][0] for k in batch])
            value = np.concatenate([rows[k][1] for k in batch])
            margin, total = model.margins(feature, value, counts)
            slope = (1 / (1 + np.exp(-margin)) - labels[batch]) * importance[batch] / len(batch)
            each = np.repeat(slope, counts) * value
            used, at = np.unique(feature, return_inverse=True)
            grown = each[:, None] * (np.repeat(total, counts, axis=0) - model.vectors[feature] * value[:, None])
            step = np.column_stack([np.bincount(at, weights=g) for g in (each, *grown.T)])
            step += 1e-5 * np.column_stack([model.weights[used], model.vectors[used]])
            squares[used] += step**2
            step *= rate / np.sqrt(squares[used])
            model.weights[used] -= step[:, 0]
            model.vectors[used] -= step[:, 1:]
            bias_squares += slope.sum() ** 2
            model.bias -= rate * slope.sum() / np.sqrt(bias_squares)
    return model


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """The checksum of an id's text modulo ``divisor``; a NULL id counts as an empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(divisor))


def train_quality_model(documents: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1), leaving out ids whose remainder by 3 is 1.

    At most ``TRAINING_ROWS`` labelled documents are used. Of several labels of an id the lowest
    counts. Without any labels every score is 0.5.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & (id_remainder(F.col("doc_id"), 3) != 1))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(*text_bytes(batch.column(1))):
                feature, value, counts = features(data, offsets)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     pa.array([feature[e - c : e].astype("<u2").tobytes() for c, e in zip(counts, ends)], pa.binary()),
                     pa.array([value[e - c : e].astype("<f4").tobytes() for c, e in zip(counts, ends)], pa.binary())],
                    names=["quality", "feature", "value"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = texts.mapInArrow(described, "quality int, feature binary, value binary").collect()
    rows.sort(key=lambda r: (r["quality"], bytes(r["feature"]), bytes(r["value"])))
    return fit([(np.frombuffer(r["feature"], "<u2").astype(np.int64), np.frombuffer(r["value"], "<f4").astype(float)) for r in rows],
               np.array([r["quality"] for r in rows], dtype=float))


def quality_scores(texts: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score``, the model's probability of label 1, to rows with a ``text``; NULL counts as empty."""
    sent = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        out = np.zeros(len(column))
        for first, last, data, offsets in chunks(*text_bytes(pa.array(column, pa.large_string(), from_pandas=True))):
            out[first:last] = sent.value.margins(*features(data, offsets))[0]
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    return texts.withColumn("score", score("text"))


def keep_good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents, with their columns as they are, whose score is at least ``least``."""
    scored = quality_scores(documents.select(F.struct("*").alias("row"), "text"), train_quality_model(documents, labels))
    return scored.where(F.col("score") >= least).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model that has not seen the labels of a third of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_quality_model(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_scores(documents, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
