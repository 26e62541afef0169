"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the raw tables, and returns a
DataFrame. Between stages the documents are written as Parquet and read again, so a lost
executor never costs more than the current stage. A text that is NULL or empty passes
through like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.mixing import mix_documents
from tidewater.llm.near_duplicates import near_duplicate_groups
from tidewater.llm.packing import packed_pieces
from tidewater.llm.personal_data import mask_personal_data
from tidewater.llm.quality import keep_good_documents
from tidewater.llm.workspace import Workspace


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    groups = near_duplicate_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).distinct().alias("g")
    kept = docs.alias("d").join(groups, F.col("d.doc_id").eqNullSafe(F.col("g.doc_id"))
                                & (F.xxhash64("d.text") == F.col("g.text_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their shares."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_people),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    space = Workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = space.keep(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
