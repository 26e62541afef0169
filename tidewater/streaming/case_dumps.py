"""Case records kept current while dump files arrive in any order.

The newest version of every record lives in the streaming state, so a batch costs what its own
files cost and no stored partition is read or rewritten. Each batch appends the
records it touched to a change log; readers take the newest version of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.dedup import latest_per_key
from tidewater.plans.cases import DOCS, NORMALIZED_COLUMNS, normalize, records
from tidewater.session import fresh_dir
from tidewater.sinks.files import replace_table
from tidewater.sources.files import read_table
from tidewater.streaming.jobs import read_arrivals

# What makes a version newer than another, most important first.
_VERSION = ("fetched_at", "doc_id", "pos")


def follow_case_dumps(spark: SparkSession, source: str, log: str, checkpoint: str, schema: StructType,
                      files_per_batch: int = 1) -> None:
    """Process the dump files that have arrived in ``source`` and stop; a rerun goes on where the last one stopped.

    A record's version comes from the document with the greatest ``fetched_at``, then the greatest
    ``doc_id``, then its last place in the document. Records without an entryid are left out. A batch that is
    repeated after a failure writes the same folder of ``log`` again.
    """
    dumps = read_arrivals(spark, source, schema, files_per_batch)
    rows = normalize(records(dumps, "doc_id", "fetched_at").where(F.col("entryid").isNotNull()), "entryid", *_VERSION)
    newest = rows.groupBy("entryid").agg(F.max_by(F.struct(*_VERSION, *NORMALIZED_COLUMNS), F.struct(*_VERSION)).alias("row"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select("entryid", "row.*").write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    query = (newest.writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_cases(spark: SparkSession, log: str) -> DataFrame:
    """Each record of a change log once, in its newest version."""
    newest = latest_per_key(spark.read.parquet(log), ["entryid"], [F.desc(c) for c in _VERSION])
    return newest.select("entryid", "doc_id", *NORMALIZED_COLUMNS)


def stream_case_dumps(spark: SparkSession, root: str, table: str = "current_cases") -> DataFrame:
    """Follow the files of the case dumps as a stream, then replace the catalog table ``table`` by the current records."""
    folder = fresh_dir(spark, "stream_case_dumps")
    follow_case_dumps(spark, f"{root.rstrip('/')}/{DOCS}.parquet", f"{folder}/log", f"{folder}/checkpoint",
                      read_table(spark, root, DOCS).schema)
    return replace_table(spark, current_cases(spark, f"{folder}/log"), table, location=f"{folder}/table")
