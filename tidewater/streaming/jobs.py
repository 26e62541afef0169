"""Structured Streaming versions of the lake jobs.

Each job reads a folder of arriving Parquet files as a stream, keeps its progress
in a checkpoint folder and runs with an ``availableNow`` trigger: it processes
everything that has arrived, in micro-batches of ``files_per_batch`` files, and
stops. Rerunning it with the same checkpoint resumes where it stopped, and a batch
interrupted by a failure is replayed with the same id; every sink below is
idempotent under such a replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.functions import (
    decode_gender,
    decode_marital_status,
    full_name,
    month_key,
)
from tidewater.plans.cases import RECORD_FIELDS, accepted, final_responses, parse_envelopes
from tidewater.plans.trips import clean
from tidewater.sinks.files import complete_folders, replace_partitions
from tidewater.streaming.merge import read_partitions, replace_groups, upsert_latest

ORDER_LINE = ["SalesOrderNumber", "SalesOrderLineNumber"]
LATENESS_DAYS = 35


def read_arrivals(spark: SparkSession, source: str, schema: StructType,
                  files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files arriving in ``source``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).option("recursiveFileLookup", True).parquet(source))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Fact ingest: upsert of order lines into a month-partitioned lake table


def ingest_fact_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                       schema: StructType, files_per_batch: int = 1,
                       stable_months: bool = False) -> None:
    """Merge arriving fact files into ``target``, one row per order line, newest load wins.

    The target is partitioned by ``order_month`` (first six characters of
    OrderDateKey). Because the merge keeps the row with the greatest LoadedAt, a
    late-arriving older version can never overwrite a newer one, and replaying a
    batch changes nothing. ``stable_months`` declares that a revision never moves an
    order line to another order month; the merge then skips the scan of the
    target's keys that finds lines stored under another month.
    """
    stream = read_arrivals(spark, source, schema, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("order_month", month_key("OrderDateKey"))
        upsert_latest(rows, target, ORDER_LINE, [F.col("LoadedAt").desc()], "order_month",
                      find_moved=not stable_months)

    _run(stream.writeStream.foreachBatch(merge), checkpoint)


def read_fact_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The merged fact table with its original columns."""
    full = StructType(schema.fields + [StructField("order_month", StringType())])
    return spark.read.schema(full).parquet(target).select(*schema.fieldNames())


# ---------------------------------------------------------------------------
# Monthly customer aggregate kept current from a fact stream


AGG_GROUP = ["month_key", "FirstName", "LastName", "full_name", "EmailAddress", "Gender",
             "MaritalStatus"]


def stream_customer_sales(spark: SparkSession, source: str, customer: DataFrame, target: str,
                          checkpoint: str, schema: StructType, files_per_batch: int = 1) -> None:
    """Keep per-month customer-attribute sales current while fact files arrive.

    The running sums live in the streaming state (in ``checkpoint``); after each
    batch the updated groups replace their rows in ``target`` (partitioned by
    month_key), so a replayed batch rewrites the same totals. Late rows update their
    own month; nothing is dropped for lateness.
    """
    facts = read_arrivals(spark, source, schema, files_per_batch)
    cust = customer.select("CustomerKey", "FirstName", "MiddleName", "LastName", "EmailAddress",
                           "Gender", "MaritalStatus")
    joined = facts.select(month_key("OrderDateKey").alias("month_key"), "CustomerKey",
                          "SalesAmount").join(cust, "CustomerKey", "inner")
    sums = joined.groupBy(
        "month_key", "FirstName", "LastName",
        full_name("FirstName", "MiddleName", "LastName").alias("full_name"),
        "EmailAddress", "Gender", "MaritalStatus",
    ).agg(F.sum("SalesAmount").cast("decimal(29,4)").alias("total_sales"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_groups(batch, target, AGG_GROUP, "month_key")

    _run(sums.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def read_customer_sales(spark: SparkSession, target: str) -> DataFrame:
    """The published aggregate in the warehouse aggregate's columns."""
    schema = ("FirstName string, LastName string, full_name string, EmailAddress string, "
              "Gender string, MaritalStatus string, total_sales decimal(29,4), month_key string")
    t = spark.read.schema(schema).parquet(target)
    return t.select("month_key", F.col("FirstName").alias("first_name"),
                    F.col("LastName").alias("last_name"), "full_name",
                    F.col("EmailAddress").alias("email_address"),
                    decode_gender("Gender").alias("gender"),
                    decode_marital_status("MaritalStatus").alias("marital_status"), "total_sales")


# ---------------------------------------------------------------------------
# Trip cleaning over arriving raw files


def stream_clean_trips(spark: SparkSession, source: str, target: str, checkpoint: str,
                       schema: StructType, files_per_batch: int = 1) -> None:
    """Append cleaned trips to a Parquet sink; the file sink's log writes each row once."""
    stream = read_arrivals(spark, source, schema, files_per_batch)
    _run(clean(stream).writeStream.format("parquet").option("path", target), checkpoint)


# ---------------------------------------------------------------------------
# Case landing from arriving API responses


def land_case_stream(spark: SparkSession, source: str, target: str, skipped: str,
                     checkpoint: str, schema: StructType, buckets: int = 16,
                     files_per_batch: int = 1) -> None:
    """Land each URL's records from its newest accepted response as responses arrive.

    Responses with a non-2xx status or a body that is not a case envelope are
    skipped and counted per batch under ``skipped``. Landed rows are bucketed by a
    hash of the URL; a batch replaces the rows of the URLs it holds a newer
    accepted response for.
    """
    stream = read_arrivals(spark, source, schema, files_per_batch)

    def land(batch: DataFrame, batch_id: int) -> None:
        ok = F.coalesce(accepted(F.col("status"), F.col("body")), F.lit(False))
        (batch.agg(F.count_if(~ok).alias("skipped")).withColumn("batch_id", F.lit(batch_id))
              .coalesce(1).write.mode("overwrite").parquet(f"{skipped}/batch={batch_id}"))
        newest = final_responses(batch.where(ok)).select("url", "requested_at", "response_id", "body")
        recs = parse_envelopes(newest, "url", "requested_at", "response_id")
        # A URL whose newest accepted body is empty still replaces what was landed.
        marker = newest.select("url", "requested_at", "response_id", F.lit(-1).alias("pos"),
                               *[F.lit(None).cast("string").alias(f) for f in RECORD_FIELDS])
        rows = recs.unionByName(marker).withColumn(
            "bucket", F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int"))
        upsert_response(rows, target)

    _run(stream.writeStream.foreachBatch(land), checkpoint)


def upsert_response(rows: DataFrame, target: str) -> None:
    """Keep, per URL, only the rows of its newest response (by requested_at, response_id)."""
    parts = [r[0] for r in rows.select("bucket").distinct().collect()]
    existing = read_partitions(rows, target, rows.schema, "bucket", parts)
    combined = rows if existing is None else existing.unionByName(rows)
    version = F.struct("requested_at", "response_id")
    w = Window.partitionBy("url")
    newest = combined.withColumn("_v", F.max(version).over(w)).where(version == F.col("_v")).drop("_v")
    replace_partitions(newest.checkpoint(eager=True), target, "bucket")


def read_landed_cases(spark: SparkSession, target: str) -> DataFrame:
    """Landed records: url and the 20 fields, one row per record of each newest response."""
    t = spark.read.parquet(target)
    return t.where(F.col("pos") >= 0).select("url", *RECORD_FIELDS)


def skipped_responses(spark: SparkSession, skipped: str) -> DataFrame:
    """Skipped response counts per batch."""
    return spark.read.parquet(skipped).select("batch_id", "skipped")


# ---------------------------------------------------------------------------
# Daily sales with a lateness limit


def daily_sales_with_lateness(spark: SparkSession, source: str, out: str, checkpoint: str,
                              schema: StructType, lateness_days: int = LATENESS_DAYS,
                              files_per_batch: int = 1) -> None:
    """Daily sales from a fact stream; rows older than the watermark go to a side output.

    A row's watermark is the greatest OrderDate among rows that arrived strictly
    earlier (smaller LoadedAt), minus ``lateness_days``. After each batch a one-row
    state under ``out/state`` keeps the last LoadedAt seen, the greatest OrderDate of
    rows loaded before it and the greatest loaded at it; inside a batch a running
    maximum over its LoadedAt values extends that. The result is therefore exact
    however the stream is cut into batches, rows of one LoadedAt split over batches
    included, as long as LoadedAt never decreases from one batch to the next. Each
    batch writes its daily partial sums and dropped rows keyed by batch id, so a
    replay overwrites the same folders.
    """
    stream = read_arrivals(spark, source, schema, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        last_at, before_last, at_last = _previous_state(spark, f"{out}/state", batch_id)
        arrivals = batch.groupBy("LoadedAt").agg(F.max("OrderDate").alias("m"))
        seen = _seen_before(arrivals)
        prior = F.lit(None).cast("timestamp_ntz")
        if last_at is not None:
            prior = (F.when(F.col("LoadedAt") > _ntz(last_at), F.greatest(_ntz(before_last), _ntz(at_last)))
                      .otherwise(_ntz(before_last)))
        marks = seen.select("LoadedAt", (F.greatest(F.col("earlier"), prior)
                                         - F.expr(f"INTERVAL {lateness_days} DAYS")).alias("watermark"))
        rows = batch.join(marks, "LoadedAt")
        late = F.coalesce(F.col("OrderDate") < F.col("watermark"), F.lit(False))
        kept = rows.where(~late).groupBy(F.to_date("OrderDate").alias("order_date")).agg(
            F.count(F.lit(1)).alias("kept_lines"), F.sum("SalesAmount").alias("sales"))
        kept.write.mode("overwrite").parquet(f"{out}/daily/batch={batch_id}")
        rows.where(late).drop("watermark").write.mode("overwrite").parquet(f"{out}/dropped/batch={batch_id}")
        new_last = arrivals.agg(F.max("LoadedAt")).first()[0]
        at_new, before_new = arrivals.agg(F.max(F.when(F.col("LoadedAt") == _ntz(new_last), F.col("m"))),
                                          F.max(F.when(F.col("LoadedAt") < _ntz(new_last), F.col("m")))).first()
        groups = [(new_last, at_new)] + ([(last_at, at_last)] if last_at is not None else [])
        state = _next_state(groups, last_at, before_last, before_new)
        (spark.createDataFrame([state], "last_at timestamp_ntz, before_last timestamp_ntz, "
                                        "at_last timestamp_ntz")
              .write.mode("overwrite").parquet(f"{out}/state/batch={batch_id}"))

    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def _ntz(value) -> Column:
    # Text to timestamp_ntz is zone-free, unlike a literal built from a Python datetime.
    return F.lit(value.isoformat(sep=" ") if value is not None else None).cast("timestamp_ntz")


def _seen_before(arrivals: DataFrame) -> DataFrame:
    """For each ``LoadedAt`` the greatest ``m`` of those before it, as ``earlier``.

    Times are put in order within their day, and days among each other, so that no task
    passes over all times of a large batch.
    """
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    dated = arrivals.withColumn("day", F.to_date("LoadedAt"))
    # One row per day.
    days = dated.groupBy("day").agg(F.max("m").alias("m")).select("day", F.max("m").over(before(Window.orderBy("day"))).alias("days_before"))
    inside = F.max("m").over(before(Window.partitionBy("day").orderBy("LoadedAt")))
    return dated.withColumn("inside", inside).join(days, "day").select("LoadedAt", F.greatest("inside", "days_before").alias("earlier"))


def _next_state(groups, last_at, before_last, before_new=None):
    """New (last LoadedAt, max OrderDate before it, max OrderDate at it) from the last times of the batch and before it."""
    new_last = max(g[0] for g in groups)
    at_values = [m for at, m in groups if at == new_last and m is not None]
    before_values = [m for at, m in groups if at < new_last and m is not None]
    if before_last is not None and last_at is not None and last_at <= new_last:
        before_values.append(before_last)
    if before_new is not None:
        before_values.append(before_new)
    return (new_last, max(before_values) if before_values else None,
            max(at_values) if at_values else None)


def _previous_state(spark: SparkSession, state: str, batch_id: int):
    """State left by the batch before ``batch_id``: the previous id's folder, else the latest."""
    try:
        row = spark.read.parquet(f"{state}/batch={batch_id - 1}").first()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        done = [int(b) for b in complete_folders(spark, state, "batch") if int(b) < batch_id]
        row = spark.read.parquet(f"{state}/batch={max(done)}").first() if done else None
    if row is None:
        return None, None, None
    return row["last_at"], row["before_last"], row["at_last"]


def read_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    """Daily kept lines, dropped lines and kept sales over all batches."""
    kept = spark.read.parquet(f"{out}/daily").select("order_date", "kept_lines", "sales")
    dropped = (spark.read.parquet(f"{out}/dropped")
                    .groupBy(F.to_date("OrderDate").alias("order_date"))
                    .agg(F.count(F.lit(1)).alias("dropped_lines")))
    k = kept.groupBy("order_date").agg(F.sum("kept_lines").alias("kept_lines"),
                                       F.sum("sales").cast("decimal(29,4)").alias("total_sales"))
    j = k.join(dropped, "order_date", "full")
    return j.select("order_date", F.coalesce("kept_lines", F.lit(0)).cast("bigint").alias("kept_lines"),
                    F.coalesce("dropped_lines", F.lit(0)).cast("bigint").alias("dropped_lines"),
                    "total_sales")
