"""Public-health case records: dump flattening, API landing and case reports.

Dump files are whole-file JSON documents holding a ``raw_data`` array of records;
API responses carry the same envelope in a text body. Records are flattened with
``posexplode`` (keeping each record's position in its array, which decides between
repeats inside one document) and typed with lenient built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tidewater.functions import lenient_int, strict_date, strict_date_key, strict_day_first_date
from tidewater.operators.approx import approx_distinct, approx_quantiles
from tidewater.operators.dedup import latest_per_key
from tidewater.session import fresh_dir
from tidewater.sinks.files import write_csv_single, write_parquet_partitioned
from tidewater.sources.http import fetch_pages, recorded_attempts
from tidewater.sources.files import read_table, scan_json_multiline

DOCS = "case_documents"
RESPONSES = "api_responses"

# The 20 text fields of a case record, in feed order.
RECORD_FIELDS = (
    "agebracket", "contractedfromwhichpatientsuspected", "currentstatus", "dateannounced",
    "detectedcity", "detecteddistrict", "detectedstate", "entryid", "gender", "nationality",
    "notes", "numcases", "patientnumber", "source1", "source2", "source3", "statecode",
    "statepatientnumber", "statuschangedate", "typeoftransmission",
)
RECORD_SCHEMA = StructType([StructField(f, StringType()) for f in RECORD_FIELDS])
ENVELOPE_SCHEMA = StructType([StructField("raw_data", ArrayType(RECORD_SCHEMA))])
NORMALIZED_COLUMNS = (
    "agebracket", "patientsuspected", "currentstatus", "timekey", "detectedcity",
    "detecteddistrict", "detectedstate", "gender", "nationality", "notes", "numcases",
    "patientnumber", "source1", "source2", "source3", "statecode", "statepatientnumber",
    "statuschangedate", "typeoftransmission",
)
# Defaults that replace NULL (never an empty string) in the normalized records.
AGE_DEFAULT = -1
DISTRICT_DEFAULT = "unassigned"
GENDER_DEFAULT = "M"


def read_case_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read whole-file JSON dumps with the declared record schema (no inference job)."""
    return (scan_json_multiline(spark, path, ENVELOPE_SCHEMA)
            .withColumn("file_name", F.input_file_name()))


def records(docs: DataFrame, *carry: str) -> DataFrame:
    """One row per array element: ``carry`` columns, ``pos`` and the 20 record fields.

    NULL and empty arrays give no rows.
    """
    exploded = docs.select(*carry, F.posexplode("raw_data").alias("pos", "r"))
    return exploded.select(*carry, "pos", *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS])


def normalize(recs: DataFrame, *carry: str) -> DataFrame:
    """Typed case rows: integer age and case count, defaults, and the ``timekey`` day key, after the ``carry`` columns."""
    c = F.col
    return recs.select(
        *carry,
        F.coalesce(lenient_int("agebracket"), F.lit(AGE_DEFAULT)).alias("agebracket"),
        c("contractedfromwhichpatientsuspected").alias("patientsuspected"),
        c("currentstatus"),
        strict_date_key("dateannounced").alias("timekey"),
        c("detectedcity"),
        F.coalesce(c("detecteddistrict"), F.lit(DISTRICT_DEFAULT)).alias("detecteddistrict"),
        c("detectedstate"),
        F.coalesce(c("gender"), F.lit(GENDER_DEFAULT)).alias("gender"),
        c("nationality"), c("notes"),
        lenient_int("numcases").alias("numcases"),
        c("patientnumber"), c("source1"), c("source2"), c("source3"), c("statecode"),
        c("statepatientnumber"), c("statuschangedate"), c("typeoftransmission"))


def write_normalized_cases(cases: DataFrame, path: str, files_per_key: int | None = None) -> None:
    """Replace ``path`` with Snappy Parquet partitioned by ``timekey``.

    NULL day keys land in the default partition. Files are sized by rebalancing on
    the day key; pass ``files_per_key`` for a fixed number of files per day.
    """
    write_parquet_partitioned(cases, path, "timekey", files_per_key=files_per_key)


def read_normalized_cases(spark: SparkSession, path: str) -> DataFrame:
    """Read the day-partitioned case rows back, ``timekey`` kept as text."""
    ints = {"agebracket", "numcases"}
    schema = StructType([StructField(n, IntegerType() if n in ints else StringType())
                         for n in NORMALIZED_COLUMNS])
    return spark.read.schema(schema).parquet(path).select(*NORMALIZED_COLUMNS)


def normalize_cases(spark: SparkSession, root: str, out: str | None = None, json: str | None = None) -> DataFrame:
    """Flatten and type the case dumps, write them by day, and return the rows read back.

    ``json`` names a folder of whole-file JSON dumps to read instead of the dumps table.
    """
    out = out or fresh_dir(spark, "normalize_cases")
    dumps = read_case_dumps(spark, json) if json else read_table(spark, root, DOCS)
    write_normalized_cases(normalize(records(dumps)), out)
    return read_normalized_cases(spark, out)


def _normalized(spark: SparkSession, root: str) -> DataFrame:
    return normalize(records(read_table(spark, root, DOCS)))


def case_rows_per_timekey(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day partition of the normalized records, the NULL day included."""
    return _normalized(spark, root).groupBy("timekey").agg(F.count(F.lit(1)).alias("rows"))


def cases_daily_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Records and summed case counts per announcement day and state."""
    n = _normalized(spark, root).where(F.col("timekey").isNotNull())
    return n.groupBy("timekey", "detectedstate").agg(
        F.count(F.lit(1)).alias("records"), F.sum("numcases").cast("bigint").alias("cases"))


def latest_records(docs: DataFrame) -> DataFrame:
    """Each non-NULL entryid once: from the newest document, then the last in its array."""
    recs = records(docs, "doc_id", "fetched_at").where(F.col("entryid").isNotNull())
    return latest_per_key(recs, ["entryid"], [F.col("fetched_at").desc(), F.col("doc_id").desc(),
                                              F.col("pos").desc()])


def case_records_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each case record once, in its version from the most recent dump file."""
    latest = latest_records(read_table(spark, root, DOCS))
    return latest.select("entryid", "doc_id", *[f for f in RECORD_FIELDS if f != "entryid"])


def cases_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest-version records and case counts per state and current status."""
    latest = latest_records(read_table(spark, root, DOCS))
    return latest.groupBy("detectedstate", "currentstatus").agg(
        F.count(F.lit(1)).alias("records"), F.sum(lenient_int("numcases")).cast("bigint").alias("cases"))


def age_band(age: Column) -> Column:
    """'unknown' below 0, '90+' from 90, otherwise the decade as 'a-b'."""
    lo = (F.floor(age / 10) * 10).cast("int")
    return (F.when(age < 0, "unknown").when(age >= 90, "90+")
             .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string"))))


def case_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Latest-version records per ten-year age band, unknown ages apart."""
    latest = latest_records(read_table(spark, root, DOCS))
    age = F.coalesce(lenient_int("agebracket"), F.lit(AGE_DEFAULT))
    return latest.groupBy(age_band(age).alias("band")).agg(F.count(F.lit(1)).alias("records"))


def case_date_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per dump file: records with a missing, an unreadable or a readable announcement date."""
    recs = records(read_table(spark, root, DOCS), "doc_id")
    d = F.col("dateannounced")
    missing = d.isNull() | (F.trim(d) == "")
    unreadable = ~missing & strict_date(d).isNull()
    g = recs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("records"),
                                   F.count_if(missing).alias("missing_date"),
                                   F.count_if(unreadable).alias("unreadable_date"))
    return g.select("doc_id", "records", "missing_date", "unreadable_date",
                    (F.col("records") - F.col("missing_date") - F.col("unreadable_date"))
                    .alias("readable_date"))


def approx_case_age_median_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median age of latest-version records with a known age, per state."""
    latest = latest_records(read_table(spark, root, DOCS))
    aged = latest.withColumn("age", F.coalesce(lenient_int("agebracket"), F.lit(AGE_DEFAULT))) \
                 .where(F.col("age") >= 0)
    med = approx_quantiles(aged, ["detectedstate"], F.col("age"), [0.5], ["median_age"])
    counts = aged.groupBy("detectedstate").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(med, counts["detectedstate"].eqNullSafe(med["detectedstate"])).select(
        counts["detectedstate"], "records", "median_age")


def approx_distinct_patients_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct patient numbers per state over every record of every dump."""
    recs = records(read_table(spark, root, DOCS)).select("detectedstate", "patientnumber")
    return approx_distinct(recs, ["detectedstate"], "patientnumber", alias="patients_estimate")


# ---------------------------------------------------------------------------
# API responses


def _is_envelope(body: Column) -> Column:
    """True when ``body`` is a JSON object whose ``raw_data`` is an array."""
    records = F.try_variant_get(F.try_parse_json(body), "$.raw_data", "array<variant>")
    # The parser takes text after the object. Inside another object such text is an error or
    # adds keys; the second key depends on the body, so the body can't hold it.
    mark = F.md5(body)
    wrapped = F.concat(F.lit('{"a":'), body, F.lit(',"'), mark, F.lit('":1}'))
    alone = F.json_object_keys(wrapped) == F.array(F.lit("a"), mark)
    return records.isNotNull() & F.coalesce(alone, F.lit(False)) & body.rlike(r"\A\s*\{")


def final_responses(responses: DataFrame) -> DataFrame:
    """Each URL's last response: greatest requested_at, ties by greatest response_id."""
    return latest_per_key(responses, ["url"], [F.col("requested_at").desc(),
                                               F.col("response_id").desc()])


def accepted(status: Column, body: Column) -> Column:
    return status.between(200, 299) & _is_envelope(body)


def parse_envelopes(bodies: DataFrame, *carry: str) -> DataFrame:
    """Records of JSON envelope bodies as the 20 declared text fields.

    Missing fields and JSON nulls give NULL, undeclared fields are ignored, escapes
    are decoded and non-string values keep their JSON text. A body that is not
    valid JSON fails the job (``FAILFAST``) rather than vanishing.
    """
    parsed = bodies.select(*carry, F.from_json("body", ENVELOPE_SCHEMA, {"mode": "FAILFAST"}).alias("e"))
    ex = parsed.select(*carry, F.posexplode("e.raw_data").alias("pos", "r"))
    return ex.select(*carry, "pos", *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS])


def land_bodies(finals: DataFrame) -> DataFrame:
    """Records of one final response per URL (``url, status, body``); fails on any error.

    The check runs before any output is written, so a failing feed leaves the
    landing folder as it was. The input can be the final rows of a fetch log or the
    output of :func:`tidewater.sources.http.fetch_pages`.
    """
    bad = finals.where(~F.coalesce(accepted(F.col("status"), F.col("body")), F.lit(False)))
    problems = bad.select("url", "status").limit(5).collect()
    if problems:
        listed = ", ".join(f"{r.url} (status {r.status})" for r in problems)
        raise RuntimeError(f"final API responses are errors or not case envelopes: {listed}")
    return parse_envelopes(finals, "url").select(*RECORD_FIELDS)


def landed_records(responses: DataFrame) -> DataFrame:
    """Records of every URL's final response in a fetch log; fails on any error response."""
    return land_bodies(final_responses(responses))


def land_api_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the final responses' records as one headerless CSV file; return the records."""
    out = out or fresh_dir(spark, "land_api_records")
    recs = landed_records(read_table(spark, root, RESPONSES))
    write_csv_single(recs, out)
    return recs


def api_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per URL: attempts, failures, first request, final status and final record count."""
    resp = read_table(spark, root, RESPONSES)
    order = F.struct("requested_at", "response_id")
    g = resp.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("status").between(200, 299)).alias("failures"),
        F.min("requested_at").alias("first_requested_at"),
        F.max_by(F.struct("status", "body"), order).alias("final"))
    body = F.col("final.body")
    n = F.when(_is_envelope(body), F.json_array_length(F.get_json_object(body, "$.raw_data")))
    return g.select("url", "attempts", "failures", "first_requested_at",
                    F.col("final.status").alias("final_status"), n.cast("int").alias("final_records"))


def fetch_api_pages(spark: SparkSession, root: str, live: bool = False) -> DataFrame:
    """Fetch every feed URL of the fetch log on the executors: status, body and attempts.

    By default the transport replays each URL's recorded responses from the log, in
    request order and with the same retry rule, so the job runs without network
    access; ``live`` fetches the URLs over HTTP instead.
    """
    log = read_table(spark, root, RESPONSES)
    if live:
        return fetch_pages(log.select("url").distinct())
    return fetch_pages(recorded_attempts(log), recorded_col="recorded")


def case_reporting_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from announcement to the latest status change, per state and announcement month.

    Over the latest version of each case record, keeping those whose announcement
    date (month first) and status-change date (day first) both read strictly. A
    negative lag means the status changed before the case was announced.
    """
    latest = latest_records(read_table(spark, root, DOCS))
    dated = latest.select("detectedstate", strict_date("dateannounced").alias("announced"),
                          strict_day_first_date("statuschangedate").alias("changed"))
    dated = dated.where(F.col("announced").isNotNull() & F.col("changed").isNotNull())
    lag = F.datediff("changed", "announced")
    return dated.groupBy("detectedstate", F.date_format("announced", "yyyyMM").alias("announce_month")).agg(
        F.count(F.lit(1)).alias("records"), F.avg(lag).alias("avg_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(lag < 0).alias("changed_before_announce"))
