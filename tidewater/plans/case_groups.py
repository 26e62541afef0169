"""Case records in groups: outbreak clusters, and an extract in which nobody stands alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import lenient_int, strict_date_key
from tidewater.operators.graph import connected_components
from tidewater.plans.cases import AGE_DEFAULT, DOCS, age_band, latest_records
from tidewater.session import checkpoint_root
from tidewater.sources.files import read_table

#: Records that each published combination of place, month and age band has at least.
LEAST_GROUP = 5
# The columns that tell places, months and ages apart, from the coarsest to the finest.
_DETAIL = ("detectedstate", "month", "detecteddistrict", "age_band")


def outbreak_clusters(records: DataFrame) -> DataFrame:
    """Patients connected by who is suspected to have infected whom.

    ``records`` has each case record once. A suspicion is the letter P and a patient's number; anything else links
    nothing. Groups of two patients or more are returned, named by their smallest number.
    """
    checkpoint_root(records.sparkSession)
    suspected = F.trim("contractedfromwhichpatientsuspected")
    known = records.select(F.trim("patientnumber").alias("patient"), "detectedstate", strict_date_key("dateannounced").alias("day"),
                           F.when(suspected.startswith("P"), F.substring(suspected, 2, 1 << 30)).alias("source")).where("patient <> ''")
    known = known.checkpoint()
    sources = known.select(F.col("patient").alias("source")).distinct()
    links = known.select("patient", "source").where("source <> patient").distinct().join(sources, "source", "left_semi")
    members = connected_components(links.select(F.col("patient").alias("src"), F.col("source").alias("dst")))
    return (known.join(members, F.col("patient") == F.col("vertex")).groupBy(F.col("component").alias("cluster_id"))
            .agg(F.countDistinct("patient").alias("patients"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.size(F.collect_set("detectedstate")).cast("bigint").alias("states"))
            .select("cluster_id", "patients", "states", "first_day", "last_day"))


def case_outbreak_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Outbreak clusters of the latest case records, with their spread and duration."""
    return outbreak_clusters(latest_records(read_table(spark, root, DOCS)))


def public_extract(records: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """Records with as much detail as leaves ``least`` of them alike.

    Level 1 shows everything; levels 2, 3 and 4 also hide the age band, the district and the month. At each level
    the records that are still left are grouped by what it shows, and groups of ``least`` or more are published. What is
    left in the end stays unpublished. All records of one full combination share their level, so
    levels are found on the combinations' counts.
    """
    detailed = records.select("detectedstate", "detecteddistrict", F.substring(strict_date_key("dateannounced"), 1, 6).alias("month"),
                              age_band(F.coalesce(lenient_int("agebracket"), F.lit(AGE_DEFAULT))).alias("age_band"),
                              "currentstatus", "typeoftransmission")
    groups = detailed.groupBy(*_DETAIL).agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.when(F.col("n") >= least, 1))
    shown = {2: ["detectedstate", "month", "detecteddistrict"], 3: ["detectedstate", "month"], 4: ["detectedstate"]}
    for level, columns in shown.items():
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*columns))
        groups = groups.withColumn("level", F.coalesce("level", F.when(left >= least, level)))
    groups = groups.where("level IS NOT NULL").alias("g")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"g.{c}")) for c in _DETAIL]
    joined = detailed.alias("d").join(groups, same[0] & same[1] & same[2] & same[3])
    last = {"detectedstate": 4, "month": 3, "detecteddistrict": 2, "age_band": 1}
    seen = {c: F.when(F.col("level") <= level, F.col(f"d.{c}")).alias(c) for c, level in last.items()}
    return joined.select("level", seen["detectedstate"], seen["detecteddistrict"], seen["month"], seen["age_band"],
                         "d.currentstatus", "d.typeoftransmission")


def case_public_extract(spark: SparkSession, root: str) -> DataFrame:
    """The latest case records, fit for publication."""
    return public_extract(latest_records(read_table(spark, root, DOCS)))
