"""Customer spend segments: k-means over income, household and lifetime sales.

Features are standardised so that income (tens of thousands) does not drown out
children and cars (single digits). Spark ML's k-means runs distributed (k-means||
initialisation, then Lloyd iterations as aggregations), with a fixed seed so that
reruns give the same segments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.sales import CUSTOMER, FACT, current_lines
from tidewater.sources.files import read_table

FEATURES = ("yearly_income", "total_children", "cars", "lifetime_sales")


def customer_features(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """One row per staged customer key: income, children, cars and lifetime sales.

    Keys staged more than once take their largest values; missing values become 0,
    and customers who never bought have lifetime sales 0.
    """
    lifetime = current_lines(fact).groupBy("CustomerKey").agg(
        F.sum("SalesAmount").cast("double").alias("lifetime_sales"))
    cust = customer.groupBy("CustomerKey").agg(
        F.max("YearlyIncome").cast("double").alias("yearly_income"),
        F.max("TotalChildren").alias("total_children"),
        F.max("NumberCarsOwned").alias("cars"))
    j = cust.join(lifetime, "CustomerKey", "left")
    return j.select("CustomerKey", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in FEATURES])


def spend_segments(features: DataFrame, k: int = 4, seed: int = 17, max_iter: int = 30) -> DataFrame:
    """Assign every customer to one of ``k`` segments; ``segment`` is the cluster index."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                    predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    scored = model.transform(features)
    return scored.select("CustomerKey", F.col("segment").cast("int"), *FEATURES)


def customer_spend_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Spending segments of all staged customers."""
    feats = customer_features(read_table(spark, root, FACT), read_table(spark, root, CUSTOMER))
    return spend_segments(feats, k=k)
