"""Parent-child hierarchies of the employee and account dimensions.

Chains are resolved with pointer doubling (see ``tidewater.operators.graph``), so
the number of Spark rounds grows with the logarithm of the deepest chain and each
round is one join; no hierarchy is ever walked row by row on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.graph import reach_counts, resolve_chains
from tidewater.sources.files import read_table


def chain_report(chains: DataFrame, id_name: str, top_name: str, depth_name: str,
                 path_name: str) -> DataFrame:
    """Top, depth, broken flag and '/'-joined path per node; NULL for walks that revisit."""
    ok = F.col("kind") == "acyclic"
    return chains.select(
        F.col("id").alias(id_name),
        F.when(ok, F.col("top")).alias(top_name),
        F.when(ok, F.col("depth")).cast("int").alias(depth_name),
        F.when(ok, F.col("broken")).otherwise(F.lit(False)).alias("broken"),
        F.when(ok, F.array_join("path", "/")).alias(path_name))


def employee_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every employee row's chain of managers: top key, depth, broken flag and key path."""
    emp = read_table(spark, root, "employee_staging")
    chains = resolve_chains(emp, "EmployeeKey", "ParentEmployeeKey")
    return chain_report(chains, "EmployeeKey", "top_key", "depth", "path")


def manager_span_of_control(spark: SparkSession, root: str) -> DataFrame:
    """Direct and all-level reports under every employee row.

    All-level counts come from the resolved chains: each row adds one to every
    node above it on its path, and cycle nodes count the rest of their cycle and
    every row that runs into it.
    """
    emp = read_table(spark, root, "employee_staging")
    chains = resolve_chains(emp, "EmployeeKey", "ParentEmployeeKey")
    direct = (emp.where(F.col("ParentEmployeeKey").isNotNull())
                 .groupBy(F.col("ParentEmployeeKey").alias("id"))
                 .agg(F.count(F.lit(1)).alias("direct_reports")))
    reach = reach_counts(chains)
    nodes = emp.select(F.col("EmployeeKey").alias("id"))
    out = nodes.join(direct, "id", "left").join(reach, "id", "left")
    return out.select(F.col("id").alias("EmployeeKey"),
                      F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
                      F.coalesce("reach", F.lit(0)).cast("bigint").alias("all_reports"))


def account_tree_levels(spark: SparkSession, root: str) -> DataFrame:
    """Level, root account and code path of every account (a NULL code is an empty segment)."""
    acc = read_table(spark, root, "account_staging")
    label = F.coalesce(F.col("AccountCodeAlternateKey").cast("string"), F.lit(""))
    chains = resolve_chains(acc, "AccountKey", "ParentAccountKey", label)
    return chain_report(chains, "AccountKey", "root_key", "level", "code_path")
