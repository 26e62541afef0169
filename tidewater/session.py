"""Shared-storage locations for job outputs and lineage cuts.

Jobs that write files or cut lineage need a folder every executor can reach. The
cluster names one in ``spark.checkpoint.dir``; this module reads it from the
session. Only when the setting is absent on a local master (a laptop or a test)
does it create a private folder under the system temp directory, because a
machine-local folder is meaningless on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only in local mode."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage (for example an "
        "object-store or HDFS folder) so that lineage cuts and job outputs survive "
        "executor loss"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared root."""
    return f"{checkpoint_root(spark)}/tidewater-runs/{name}/{uuid.uuid4().hex}"
