"""Intermediate tables on the session's shared storage, which outlive lost executors and cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import fresh_dir


class Workspace:
    """A new folder for one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self._tables = spark, fresh_dir(spark, job), []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the table read back from the files."""
        path = f"{self.folder}/{len(self._tables) + 1}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` returned. Nothing that still has to run may read them.

        Spark deletes the shuffle files of a finished step once the JVM has collected its plan, so that is asked for too.
        """
        context = self.spark.sparkContext
        for table, path in self._tables:
            if any(table is other for other in tables):
                folder = context._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        context._jvm.System.gc()
