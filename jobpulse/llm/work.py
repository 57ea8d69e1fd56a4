"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse import config


class Workspace:
    """A fresh folder under the shared root, holding one run's intermediate tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.tables = spark, config.new_run_dir(spark, name), 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write a table and read it back, which cuts its lineage and fixes its rows."""
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the folder; tables read from it are gone then."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
