"""Writing fact tables: partitioned by date, with partition-level replacement.

The warehouse fact is stored partitioned by ``dates`` so that loads replace only
the days they recompute (dynamic partition overwrite) and readers prune the days
they do not need.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobpulse import schemas
from jobpulse.config import new_run_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, through the cluster's file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder and read from there.

    Cuts the lineage as a checkpoint does, but computes the rows once instead of twice, and
    later steps read only the columns they need. The files stay for as long as the run's folder does."""
    path = new_run_dir(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a path; none if it does not exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def read_partitions(spark: SparkSession, schema: StructType | str, path: str, column: str, values: Iterable) -> DataFrame:
    """Rows of a table's partitions with these values of its first partition column.

    Other partitions are not even listed. Missing partitions, and a missing table, have no rows."""
    folders = [f"{path}/{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values]
    there = [f for f in folders if path_exists(spark, f)]
    if not there:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*there)


def spread_by_partition(df: DataFrame, *partition_by: str) -> DataFrame:
    """Cluster rows by a partition value before a partitioned write.

    Uses Spark's ``rebalance`` hint: rows of one value go to one task, so each
    value is written as few files, while adaptive execution splits a value whose
    shuffle output is skewed (a date holding a large share of all rows is then
    written by several tasks) and merges small ones.
    """
    return df.hint("rebalance", *partition_by)


def write_partitioned(df: DataFrame, path: str, partition_by: str = "dates", mode: str = "append") -> None:
    """Write rows partitioned by one column (appending by default)."""
    spread_by_partition(df, partition_by).write.mode(mode).partitionBy(partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (by ``dates`` if not said); the others stay as they are."""
    columns = partition_by or ("dates",)
    (
        spread_by_partition(df, *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def replace_days(
    spark: SparkSession, df: DataFrame, path: str, days: set[dt.date], first: dt.date | str, last: dt.date | str | None = None
) -> None:
    """Make a date-partitioned fact table hold exactly ``df`` from day ``first`` to ``last``
    (open-ended if None). ``days`` are those that ``df`` has rows for; the others get none."""
    held = {n.removeprefix("dates=") for n in folder_names(spark, path) if n.startswith("dates=") and n[6:7].isdigit()}
    replace_partitions(df, path)
    for day in sorted(held - {str(d) for d in days}):
        if str(first) <= day <= str(last or day):
            spark.createDataFrame([], df.drop("dates").schema).write.mode("overwrite").parquet(f"{path}/dates={day}")


def read_fact_table(spark: SparkSession, path: str, with_stamp: bool = True) -> DataFrame:
    """Read a date-partitioned fact table back with the fact's column order."""
    schema = schemas.WAREHOUSE if with_stamp else schemas.FACT
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])
