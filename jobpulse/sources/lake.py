"""Readers for the lake, dimensions, warehouse, topics and log files.

Every reader declares its schema, so a read never scans data to infer types and a
column missing from a stored file reads as null. Callers select the columns they
need; Catalyst prunes the rest from the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobpulse import schemas


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one stored table with a declared schema, in any file or connector format."""
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_connector(spark: SparkSession, schema: StructType, fmt: str, options: dict[str, str]) -> DataFrame:
    """Read a table through a connector that finds it by its options alone, such as a keyspace and table.

    Connectors bring their own schema. Columns are matched by name in any case and cast to the
    declared types; one that the store lacks reads as null."""
    stored = spark.read.format(fmt).options(**options).load()
    names = {c.lower(): c for c in stored.columns}
    return stored.select(
        *[(stored[f"`{names[f.name.lower()]}`"] if f.name.lower() in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table inside a folder that holds one Parquet file per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_tracking(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """The raw event lake with its 29 declared columns, values untouched."""
    return read_table(spark, path, schemas.TRACKING, fmt, options)


def read_jobs(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.JOB)


def read_publishers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.MASTER_PUBLISHER)


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.WAREHOUSE)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.MESSAGES)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LOG_LINES)
