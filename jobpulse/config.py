"""Session settings and the shared working folder.

Jobs that write tables, topics or stream checkpoints place them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so that any executor can read what another wrote
and a lost executor does not lose state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Event times in the lake are wall-clock text with no zone; warehouse stamps are UTC.
# Running the session in UTC makes both read the same way.
SESSION_TIME_ZONE = "UTC"


def use_job_settings(spark: SparkSession) -> None:
    """Apply the settings every job relies on: UTC session time, adaptive execution,
    repeated names in JSON objects, no constraint inference, and no generated methods too long
    for the JVM's compiler."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # JSON allows a repeated member name; the last value counts, as in most parsers.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The JSON decoders name dozens of derived columns; deriving constraints for all
    # of them makes planning blow up (time and memory). Every filter the jobs need is
    # written out explicitly, so nothing is lost by not inferring more.
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    # HotSpot never compiles a method of more than 8000 bytes, so the long ones that Spark makes of
    # the JSON decoders would run interpreted. Above this limit Spark generates smaller pieces.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/jobpulse/{name}/{uuid.uuid4().hex}"
