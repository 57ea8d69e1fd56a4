"""Small hand-built tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse import schemas


def tracking(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A tracking table from partial rows; unnamed columns are null."""
    names = [f.name for f in schemas.TRACKING.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schemas.TRACKING)


def jobs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.JOB)


def uuid1(seconds_since_epoch: float, node: int) -> str:
    """A version 1 UUID text whose time field is the given Unix time."""
    ticks = int(round(seconds_since_epoch * 10_000_000)) + 122192928000000000
    return "%08x-%04x-1%03x-8000-%012x" % (ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, (ticks >> 48) & 0x0FFF, node)


def ev(ts, job, action, bid, campaign, group, publisher, create_time=None) -> dict:
    return {
        "create_time": create_time,
        "ts": ts,
        "job_id": job,
        "custom_track": action,
        "bid": bid,
        "campaign_id": campaign,
        "group_id": group,
        "publisher_id": publisher,
    }
