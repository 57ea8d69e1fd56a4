"""Selecting the events the hourly rollup counts, and explaining the ones it drops.

A lake row is a *counted event* when its job is known (job_id not null), its action
is exactly one of the four counted names, and its ts is a valid wall-clock time not
before the default mark. Everything else is kept out of the rollup, and the
quality report gives the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.timeparse import DEFAULT_MARK, mark_literal, parse_event_time

# The four counted actions, matched exactly (case and spaces matter).
COUNTED_ACTIONS = ("click", "conversion", "qualified", "unqualified")

# Null ids merge into id 0, as the warehouse stores them.
FILLED_IDS = ("publisher_id", "campaign_id", "group_id")

CLEAN_COLUMNS = [
    "create_time",
    "event_time",
    "dates",
    "hours",
    "job_id",
    "custom_track",
    "bid",
    "publisher_id",
    "campaign_id",
    "group_id",
]


def counted_rows(tracking: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Counted lake rows with their stored values, plus event_time, dates and hours.

    ``columns`` picks the stored columns to keep (default: the seven the rollup
    needs and create_time). The action and job filters reach the Parquet scan as
    pushed filters, and only the named columns are read.
    """
    columns = columns or ["create_time", "ts", "job_id", "custom_track", "bid", *FILLED_IDS]
    needed = list(dict.fromkeys([*columns, "ts", "job_id", "custom_track"]))
    return (
        tracking.select(*needed)
        .where(F.col("job_id").isNotNull() & F.col("custom_track").isin(*COUNTED_ACTIONS))
        .withColumn("event_time", parse_event_time("ts"))
        # A null time fails the comparison too, so one predicate drops both.
        .where(F.col("event_time") >= mark_literal(DEFAULT_MARK))
        .withColumn("dates", F.to_date("event_time"))
        .withColumn("hours", F.hour("event_time").cast("int"))
    )


def counted_events(tracking: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Counted events with parsed time, date, hour and zero-filled ids.

    Repeated rows stay; ``extra`` carries further stored columns along unchanged.
    """
    extra = [c for c in (extra or []) if c not in CLEAN_COLUMNS]
    base = ["create_time", "ts", "job_id", "custom_track", "bid", *FILLED_IDS, *extra]
    return counted_rows(tracking, base).select(
        "create_time",
        "event_time",
        "dates",
        "hours",
        "job_id",
        "custom_track",
        "bid",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in FILLED_IDS],
        *extra,
    )


def drop_reason(ts: Column, event_time: Column, job_id: Column, action: Column) -> Column:
    """First reason the rollup drops a row, or 'ok' for a counted event.

    ``event_time`` is the parsed ts, staged once as its own column by the caller.
    """
    near = F.lower(F.regexp_replace(action, r"^\s+|\s+$", "")).isin(*COUNTED_ACTIONS)
    return (
        F.when(ts.isNull(), "null_ts")
        .when(event_time.isNull(), "bad_ts")
        .when(event_time < mark_literal(DEFAULT_MARK), "too_old")
        .when(job_id.isNull(), "null_job")
        .when(action.isNull(), "null_action")
        .when(action.isin(*COUNTED_ACTIONS), "ok")
        .when(near, "near_action")
        .otherwise("other_action")
    )


def tracking_quality(tracking: DataFrame) -> DataFrame:
    """How many lake rows the rollup keeps, and why it drops the others."""
    staged = tracking.select("ts", "job_id", "custom_track", parse_event_time("ts").alias("event_time"))
    reasons = staged.select(
        drop_reason(F.col("ts"), F.col("event_time"), F.col("job_id"), F.col("custom_track")).alias("reason")
    )
    counts = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(_whole())
    return counts.select("reason", "rows", (F.col("rows") / total).alias("share"))


def _whole():
    from pyspark.sql import Window

    # One window over a handful of reason rows: at most eight rows ever reach it.
    return Window.partitionBy(F.lit(0))


def quarantine_events(tracking: DataFrame) -> DataFrame:
    """Every lake row the rollup drops, with its reason and the raw fields."""
    staged = tracking.select(
        "create_time", "ts", "custom_track", "job_id", parse_event_time("ts").alias("event_time")
    )
    # Filter on the plain "not counted" predicate before naming the reason, so the
    # optimizer pushes a small condition to the scan instead of the whole reason chain.
    counted = (
        F.col("job_id").isNotNull()
        & F.col("custom_track").isin(*COUNTED_ACTIONS)
        & (F.col("event_time") >= mark_literal(DEFAULT_MARK))
    )
    dropped = staged.where(~F.coalesce(counted, F.lit(False)))
    reason = drop_reason(F.col("ts"), F.col("event_time"), F.col("job_id"), F.col("custom_track"))
    return dropped.select("create_time", reason.alias("reason"), "ts", "custom_track", "job_id")


def events_since(tracking: DataFrame, mark: str) -> DataFrame:
    """Lake rows whose parsed ts is at or after the mark (inclusive), any action or job.

    Of a lake partitioned by event_date only the days from the mark on are read."""
    if "event_date" in tracking.columns:
        tracking = tracking.where(F.col("event_date").isNotNull() & (F.col("event_date") >= F.to_date(mark_literal(mark))))
    return (
        tracking.select(
            "create_time", "ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"
        )
        .withColumn("event_time", parse_event_time("ts"))
        .where(F.col("event_time") >= mark_literal(mark))
        .select(
            "create_time",
            "ts",
            "event_time",
            "job_id",
            "custom_track",
            "bid",
            "campaign_id",
            "group_id",
            "publisher_id",
        )
    )


def latest_event_time(tracking: DataFrame) -> DataFrame:
    """Latest valid event time over every lake row, with valid and total row counts."""
    parsed = tracking.select(parse_event_time("ts").alias("t"))
    return parsed.agg(
        F.max("t").alias("latest_ts"),
        F.count("t").alias("valid_rows"),
        F.count(F.lit(1)).alias("all_rows"),
    )
