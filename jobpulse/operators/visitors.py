"""What single visitors did: their visits, and the click that led to each conversion.

One visitor id can stand for a large share of all rows (a crawler, or a shared default). No task
therefore takes all rows of a visitor. Rows fold by visitor and time slot first; only the slots,
at most one per visitor and slot of time, are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.timeparse import parse_event_time


def visitor_sessions(tracking: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: runs of one visitor's rows in which none comes more than ``gap_minutes`` after the last.

    Every row with a visitor id and a valid time counts, whatever its action, repeated rows
    included. Two rows within a slot as long as the gap always share a visit, so a new one can only
    begin where a slot's first row is too far from the last row before it."""
    gap = gap_minutes * 60_000_000
    rows = (
        tracking.where(F.col("id").isNotNull())
        .select(F.col("id").alias("visitor_id"), "job_id", "custom_track", parse_event_time("ts").alias("time"))
        .where(F.col("time").isNotNull())
        .withColumn("slot", F.unix_micros("time") - F.pmod(F.unix_micros("time"), F.lit(gap)))
    )
    seen = rows.groupBy("visitor_id", "slot", "job_id").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("custom_track") == "click").alias("clicks"), F.count_if(F.col("custom_track") == "conversion").alias("conversions"),
    )
    order = Window.partitionBy("visitor_id").orderBy("slot")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    slots = (
        seen.groupBy("visitor_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", F.when(F.coalesce(since > gap, F.lit(True)), F.col("first")))
        .select("visitor_id", "slot", F.last("opens", ignorenulls=True).over(order).alias("started_at"))
    )
    return seen.join(slots, ["visitor_id", "slot"]).groupBy("visitor_id", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("events").alias("events"), F.count_distinct("job_id").alias("jobs"),
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
    )


def conversion_attribution(events: DataFrame, days: int = 30) -> DataFrame:
    """Each conversion with the last click of the same visitor on the same job, if within ``days``.

    Takes counted events with the visitor ``id``. Clicks and conversions form one stream per visitor,
    job and hour, in which the last click is carried forward; what earlier hours hand over is the
    last click of each hour. Clicks at the conversion's own time count; of clicks at one time the
    greatest ``create_time`` does. A conversion without a visitor id has no click."""
    click = F.struct("event_time", "create_time", "publisher_id")
    is_click = F.col("custom_track") == "click"
    # Conversions of unknown visitors are streams of their own instead of one great group.
    rows = (
        events.where((is_click & F.col("id").isNotNull()) | (F.col("custom_track") == "conversion"))
        .withColumn("alone", F.when(F.col("id").isNull(), F.col("create_time")))
        .withColumn("hour", F.date_trunc("hour", "event_time"))
        .withColumn("click", F.when(is_click, click))
        .select("id", "alone", "job_id", "hour", "event_time", "create_time", "publisher_id", "click")
    )
    key = ["id", "alone", "job_id"]
    earlier = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    handed = rows.groupBy(*key, "hour").agg(F.max("click").alias("latest")).select(*key, "hour", F.max("latest").over(earlier).alias("handed"))
    # A click precedes a conversion of the same time.
    within = Window.partitionBy(*key, "hour").orderBy("event_time", F.isnull("click"), "create_time").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("own", F.max("click").over(within)).where("click IS NULL").drop("click")
    same = F.lit(True)
    for c in [*key, "hour"]:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    joined = found.alias("a").join(handed.alias("b"), same, "left")
    credited = joined.select("a.create_time", "a.event_time", "a.job_id", "a.publisher_id", F.coalesce("own", "handed").alias("click"))
    seconds = (F.unix_micros("event_time") - F.unix_micros("click.event_time")) / F.lit(1e6)
    credited = credited.withColumn("click", F.when(seconds <= days * 86400, F.col("click")))
    return credited.select(
        "create_time", "event_time", "job_id", "publisher_id", F.col("click.create_time").alias("click_create_time"),
        F.col("click.publisher_id").alias("click_publisher_id"), seconds.alias("seconds_since_click"),
    )
