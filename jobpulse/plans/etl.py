"""The hourly ETL and its batch loads.

``build_job_hourly`` is the whole rollup as one plan: one scan of the lake's seven
needed columns, one shuffle for the aggregate, and a dimension join sized by Spark.
The load functions keep the warehouse table current: a gated replace of recent
date partitions (the default), an append-only load of partial rows, a forced
backfill of a date range, and catch-up rounds in bounded event-time windows.
"""

from __future__ import annotations

import datetime as dt
import time

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.config import new_run_dir
from jobpulse.functions.timeparse import DEFAULT_MARK, arrival_time, mark_literal
from jobpulse.operators import events as ev
from jobpulse.operators import funnel, messages, quality
from jobpulse.operators import warehouse as wh
from jobpulse.schemas import EVENT_FIELDS, GRAIN
from jobpulse.sources import tables


def build_job_hourly(
    tracking: DataFrame,
    jobs: DataFrame,
    source: str = funnel.DEFAULT_SOURCE,
    with_latest: bool = False,
) -> DataFrame:
    """Hourly fact rows over the counted events of ``tracking``."""
    return funnel.job_hourly(ev.counted_events(tracking), jobs, source, with_latest)


def write_job_hourly(fact: DataFrame, path: str) -> None:
    """Append fact rows to the warehouse table, partitioned by ``dates``."""
    tables.write_partitioned(fact, path, "dates", mode="append")


@contextmanager
def single_writer(spark: SparkSession, table_path: str, lease_hours: float = 24):
    """Hold a lock next to a table while one load writes it.

    Locks are numbered files in the folder ``<table>.locks``. One that is younger than
    ``lease_hours`` keeps other loads out; an older one was left by a load that crashed, and the
    next load takes the number after it. Files are created atomically through the Hadoop file
    system, so of two loads started at once on any hosts only one proceeds. A load removes only
    its own lock, and has to end within the lease.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(table_path.rstrip("/") + ".locks")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    held = {int(f.getPath().getName()): f.getModificationTime() / 1000 for f in fs.listStatus(folder)}
    lock = hadoop.Path(folder, str(max(held, default=0) + 1))
    if any(time.time() - since < lease_hours * 3600 for since in held.values()) or not fs.createNewFile(lock):
        raise RuntimeError(f"another load is writing {table_path}")
    try:
        yield
    finally:
        fs.delete(lock, False)


def has_new_data(counted: DataFrame, mark: str) -> bool:
    """Gate: is there a counted event strictly after the mark?"""
    return counted.where(F.col("event_time") > mark_literal(mark)).limit(1).count() > 0


def gate(tracking: DataFrame, warehouse: DataFrame) -> tuple[str, bool]:
    """Read the mark once as a literal, then check for counted events after it."""
    mark = wh.mark_value(warehouse)
    return mark, has_new_data(ev.counted_events(tracking), mark)


def incremental_load(
    spark: SparkSession,
    tracking: DataFrame,
    jobs: DataFrame,
    warehouse_path: str,
    lookback_hours: float = 0,
    force: bool = False,
    event_time_upto: str | None = None,
) -> bool:
    """Gated load: recompute the days from the mark's day onward and replace them.

    Returns whether anything was written. Rows dated before ``D = date(mark - lookback)``
    (and rows with a null date) are left untouched; partitions from ``D`` on are
    rewritten from all counted events of those days, each row stamped with its latest
    event time. ``force`` skips the gate; ``event_time_upto`` bounds the events used.
    """
    with single_writer(spark, warehouse_path):
        mark = wh.mark_value(tables.read_fact_table(spark, warehouse_path))
        counted = ev.counted_events(prune_lake(tracking, mark, lookback_hours))
        if not (force or has_new_data(counted, mark)):
            return False
        _load(spark, counted, jobs, warehouse_path, mark, lookback_hours, event_time_upto)
        return True


def prune_lake(tracking: DataFrame, mark: str, lookback_hours: float = 0) -> DataFrame:
    """Keep only the lake days a load can touch, when the lake is partitioned by event_date.

    Every event after the mark, and every event of the recomputed days, has an
    event date on or after ``date(mark - lookback)``, so the partition predicate
    loses nothing and lets the scan skip all older days.
    """
    if "event_date" not in tracking.columns:
        return tracking
    first_day = F.to_date(mark_literal(mark) - F.make_dt_interval(secs=F.lit(float(lookback_hours) * 3600)))
    return tracking.where(F.col("event_date").isNotNull() & (F.col("event_date") >= first_day))


def _time_text(time: Column) -> Column:
    return F.date_format(time, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def _write_days(spark: SparkSession, fact: DataFrame, warehouse_path: str, first, last=None) -> str | None:
    """Replace the days from ``first`` to ``last`` by the fact; its latest event time, if it has rows."""
    fact = tables.saved(fact)
    latest = fact.groupBy("dates").agg(_time_text(F.max("latest_update_time"))).collect()  # one row per day
    tables.replace_days(spark, fact, warehouse_path, {r[0] for r in latest}, first, last)
    return max((r[1] for r in latest), default=None)


def _load(
    spark: SparkSession,
    counted: DataFrame,
    jobs: DataFrame,
    warehouse_path: str,
    mark: str,
    lookback_hours: float = 0,
    event_time_upto: str | None = None,
) -> str | None:
    """Recompute the days from the mark's day on; the caller holds the table's writer lock.

    Returns the new mark: rows that stay were stamped no later than the old one."""
    first_day = (_moment(mark) - dt.timedelta(hours=lookback_hours)).date()
    events = counted.where(F.col("dates") >= F.lit(first_day))
    if event_time_upto is not None:
        events = events.where((F.col("event_time") <= mark_literal(event_time_upto)) & (F.col("dates") <= F.lit(_moment(event_time_upto).date())))
    return _write_days(spark, funnel.job_hourly(events, jobs, with_latest=True), warehouse_path, first_day)


def _moment(text: str) -> dt.datetime:
    """Wall-clock text, with or without fractional seconds; no time zone is involved."""
    return dt.datetime.fromisoformat(text)


def incremental_append(
    spark: SparkSession, tracking: DataFrame, jobs: DataFrame, warehouse_path: str
) -> DataFrame | None:
    """Append-only run: add partial hourly rows for events at or after the mark.

    The boundary second is included, so a grain can end up in several rows; readers
    sum them (see ``compact_warehouse``). Returns the appended rows, or None when the
    gate is closed.
    """
    with single_writer(spark, warehouse_path):
        warehouse = tables.read_fact_table(spark, warehouse_path)
        mark, has_new = gate(tracking, warehouse)
        if not has_new:
            return None
        events = ev.counted_events(prune_lake(tracking, mark)).where(F.col("event_time") >= mark_literal(mark))
        # Materialise the run's rows once in the shared checkpoint folder: the same
        # rows are appended and returned, and the lineage back to the lake is cut.
        fact = tables.saved(funnel.job_hourly(events, jobs, with_latest=True))
        write_job_hourly(fact, warehouse_path)
        return fact


def backfill_range(
    spark: SparkSession,
    tracking: DataFrame,
    jobs: DataFrame,
    warehouse_path: str,
    first: str,
    last: str,
) -> None:
    """Forced recompute of the days in [first, last] (yyyy-MM-dd), replacing those partitions only."""
    with single_writer(spark, warehouse_path):
        in_range = F.col("dates").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        if "event_date" in tracking.columns:
            tracking = tracking.where(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        events = ev.counted_events(tracking).where(in_range)
        _write_days(spark, funnel.job_hourly(events, jobs, with_latest=True), warehouse_path, first, last)


def catch_up_loads(
    spark: SparkSession,
    tracking: DataFrame,
    jobs: DataFrame,
    warehouse_path: str,
    window_seconds: float = 86400,
) -> int:
    """Run gated loads in bounded event-time windows until the mark catches up.

    Each round persists the table (and so the new mark) before the next one reads
    it. Every round raises the mark, so the rounds end by themselves. Returns their number.
    The events from the mark's day on are first written by day in the shared folder, so
    a round reads only the days of its window.
    """
    with single_writer(spark, warehouse_path):
        mark, rounds = wh.mark_value(tables.read_fact_table(spark, warehouse_path)), 0
        staged = new_run_dir(spark, "catch_up") + "/events"
        recent = ev.counted_events(prune_lake(tracking, mark)).where(F.col("dates") >= F.lit(_moment(mark).date()))
        tables.write_partitioned(recent, staged, "dates")
        counted = spark.read.schema(recent.schema).parquet(staged)
        firsts = sorted(tuple(r) for r in counted.groupBy("dates").agg(_time_text(F.min("event_time"))).collect())  # one per day
        while True:
            today = counted.where((F.col("dates") == F.lit(_moment(mark).date())) & (F.col("event_time") > mark_literal(mark)))
            first_after = today.agg(_time_text(F.min("event_time"))).first()[0]
            first_after = first_after or next((t for day, t in firsts if day > _moment(mark).date()), None)
            if first_after is None:
                return rounds
            upto = (_moment(first_after) + dt.timedelta(seconds=window_seconds)).strftime("%Y-%m-%d %H:%M:%S.%f")
            mark, rounds = _load(spark, counted, jobs, warehouse_path, mark, event_time_upto=upto), rounds + 1


def repair_late_events(spark: SparkSession, tracking: DataFrame, jobs: DataFrame, warehouse_path: str) -> bool:
    """Recompute the hourly grains of events that reached the lake after the mark.

    A load from the mark on misses events that happened before it and arrived later. Their
    grains are summed anew over all events up to the mark, stamped with the mark, and replace
    the warehouse's rows of these grains; all other rows stay. Returns whether there were any."""
    with single_writer(spark, warehouse_path):
        warehouse = tables.read_fact_table(spark, warehouse_path)
        mark = wh.mark_value(warehouse)
        counted = ev.counted_events(tracking).where(F.col("event_time") <= mark_literal(mark))
        grains = tables.saved(quality.arrived_after(counted, mark).select(*GRAIN).distinct())
        days = [r[0] for r in grains.select("dates").distinct().collect()]
        if not days:
            return False
        touched = counted.where(F.col("dates").isin(days)).join(grains, list(GRAIN), "left_semi")
        repaired = funnel.job_hourly(touched, jobs, with_latest=True).withColumn("latest_update_time", mark_literal(mark))
        others = warehouse.where(F.col("dates").isin(days)).join(grains, list(GRAIN), "left_anti")
        tables.replace_partitions(tables.saved(others.unionByName(repaired.select(*others.columns))), warehouse_path)
        return True


def events_of_all_sources(tracking: DataFrame, records: DataFrame, lines: DataFrame) -> DataFrame:
    """Every event that the lake, the raw-event topic or the tracker logs still have, once.

    The lake's row counts first, then the topic's latest record, then the first log line. Only what the
    lake lacks is added to it, and only its rows that arrived in the same period are compared."""
    names = [f.name for f in EVENT_FIELDS.fields]
    fields = F.struct(*names[1:])
    topic = messages.decode_messages(records, keep=("timestamp",)).where("accepted")
    logged = messages.parse_log_lines(lines).where("status = 'ok'")
    kept = topic.select("create_time", fields.alias("event"), F.struct("timestamp", "partition", "offset").alias("record")).unionByName(
        logged.select("create_time", fields.alias("event"), F.struct("path", "line_no").alias("line")), allowMissingColumns=True
    )
    best = kept.groupBy("create_time").agg(F.max_by("event", "record").alias("record"), F.min_by("event", "line").alias("line"))
    best = tables.saved(best.select("create_time", F.coalesce("record", "line").alias("event")).select("create_time", "event.*"))
    arrived = arrival_time("create_time")
    period = best.agg(*(F.unix_micros(of(arrived)) for of in (F.min, F.max))).first()
    known = tracking.select("create_time")
    if None not in period:
        known = known.where(F.coalesce(F.unix_micros(arrived).between(*period), F.lit(True)))
    return tracking.select(*names).unionByName(best.join(known, "create_time", "left_anti"))


def rebuild_from_sources(
    tracking: DataFrame, records: DataFrame, lines: DataFrame, jobs: DataFrame, warehouse_path: str
) -> None:
    """Write the hourly fact anew from everything that was kept, to a new table partitioned by ``dates``."""
    write_job_hourly(build_job_hourly(events_of_all_sources(tracking, records, lines), jobs, with_latest=True), warehouse_path)


__all__ = [
    "DEFAULT_MARK",
    "backfill_range",
    "build_job_hourly",
    "catch_up_loads",
    "incremental_append",
    "incremental_load",
    "mark_literal",
    "rebuild_from_sources",
    "repair_late_events",
    "single_writer",
    "write_job_hourly",
]


def compact_table(spark: SparkSession, warehouse_path: str) -> None:
    """Leave one compacted row per grain in a date-partitioned warehouse table.

    Only days that compaction changes are rewritten, each replaced as a whole. The compacted rows
    are materialised in the shared checkpoint folder first, so the write never reads the files it
    replaces, and a run that fails midway can be repeated.
    """
    with single_writer(spark, warehouse_path):
        warehouse = tables.read_fact_table(spark, warehouse_path)
        days = [r[0] for r in wh.uncompacted_days(warehouse).collect()]  # one row per day
        if days:
            touched = F.col("dates").isin([d for d in days if d is not None])
            touched = touched | F.col("dates").isNull() if None in days else touched
            tables.replace_partitions(tables.saved(wh.compact_warehouse(warehouse.where(touched))), warehouse_path)
