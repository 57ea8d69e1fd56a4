"""Incremental loads: gate, replace of recent days, append, backfill and catch-up rounds."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from jobpulse.config import new_run_dir
from jobpulse.operators import events
from jobpulse.operators import warehouse as wh
from jobpulse.plans import etl
from jobpulse.schemas import WAREHOUSE
from jobpulse.sources import tables

from .builders import ev, jobs, tracking
from .conftest import rows_of

EVENTS = [
    ("2024-03-18 05:00:00", 1, "click", 2, 5, 10, 1),
    ("2024-03-18 07:00:00", 1, "click", 1, 5, 10, 1),
    ("2024-03-18 07:30:00", 2, "conversion", 1, 5, 10, 1),
    ("2024-03-19 09:00:00", 1, "click", 3, 5, 10, 2),
    ("2024-03-21 09:00:00", 2, "qualified", 0, 0, 0, 0),
    ("2024-03-21 09:10:00", 1, "view", 0, 0, 0, 0),
]
JOBS = [(1, 100, 10, 5), (2, 200, None, 6)]


def _tracking(spark, rows=EVENTS):
    return tracking(spark, [ev(*r, create_time=f"c{i}") for i, r in enumerate(rows)])


def _warehouse(spark, rows):
    path = new_run_dir(spark, "t") + "/warehouse"
    tables.write_partitioned(spark.createDataFrame(rows, WAREHOUSE), path, "dates")
    return path


def _old_row(day, hour, stamp):
    import datetime as dt

    return (9, dt.date(2024, 3, day), hour, 1, 100, 5, 10, None, None, None, 4, 1.0, 4.0, "Cassandra",
            dt.datetime(2024, 3, 18, 6, 0, 0) if stamp else None)


def table(spark, path):
    return rows_of(tables.read_fact_table(spark, path).collect())


def test_empty_warehouse_uses_default_mark(spark):
    empty = spark.createDataFrame([], WAREHOUSE)
    assert wh.mark_value(empty, exact=False) == "1998-01-01 23:59:59"
    assert wh.high_water_mark(empty).first()["is_default"] is True


def test_load_replaces_days_from_mark_and_rerun_changes_nothing(spark):
    path = _warehouse(spark, [_old_row(17, 3, True), _old_row(18, 6, True)])
    t, j = _tracking(spark), jobs(spark, JOBS)
    assert etl.incremental_load(spark, t, j, path) is True
    after = table(spark, path)
    days = sorted({r[1].day for r in after})
    assert days == [17, 18, 19, 21]
    # The old 2024-03-18 row is gone, the 03-17 row stays.
    assert sum(1 for r in after if r[0] == 9) == 1
    assert etl.incremental_load(spark, t, j, path) is False
    assert table(spark, path) == after


def test_split_loads_equal_one_load(spark):
    j = jobs(spark, JOBS)
    one = _warehouse(spark, [_old_row(17, 3, True)])
    etl.incremental_load(spark, _tracking(spark), j, one)
    split = _warehouse(spark, [_old_row(17, 3, True)])
    etl.incremental_load(spark, _tracking(spark, EVENTS[:3]), j, split)
    etl.incremental_load(spark, _tracking(spark), j, split)
    assert table(spark, one) == table(spark, split)


def test_catch_up_rounds_equal_one_load(spark):
    j = jobs(spark, JOBS)
    one = _warehouse(spark, [_old_row(17, 3, True)])
    etl.incremental_load(spark, _tracking(spark), j, one)
    rounds = _warehouse(spark, [_old_row(17, 3, True)])
    n = etl.catch_up_loads(spark, _tracking(spark), j, rounds, window_seconds=3600)
    assert n >= 3
    assert table(spark, one) == table(spark, rounds)


def test_append_adds_partial_rows_from_mark(spark):
    path = _warehouse(spark, [_old_row(18, 6, True)])
    appended = etl.incremental_append(spark, _tracking(spark), jobs(spark, JOBS), path)
    hours = sorted((r["dates"].day, r["hours"]) for r in appended.collect())
    assert hours == [(18, 7), (18, 7), (19, 9), (21, 9)]
    assert tables.read_fact_table(spark, path).count() == 5


def test_backfill_replaces_only_the_range(spark):
    path = _warehouse(spark, [_old_row(17, 3, True), _old_row(19, 3, False)])
    etl.backfill_range(spark, _tracking(spark), jobs(spark, JOBS), path, "2024-03-19", "2024-03-20")
    got = tables.read_fact_table(spark, path)
    assert got.where(F.col("job_id") == 9).count() == 1
    assert sorted(r["dates"].day for r in got.select("dates").distinct().collect()) == [17, 19]


def test_compact_table_is_idempotent(spark):
    row = _old_row(17, 3, True)
    path = _warehouse(spark, [row, row, _old_row(17, 3, False)])
    etl.compact_table(spark, path)
    once = table(spark, path)
    assert len(once) == 1 and once[0][10] == 8
    etl.compact_table(spark, path)
    assert table(spark, path) == once


def test_compaction_rewrites_only_days_that_change(spark):
    row = _old_row(17, 3, True)
    path = _warehouse(spark, [row, _old_row(18, 3, False), _old_row(17, 3, False)])
    etl.compact_table(spark, path)
    files = lambda day: set(pathlib.Path(path.removeprefix("file:")).glob(f"dates=2024-03-{day}/*.parquet"))
    before = {day: files(day) for day in (17, 18)}
    tables.write_partitioned(spark.createDataFrame([row], WAREHOUSE), path)
    etl.compact_table(spark, path)
    assert before[18] and files(18) == before[18] and not files(17) & before[17]
    assert tables.read_fact_table(spark, path).count() == 2


def test_lock_of_a_crashed_load_expires(spark):
    path = new_run_dir(spark, "t") + "/locked"
    lock = pathlib.Path(path.removeprefix("file:") + ".locks") / "1"
    lock.parent.mkdir(parents=True)
    lock.touch()
    with pytest.raises(RuntimeError), etl.single_writer(spark, path):
        pass
    os.utime(lock, (0, 0))
    with etl.single_writer(spark, path):
        with pytest.raises(RuntimeError), etl.single_writer(spark, path):
            pass
    with etl.single_writer(spark, path):
        assert lock.exists()


def test_partitioned_lake_gives_same_load_and_prunes_days(spark):
    from jobpulse.plans import jobs as job_plans

    j = jobs(spark, JOBS)
    lake_path = new_run_dir(spark, "t") + "/lake"
    job_plans.write_lake(_tracking(spark), lake_path)
    partitioned = job_plans.read_lake(spark, lake_path)
    flat = _warehouse(spark, [_old_row(17, 3, True)])
    etl.incremental_load(spark, _tracking(spark), j, flat)
    pruned = _warehouse(spark, [_old_row(17, 3, True)])
    etl.incremental_load(spark, partitioned, j, pruned)
    assert table(spark, flat) == table(spark, pruned)
    plan = etl.prune_lake(partitioned, "2024-03-19 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    recent = events.events_since(partitioned, "2024-03-19 09:00:00")
    assert "PartitionFilters: [isnotnull(event_date" in recent._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["create_time"] for r in recent.collect()) == ["c3", "c4", "c5"]


def test_eventless_days_in_a_replaced_range_are_cleared(spark):
    path = _warehouse(spark, [_old_row(17, 3, True), _old_row(20, 3, False), _old_row(22, 3, False)])
    etl.backfill_range(spark, _tracking(spark), jobs(spark, JOBS), path, "2024-03-18", "2024-03-21")
    assert sorted(r["dates"].day for r in tables.read_fact_table(spark, path).where("job_id = 9").collect()) == [17, 22]
    etl.incremental_load(spark, _tracking(spark), jobs(spark, JOBS), path, lookback_hours=96, force=True)
    assert [r["dates"].day for r in tables.read_fact_table(spark, path).where("job_id = 9").collect()] == []


def test_repair_recomputes_only_grains_of_late_events(spark):
    import uuid

    def arrived(day, hour):  # a version 1 UUID stamped with an arrival time
        ticks = int((dt.datetime(2024, 3, day, hour) - dt.datetime(1582, 10, 15)).total_seconds()) * 10**7
        return str(uuid.UUID(fields=(ticks & 0xFFFFFFFF, ticks >> 32 & 0xFFFF, ticks >> 48 | 0x1000, 128, 0, day * 100 + hour)))

    path = _warehouse(spark, [_old_row(17, 3, True), _old_row(17, 5, True)])  # the mark is 03-18 06:00
    logged = [
        ev("2024-03-17 03:10:00", 9, "click", 2, 5, 7, 1, create_time=arrived(17, 4)),
        ev("2024-03-17 04:10:00", 1, "click", 2, 5, 10, 1, create_time=arrived(17, 5)),
        ev("2024-03-17 04:20:00", 1, "click", 3, 5, 10, 1, create_time=arrived(19, 5)),
    ]
    before = table(spark, path)
    assert etl.repair_late_events(spark, tracking(spark, logged), jobs(spark, JOBS), path)
    after = table(spark, path)
    added = [r for r in after if r not in before]
    assert all(r in after for r in before) and len(added) == 1
    assert added[0][0] == 1 and added[0][2] == 4 and 2 in added[0] and 5.0 in added[0]
    etl.repair_late_events(spark, tracking(spark, logged), jobs(spark, JOBS), path)
    assert table(spark, path) == after
