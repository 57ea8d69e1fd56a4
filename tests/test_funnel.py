"""The hourly rollup on a hand-worked case, and the laws between its forms."""

from __future__ import annotations

import datetime as dt

from jobpulse.operators import events as events_op
from jobpulse.operators import funnel
from jobpulse.plans import etl

from .builders import ev, jobs, tracking
from .conftest import rows_of

GOLDEN_EVENTS = [
    ("2024-03-20 10:00:00", 1, "click", 1, 5, 10, 1),
    ("2024-03-20 10:15:00", 1, "click", None, 5, 10, 1),
    ("2024-03-20 10:59:59", 1, "click", 2, 5, 10, 1),
    ("2024-03-20 10:20:00", 1, "conversion", 9, 5, 10, 1),
    ("2024-03-20 10:30:00", 1, "qualified", 0, 5, 10, 1),
    ("2024-03-20 10:40:00", 1, "unqualified", 0, 5, 10, 1),
    ("2024-03-20 10:40:00", 1, "unqualified", 0, 5, 10, 1),
    ("2024-03-20 11:00:00", 1, "conversion", 1, 5, 10, 1),
    ("2024-03-20 23:59:59", 2, "click", 1, None, None, None),
    ("2024-03-20 23:00:00", 2, "click", 0, 0, 0, 0),
    ("2024-03-21 00:00:00", 99, "qualified", None, 5, 10, 2),
    ("2024-03-20 10:05:00", None, "click", 1, 5, 10, 1),
    ("2024-03-20 10:06:00", 1, "Click", 1, 5, 10, 1),
    ("2024-03-20 10:07:00", 1, None, 1, 5, 10, 1),
    ("2024-03-21 01:00:00", 1, "view", 1, 5, 10, 1),
    (None, 1, "click", 1, 5, 10, 1),
    ("1997-12-31 00:00:00", 1, "click", 1, 5, 10, 1),
    ("junk", 1, "click", 1, 5, 10, 1),
    ("2024-03-20 25:00:00", 1, "click", 1, 5, 10, 1),
    ("20/03/2024 10:00:00", 1, "click", 1, 5, 10, 1),
]

GOLDEN_JOBS = [(1, 100, 77, 88), (2, 200, None, 6), (3, 300, 10, 5)]

D20, D21 = dt.date(2024, 3, 20), dt.date(2024, 3, 21)
GOLDEN_EXPECTED = [
    (1, D20, 10, 1, 100, 5, 10, 2, 1, 1, 3, 1.0, 3.0, "Cassandra"),
    (1, D20, 11, 1, 100, 5, 10, None, None, 1, None, None, None, "Cassandra"),
    (2, D20, 23, 0, 200, 0, 0, None, None, None, 2, 0.5, 1.0, "Cassandra"),
    (99, D21, 0, 2, None, 5, 10, None, 1, None, None, None, None, "Cassandra"),
]


def golden(spark):
    rows = [ev(*r, create_time=f"id-{i}") for i, r in enumerate(GOLDEN_EVENTS)]
    return tracking(spark, rows), jobs(spark, GOLDEN_JOBS)


def test_golden_case(spark):
    t, j = golden(spark)
    assert rows_of(etl.build_job_hourly(t, j).collect()) == rows_of(GOLDEN_EXPECTED)


def test_one_aggregate_equals_aligned_per_action_aggregates(spark):
    t, _ = golden(spark)
    counted = events_op.counted_events(t)
    one = funnel.hourly_funnel(counted)
    aligned = funnel.align_measures(
        funnel.hourly_clicks(counted),
        funnel.hourly_conversions(counted),
        funnel.hourly_qualified(counted),
        funnel.hourly_unqualified(counted),
    )
    assert rows_of(one.collect()) == rows_of(aligned.collect())


def test_event_time_parsing(spark):
    from pyspark.sql import functions as F

    from jobpulse.functions.timeparse import parse_event_time

    cases = {
        "2024-03-20 10:00:00": dt.datetime(2024, 3, 20, 10),
        " 2024-03-20 10:00:00 ": dt.datetime(2024, 3, 20, 10),
        "2024-03-20T10:00:00": dt.datetime(2024, 3, 20, 10),
        "2024-03-20 10:00:00.250": dt.datetime(2024, 3, 20, 10, 0, 0, 250000),
        "2024-02-30 10:00:00": None,
        "2024-03-20 25:00:00": None,
        "20/03/2024 10:00:00": None,
        "junk": None,
        "NaN": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts string")
    got = {r["ts"]: r["t"] for r in df.select("ts", parse_event_time("ts").alias("t")).collect()}
    assert got == cases


def test_drop_reasons_cover_every_row(spark):
    t, _ = golden(spark)
    counts = {r["reason"]: r["rows"] for r in events_op.tracking_quality(t).collect()}
    assert sum(counts.values()) == len(GOLDEN_EVENTS)
    assert counts["ok"] == events_op.counted_events(t).count()
    assert counts["bad_ts"] == 3 and counts["too_old"] == 1 and counts["null_ts"] == 1
    assert counts["near_action"] == 1 and counts["other_action"] == 1


def test_arrival_time_from_uuid(spark):
    from jobpulse.functions.timeparse import arrival_time

    from .builders import uuid1

    stamp = dt.datetime(2024, 3, 1, 0, 28, 52, 123456)
    seconds = (stamp - dt.datetime(1970, 1, 1)).total_seconds()
    df = spark.createDataFrame([(uuid1(seconds, 7),), ("not-a-uuid",)], "c string")
    got = [r[0] for r in df.select(arrival_time("c")).collect()]
    assert got == [stamp, None]
