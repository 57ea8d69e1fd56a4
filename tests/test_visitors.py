"""Visits, credited clicks, unusual hours and the rebuilt fact on small made-up events."""

from __future__ import annotations

import datetime as dt
import json

from jobpulse.config import new_run_dir
from jobpulse.operators import events, visitors
from jobpulse.plans import etl
from jobpulse.schemas import LOG_LINES, MESSAGES
from jobpulse.sources import tables

from .builders import ev, jobs, tracking, uuid1


def at(clock, day=1):
    return dt.datetime.fromisoformat(f"2024-03-{day:02} {clock}")


def test_a_gap_longer_than_the_limit_starts_a_visit(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    times = [("08:29:59", 1), ("08:59:59", 1), ("08:59:59", None), ("09:29:59.000001", 2), ("23:50:00", 3)]
    rows = [{**ev(f"2024-03-01 {t}", job, "click", 1, 1, 1, 1), "id": "a"} for t, job in times]
    rows += [{**ev("2024-03-02T00:19:00", 3, "conversion", 1, 1, 1, 1), "id": "a"}, {**rows[0], "id": "A"}, {**rows[0], "id": None}, {**rows[0], "ts": "junk"}]
    got = visitors.visitor_sessions(tracking(spark, rows)).orderBy("visitor_id", "started_at").collect()
    assert [tuple(r) for r in got] == [
        ("A", at("08:29:59"), at("08:29:59"), 1, 1, 1, 0),
        ("a", at("08:29:59"), at("08:59:59"), 3, 1, 3, 0),  # just within half an hour
        ("a", at("09:29:59.000001"), at("09:29:59.000001"), 1, 1, 1, 0),
        ("a", at("23:50:00"), at("00:19:00", 2), 2, 1, 1, 1),  # over midnight
    ]


def test_the_last_click_of_visitor_and_job_is_credited(spark):
    def row(name, ts, action, publisher, visitor="v", job=1):
        return {**ev(ts, job, action, 1, 1, 1, publisher, name), "id": visitor}

    rows = [
        row("a", "2024-03-01 08:00:00", "click", 1), row("c", "2024-03-01 09:00:00", "click", 3), row("b", "2024-03-01 09:00:00", "click", 2),
        row("other job", "2024-03-01 09:30:00", "click", 9, job=2), row("other visitor", "2024-03-01 09:30:00", "click", 9, visitor="V"),
        row("x1", "2024-03-01 09:00:00", "conversion", 5), row("x2", "2024-03-31 09:00:00", "conversion", None),
        row("x3", "2024-03-31 09:00:01", "conversion", 5), row("x4", "2024-03-01 07:00:00", "conversion", 5), row("x5", "2024-03-01 09:40:00", "conversion", 5, None),
    ]
    got = visitors.conversion_attribution(events.counted_events(tracking(spark, rows), extra=["id"]))
    assert {r["create_time"]: (r["publisher_id"], r["click_create_time"], r["click_publisher_id"], r["seconds_since_click"]) for r in got.collect()} == {
        "x1": (5, "c", 3, 0.0), "x2": (0, "c", 3, 30 * 86400.0), "x3": (5, None, None, None), "x4": (5, None, None, None), "x5": (5, None, None, None),
    }


def test_rebuilt_fact_counts_an_event_of_all_sources_once(spark):
    ids = [uuid1(1_709_280_000 + i, i) for i in range(4)]
    body = lambda i, bid: json.dumps({"create_time": ids[i], "bid": bid, "custom_track": "click", "job_id": 1, "ts": "2024-03-01 08:00:00"})
    lake = tracking(spark, [ev("2024-03-01 08:00:00", 1, "click", 1, None, None, None, ids[0]), ev("junk", 1, "click", 1, None, None, None, ids[3])])
    message = lambda i, bid, offset: (b"", body(i, bid).encode(), "t", 0, offset, dt.datetime(2024, 3, 1, 8, offset))
    records = spark.createDataFrame([message(0, 100, 1), message(1, 10, 2), message(1, 20, 3), message(1, 10, 2), message(3, 100, 4)], MESSAGES)
    lines = [("b", 1, body(2, 300)), ("a", 2, body(2, 400)), ("a", 1, body(0, 1000)), ("a", 3, body(1, 1000)), ("a", 4, "at java.lang.Thread"), ("a", 5, "")]
    path = new_run_dir(spark, "t") + "/fact"
    etl.rebuild_from_sources(lake, records, spark.createDataFrame(lines, LOG_LINES), jobs(spark, [(1, 10, 1, 1)]), path)
    rows = tables.read_fact_table(spark, path).collect()
    assert [(r["clicks"], r["spend_hour"], r["company_id"], r["latest_update_time"]) for r in rows] == [(3, 421.0, 10, at("08:00:00"))]
