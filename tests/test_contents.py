"""What jobs without reference SQL return, worked out in plain Python or DuckDB from the same tables."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict

import pytest

from jobpulse.operators import reference_sql as R
from jobpulse.plans import jobs

from .conftest import duck, rows_of

EPOCH = dt.datetime(1582, 10, 15)


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_action_views_hold_every_counted_event_once(spark, base):
    sql = f"""SELECT CASE custom_track WHEN 'click' THEN 'clicks' ELSE custom_track END, create_time, job_id, dates, hours,
      publisher_id, campaign_id, group_id, CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) ELSE bid END
    FROM ({R.CLEAN_EVENTS})"""
    assert rows_of(jobs.action_views(spark, base).collect()) == rows_of(duck(base).execute(sql).fetchall())
    assert spark.sql("SELECT count(*) FROM clicks").first()[0] > 0


def test_event_lateness_equals_plain_arithmetic(spark, base):
    delays = defaultdict(list)
    for created, happened in duck(base).execute(f"SELECT create_time, event_time FROM ({R.CLEAN_EVENTS})").fetchall():
        arrived = EPOCH + dt.timedelta(microseconds=uuid.UUID(created).time // 10)
        delays[happened.date()].append((arrived - happened).total_seconds())
    expected = [(day, len(d), sum(x > 3600 for x in d), sum(x > 86400 for x in d), max(d), sum(d) / len(d)) for day, d in delays.items()]
    for got, want in zip(rows_of(jobs.event_lateness(spark, base).collect()), rows_of(expected), strict=True):
        assert got[:4] == want[:4] and got[4:] == pytest.approx(want[4:], rel=1e-9)


def test_ingest_latency_equals_plain_arithmetic(spark, base):
    decoded = jobs.decode_messages(spark, base).where("accepted").select("topic", "partition", "offset", "ts")
    stamps = {tuple(r[:3]): r[3] for r in duck(base).execute('SELECT topic, "partition", "offset", timezone(\'UTC\', "timestamp") FROM tracking_messages').fetchall()}
    lags = defaultdict(list)
    for *place, ts in {tuple(r) for r in decoded.collect()}:
        try:
            happened = dt.datetime.fromisoformat(ts.strip()) if ts and ts.strip()[10:11] in (" ", "T") else None
        except ValueError:
            continue
        if happened:
            at = stamps[tuple(place)]
            lags[at.date(), at.hour].append((at - happened).total_seconds())
    expected = [(*hour, len(x), sum(x) / len(x), max(x), sum(v > 3600 for v in x)) for hour, x in lags.items()]
    for got, want in zip(rows_of(jobs.ingest_latency(spark, base).collect()), rows_of(expected), strict=True):
        assert got[:3] == want[:3] and got[5] == want[5] and got[3:5] == pytest.approx(want[3:5], rel=1e-6)


def test_partitioned_lake_holds_the_lake_and_is_replaced_by_a_rerun(spark, base, tmp_path):
    tracking = jobs.scan_tracking(spark, base)
    for _ in range(2):
        jobs.write_lake(tracking, str(tmp_path / "lake"))
    written = jobs.read_lake(spark, str(tmp_path / "lake"))
    sql = f"SELECT t.*, CAST({R._EVENT_TIME} AS DATE) FROM ({R.SCAN_TRACKING}) t"
    assert rows_of(written.collect()) == rows_of(duck(base).execute(sql).fetchall())


def test_log_lines_and_messages_are_published_as_they_are(spark, base):
    lines = duck(base).execute("SELECT path, line_no, value FROM log_lines").fetchall()
    got = jobs.stream_log_lines(spark, base).collect()
    assert rows_of(got) == rows_of((p, n, "connect-test", v.removesuffix("\r") if v else v) for p, n, v in lines)
    records = Counter((r["key"] and bytes(r["key"]), bytes(r["value"])) for r in jobs.encode_messages(spark, base).collect())
    landed = jobs.publish_messages(spark, base).collect()
    assert Counter((r["key"] and bytes(r["key"]), bytes(r["value"])) for r in landed) == records
