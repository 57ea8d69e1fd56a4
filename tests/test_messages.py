"""Message codecs against a plain-Python decoder, round trips, and rejects."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobpulse.config import use_job_settings
from jobpulse.functions import jsonfields as J
from jobpulse.functions.timeparse import arrival_time
from jobpulse.operators import messages
from jobpulse.plans import etl
from jobpulse.schemas import MESSAGES
from jobpulse.sources import lake

INT_FIELDS = ["campaign_id", "group_id", "job_id", "publisher_id"]


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def python_reject_reason(raw: bytes | None):
    """Reason a raw-event value is rejected (None when accepted), and its fields."""
    if raw is None:
        return "null_value", None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    obj = {k: v for k, v in obj.items() if v is not None}
    if "create_time" not in obj:
        return "missing_field", None
    ok = isinstance(obj["create_time"], str) and obj["create_time"] != ""
    ok &= "bid" not in obj or (_is_int(obj["bid"]) and -(2**31) <= obj["bid"] < 2**31)
    ok &= all(f not in obj or (_is_int(obj[f]) and -(2**63) <= obj[f] < 2**63) for f in INT_FIELDS)
    ok &= all(f not in obj or isinstance(obj[f], str) for f in ("custom_track", "ts"))
    if not ok:
        return "wrong_type", None
    names = ["create_time", "bid", "campaign_id", "custom_track", "group_id", "job_id", "publisher_id", "ts"]
    return None, tuple(obj.get(n) for n in names)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_messages_matches_python_decoder(spark, data_dir, folder):
    recs = lake.read_messages(spark, f"{data_dir}/{folder}/tracking_messages.parquet")
    got = {
        (r["partition"], r["offset"], r["key_text"], r["accepted"], r["create_time"], r["bid"], r["ts"])
        for r in messages.decode_messages(recs).collect()
    }
    expected = set()
    for r in recs.collect():
        reason, fields = python_reject_reason(bytes(r["value"]) if r["value"] is not None else None)
        key = bytes(r["key"]).decode() if r["key"] is not None else None
        f = fields or (None,) * 8
        expected.add((r["partition"], r["offset"], key, reason is None, f[0], f[1], f[7]))
    assert got == expected


def test_rejected_reasons(spark):
    # Made-up records covering each way a value can be bad.
    bad = [
        (None, "null_value"),
        (b"", "not_json"),
        (b"{oops", "not_json"),
        (b'{"create_time":"a","bid":', "not_json"),
        (b"[1,2,3]", "not_object"),
        (b"null", "not_object"),
        (b'{"bid":"x"}', "missing_field"),
        (b'{"create_time":"a","job_id":"100"}', "wrong_type"),
        (b'{"create_time":"a","bid":1.5}', "wrong_type"),
        (b'{"create_time":"a","bid":3000000000}', "wrong_type"),
        (b'{"create_time":"a","bid":1,"extra":true}', None),
        (b'{"create_time":"a","bid":null,"ts":"x"}', None),
    ]
    rows = [(b"1", v, "t", 0, i, dt.datetime(2024, 4, 1)) for i, (v, _) in enumerate(bad)]
    recs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")
    got = {r["offset"]: r["reason"] for r in messages.rejected_messages(recs, None).collect()}
    expected = {i: reason for i, (_, reason) in enumerate(bad) if reason is not None}
    assert got == expected
    for i, (v, reason) in enumerate(bad):
        assert python_reject_reason(v)[0] == reason, i


def test_encode_messages_round_trip(spark, sf001):
    from jobpulse.schemas import TRACKING

    tracking = lake.read_tracking(spark, f"{sf001}/tracking.parquet")
    encoded = messages.encode_messages(tracking)
    back = encoded.select(F.from_json(F.col("value").cast("string"), TRACKING).alias("r")).select("r.*")
    assert tracking.exceptAll(back).count() == 0 and back.exceptAll(tracking).count() == 0
    keys = encoded.where(F.col("key").isNull()).count()
    assert keys == tracking.where(F.col("publisher_id").isNull()).count()


def test_envelope_relay_round_trip(spark, sf001):
    tracking = lake.read_tracking(spark, f"{sf001}/tracking.parquet")
    jobs = lake.read_jobs(spark, f"{sf001}/job.parquet")
    fact = etl.build_job_hourly(tracking, jobs, with_latest=True)
    env = messages.encode_envelopes(fact).select(
        "key", "value", F.lit("job-hourly").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    decoded = messages.decode_envelopes(env)
    assert decoded.where(~F.col("accepted")).count() == 0
    # The envelope carries the load stamp as whole-second text.
    whole = fact.withColumn("latest_update_time", F.date_trunc("second", "latest_update_time"))
    back = decoded.select(*fact.columns)
    assert whole.exceptAll(back).count() == 0 and back.exceptAll(whole).count() == 0


def test_parse_log_lines_statuses(spark):
    # Made-up log lines: a blank one, a byte-order mark, a carriage return and junk.
    lines = [
        ("f", 1, "   "),
        ("f", 2, '﻿{"create_time":"a","bid":1}\r'),
        ("f", 3, "java.lang.Exception: boom"),
        ("f", 4, '{"create_time":"b","ts":"2024-04-01 00:00:00"'),
    ]
    df = spark.createDataFrame(lines, "path string, line_no bigint, value string")
    got = {r["line_no"]: (r["status"], r["create_time"]) for r in messages.parse_log_lines(df).collect()}
    assert got == {1: ("blank", None), 2: ("ok", "a"), 3: ("rejected", None), 4: ("rejected", None)}


def test_text_after_a_json_value_is_rejected(spark):
    good = '{"create_time":"c","job_id":1}'
    values = [good, good + " junk", good + good, good + "]", good + ',"end-of-record"', good + "  "]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    parsed = df.select(J.alone(J.parse_with_end(F.col("value"))).isNotNull().alias("ok"))
    assert [r["ok"] for r in parsed.collect()] == [True, False, False, False, False, True]


def test_arrival_time_is_exact_to_the_microsecond(spark):
    ticks = 139_300_000_000_000_019  # 1.9 microseconds past a whole number
    text = f"{ticks & 0xFFFFFFFF:08x}-{ticks >> 32 & 0xFFFF:04x}-1{ticks >> 48:03x}-8000-000000000000"
    got = spark.createDataFrame([(text,)], "c string").select(F.unix_micros(arrival_time("c"))).first()[0]
    assert got == (ticks - 122192928000000000) // 10


def test_the_last_value_of_a_repeated_name_counts(spark):
    use_job_settings(spark)
    value = b'{"create_time":"a","bid":1,"other":1,"bid":2,"other":"x"}'
    record = spark.createDataFrame([(None, value, "t", 0, 1, None)], MESSAGES)
    got = messages.decode_messages(record).first()
    assert (got["accepted"], got["create_time"], got["bid"]) == (True, "a", 2)
