"""Approximate reports stay within their error bounds against exact brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobpulse.operators import events as ev
from jobpulse.operators import messages
from jobpulse.sources import lake


def test_lag_quantiles_rank_bounds(spark, sf001):
    recs = lake.read_messages(spark, f"{sf001}/tracking_messages.parquet")
    got = {r["dates"]: r for r in messages.approx_lag_quantiles(recs).collect()}
    lags = messages.accepted_lags(recs).select(F.to_date("timestamp").alias("d"), "lag_seconds").collect()
    by_day: dict = {}
    for r in lags:
        by_day.setdefault(r["d"], []).append(r["lag_seconds"])
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day]["records"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[day][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (day, col)
            assert min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n) + 1
