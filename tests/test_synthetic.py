"""The event generator: pools, reproducibility, draw shares and the producer round trip."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from jobpulse.operators import messages
from jobpulse.plans import jobs
from jobpulse.sources import lake

from .conftest import rows_of


def test_pools_are_numbered_without_gaps(spark, sf001):
    pools = jobs.id_pools(spark, sf001)
    job = lake.read_jobs(spark, f"{sf001}/job.parquet").collect()
    pubs = lake.read_publishers(spark, f"{sf001}/master_publisher.parquet").collect()
    expected = {
        "publisher": Counter({r["id"] for r in pubs if r["id"] is not None}),
        "job": Counter(r["id"] for r in job),
        "campaign": Counter(r["campaign_id"] for r in job),
        "group": Counter(r["group_id"] for r in job if r["group_id"] is not None),
    }
    got = {p: Counter() for p in expected}
    idx = {p: [] for p in expected}
    for r in pools.collect():
        got[r["pool"]][r["id"]] += 1
        idx[r["pool"]].append(r["idx"])
    assert got == expected
    assert all(sorted(v) == list(range(len(v))) for v in idx.values())


def test_same_rows_on_any_layout(spark, sf001):
    a = jobs.synthetic_events(spark, sf001, n=5000, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.synthetic_events(spark, sf001, n=5000, seed=7).repartition(5)
        assert rows_of(a.collect()) == rows_of(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_producer_round_trip(spark, sf001):
    events = jobs.synthetic_events(spark, sf001, n=3000, seed=3)
    records = messages.encode_events(events).select(
        "key", "value", F.lit("tracking-events").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    decoded = messages.decode_messages(records)
    assert decoded.where(~F.col("accepted")).count() == 0
    back = decoded.select(*events.columns)
    assert rows_of(back.collect()) == rows_of(events.collect())
