"""Streams equal their batch counterparts, across restarts and batch sizes."""

from __future__ import annotations

import datetime as dt

import pathlib
import re

import pytest
from pyspark.sql import functions as F

from jobpulse.config import new_run_dir, shared_root
from jobpulse.operators import messages
from jobpulse.plans import etl, jobs
from jobpulse.schemas import JOB, MESSAGES, TRACKING
from jobpulse.sources import lake, tables
from jobpulse.streaming import hourly

from .conftest import rows_of


def test_stream_hourly_equals_batch_over_on_time_events(spark, sf001):
    got = jobs.stream_job_hourly(spark, sf001, lateness_seconds=7200)
    tracking = lake.read_tracking(spark, f"{sf001}/tracking.parquet")
    on_time = hourly.on_time_events(tracking, 7200)
    expected = etl.funnel.job_hourly(on_time, lake.read_jobs(spark, f"{sf001}/job.parquet"))
    assert rows_of(got.collect()) == rows_of(expected.collect())
    # Late events exist in this data, so the rule really drops some.
    assert on_time.count() < etl.ev.counted_events(tracking).count()


def test_stream_hourly_batches_do_not_matter(spark, sf001):
    run = new_run_dir(spark, "t")
    tracking = lake.read_tracking(spark, f"{sf001}/tracking.parquet")
    folder = run + "/lake"
    tracking.repartition(4).write.parquet(folder)
    stream = spark.readStream.schema(TRACKING).option("maxFilesPerTrigger", "1").parquet(folder)
    jobs_df = lake.read_jobs(spark, f"{sf001}/job.parquet")
    hourly.start_hourly(spark, stream, jobs_df, run + "/fact", run + "/ck").awaitTermination()
    expected = jobs.stream_job_hourly(spark, sf001)
    assert rows_of(hourly.read_hourly(spark, run + "/fact").collect()) == rows_of(expected.collect())


def test_stream_relay_inserts_each_coordinate_once(spark, sf001):
    got = jobs.stream_relay(spark, sf001)
    recs = lake.read_messages(spark, f"{sf001}/hourly_messages.parquet")
    accepted = messages.decode_envelopes(recs).where("accepted").dropDuplicates(["topic", "partition", "offset"])
    assert got.count() == accepted.count()
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()


def test_streams_read_tables_stored_as_folders(spark, sf001):
    base = new_run_dir(spark, "t")
    for name in ("tracking", "job"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    got = jobs.stream_job_hourly(spark, base)
    assert rows_of(got.collect()) == rows_of(jobs.stream_job_hourly(spark, sf001).collect())


@pytest.mark.parametrize("query", ["stream_relay", "stream_job_hourly", "stream_ingest"])
def test_small_files_are_taken_in_one_batch(spark, sf001, query):
    base = new_run_dir(spark, "t")
    for name in ("tracking", "job", "tracking_messages", "hourly_messages"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(300).repartition(3).write.parquet(f"{base}/{name}.parquet")
    runs = f"{shared_root(spark)}/jobpulse/{query}"
    before = set(tables.folder_names(spark, runs))
    assert getattr(jobs, query)(spark, base).count()
    (run,) = set(tables.folder_names(spark, runs)) - before
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{runs}/{run}/checkpoint/commits")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    assert [f.getPath().getName() for f in files if f.getPath().getName().isdigit()] == ["0"]


def test_a_large_backlog_is_split_into_batches(spark, sf001):
    folder = new_run_dir(spark, "t")
    spark.read.parquet(f"{sf001}/job.parquet").repartition(3).write.parquet(f"{folder}/job.parquet")
    seen = []
    stream = jobs._file_stream(spark, folder, "job", JOB, batch_bytes=1)
    writer = stream.writeStream.foreachBatch(lambda df, _id: seen.append(df.count())).option("checkpointLocation", folder + "/ck")
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(seen) == 3 and sum(seen) == spark.read.parquet(f"{sf001}/job.parquet").count()


#: An event's id (made up for the test), stamped 2024-03-18 by its time part.
EVENT_ID = "f9c1a000-e4f4-11ee-8000-000000000001"


def _record(spark, offset, minute, bid, value=None):
    body = value or f'{{"create_time":"{EVENT_ID}","bid":{bid},"custom_track":"click","job_id":1,"ts":"2024-03-18 07:00:00"}}'
    ts = dt.datetime(2024, 3, 18, 7, minute)
    return spark.createDataFrame([(b"1", body.encode(), "t", 0, offset, ts)], MESSAGES)


def test_new_checkpoint_over_an_existing_fact_is_refused(spark, sf001):
    run = new_run_dir(spark, "t")
    tracking = lake.read_tracking(spark, f"{sf001}/tracking.parquet")
    jobs_df = lake.read_jobs(spark, f"{sf001}/job.parquet")
    hourly.apply_batch(spark, tracking, 0, jobs_df, run + "/fact", 7200)
    stream = spark.readStream.schema(TRACKING).parquet(sf001)
    with pytest.raises(ValueError, match="another checkpoint"):
        hourly.start_hourly(spark, stream, jobs_df, run + "/fact", run + "/new")


def test_replayed_hourly_batch_counts_once(spark, sf001):
    run = new_run_dir(spark, "t")
    tracking = lake.read_tracking(spark, f"{sf001}/tracking.parquet")
    jobs_df = lake.read_jobs(spark, f"{sf001}/job.parquet")
    hourly.apply_batch(spark, tracking, 0, jobs_df, run + "/fact", 7200)
    once = rows_of(hourly.read_hourly(spark, run + "/fact").collect())
    hourly.apply_batch(spark, tracking, 0, jobs_df, run + "/fact", 7200)
    assert rows_of(hourly.read_hourly(spark, run + "/fact").collect()) == once


def test_empty_lake_gives_an_empty_fact(spark, sf001):
    run = new_run_dir(spark, "t")
    lake.read_tracking(spark, f"{sf001}/tracking.parquet").where("custom_track = 'view'").write.parquet(run + "/lake")
    stream = spark.readStream.schema(TRACKING).parquet(run + "/lake")
    jobs_df = lake.read_jobs(spark, f"{sf001}/job.parquet")
    hourly.start_hourly(spark, stream, jobs_df, run + "/fact", run + "/ck").awaitTermination()
    assert hourly.read_hourly(spark, run + "/fact").collect() == []


def test_old_partial_sums_are_folded_and_replays_still_count_once(spark, sf001, monkeypatch):
    monkeypatch.setattr(hourly, "FOLD_AFTER", 2)
    run = new_run_dir(spark, "t")
    tracking = lake.read_tracking(spark, f"{sf001}/tracking.parquet").where("ts LIKE '2024-03-0%'")
    jobs_df = lake.read_jobs(spark, f"{sf001}/job.parquet")
    for number in (0, 1, 2, 2, 3, 4, 5, 5):
        hourly.apply_batch(spark, tracking.where(F.pmod(F.xxhash64("create_time"), F.lit(6)) == number), number, jobs_df, run + "/fact", 7200)
    expected = etl.funnel.job_hourly(hourly.on_time_events(tracking, 7200), jobs_df)
    assert rows_of(hourly.read_hourly(spark, run + "/fact").collect()) == rows_of(expected.collect())
    day = f"{hourly.sums_path(run + '/fact')}/dates=2024-03-05"
    assert len(hourly._parts_of(spark, day, 5)) <= 3 < len(list(pathlib.Path(day).glob("part=*")))
