"""Plan shape of the flagship rollup: one pruned scan, pushed filters, no Python evaluation."""

from __future__ import annotations

from jobpulse.config import use_job_settings
from jobpulse.plans import jobs
from jobpulse.sources import lake
from jobpulse.streaming import hourly


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_scans_once_with_pruned_columns_and_pushed_filters(spark, sf001):
    plan = _plan(jobs._fact(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tracking.parquet" in line]
    assert len(scans) == 1
    scan = scans[0]
    assert "IsNotNull(job_id)" in scan and "In(custom_track" in scan
    read_schema = scan[scan.index("ReadSchema:"):]
    for unused in ("dl", "ua", "dt", "utm_source"):
        assert f"{unused}:" not in read_schema
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rollup_has_one_aggregate_shuffle_before_the_dimension_join(spark, sf001):
    plan = _plan(jobs._fact(spark, sf001))
    assert plan.count("HashAggregate") == 2  # partial and final of one aggregate


def test_generated_methods_stay_short_enough_to_be_compiled(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    use_job_settings(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_lateness_reads_the_arrival_time_once_per_event(spark, sf001):
    events = hourly.on_time_events(lake.read_tracking(spark, f"{sf001}/tracking.parquet"), 7200)
    (condition,) = [line for line in _plan(events).splitlines() if "Filter (" in line]
    assert condition.count("conv(") == 1
