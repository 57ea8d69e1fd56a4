"""Every job that has reference SQL returns the same rows as DuckDB on the test tables."""

from __future__ import annotations

import pytest

from jobpulse.operators import reference_sql as R
from jobpulse.plans import jobs

from .conftest import duck, rows_of

CASES = {
    "job_hourly": R.JOB_HOURLY,
    "clean_events": R.CLEAN_EVENTS,
    "hourly_funnel": R.HOURLY_FUNNEL,
    "align_measures": R.HOURLY_FUNNEL,
    "hourly_clicks": R.HOURLY_CLICKS,
    "hourly_conversions": R.HOURLY_CONVERSIONS,
    "hourly_qualified": R.HOURLY_QUALIFIED,
    "hourly_unqualified": R.HOURLY_UNQUALIFIED,
    "enrich_company": R.ENRICH_COMPANY,
    "scan_tracking": R.SCAN_TRACKING,
    "high_water_mark": R.HIGH_WATER_MARK,
    "latest_event_time": R.LATEST_EVENT_TIME,
    "events_since": R.EVENTS_SINCE,
    "freshness": R.FRESHNESS,
    "daily_job_summary": R.DAILY_JOB_SUMMARY,
    "company_daily": R.COMPANY_DAILY,
    "publisher_daily": R.PUBLISHER_DAILY,
    "campaign_daily": R.CAMPAIGN_DAILY,
    "group_daily": R.GROUP_DAILY,
    "top_jobs_daily": R.TOP_JOBS_DAILY,
    "hour_of_day_profile": R.HOUR_OF_DAY_PROFILE,
    "job_funnel_rates": R.JOB_FUNNEL_RATES,
    "warehouse_daily_totals": R.WAREHOUSE_DAILY_TOTALS,
    "publisher_weekly": R.PUBLISHER_WEEKLY,
    "tracking_quality": R.TRACKING_QUALITY,
    "quarantine_events": R.QUARANTINE_EVENTS,
    "orphan_jobs": R.ORPHAN_JOBS,
    "attribute_mismatch": R.ATTRIBUTE_MISMATCH,
    "unknown_publishers": R.UNKNOWN_PUBLISHERS,
    "distinct_publishers": R.DISTINCT_PUBLISHERS,
    "duplicate_job_ids": R.DUPLICATE_JOB_IDS,
    "double_clicks": R.DOUBLE_CLICKS,
    "topic_offsets": R.TOPIC_OFFSETS,
    "reconcile_warehouse": R.RECONCILE_WAREHOUSE,
    "visitor_sessions": R.VISITOR_SESSIONS,
    "conversion_attribution": R.CONVERSION_ATTRIBUTION,
    "job_hourly_anomalies": R.JOB_HOURLY_ANOMALIES,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    got = rows_of(getattr(jobs, name)(spark, base).collect())
    expected = rows_of(duck(base).execute(CASES[name]).fetchall())
    assert got == expected
