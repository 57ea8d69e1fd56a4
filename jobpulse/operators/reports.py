"""Dashboard reports over the hourly fact.

Each report is a grouped aggregate of fact rows with null measures read as 0.
Distinct counts are taken exactly by grouping on the counted key first (a second,
much smaller aggregate), not by collecting sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def publisher_weekly(compacted: DataFrame) -> DataFrame:
    """Weekly traffic per publisher from compacted warehouse rows; weeks start on Monday,
    rows without a date form a group of their own."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    weekly = compacted.groupBy("publisher_id", F.date_trunc("week", "dates").cast("date").alias("week_start")).agg(
        total("clicks").alias("clicks"), total("conversion").alias("conversions"), total("spend_hour").cast("double").alias("spend")
    )
    return weekly.withColumn("conversion_rate", F.when(F.col("clicks") != 0, F.col("conversions") / F.col("clicks")))


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _sum0(c: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.sum(_z(c)), F.lit(0)).cast(kind)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den)


def daily_job_summary(fact: DataFrame) -> DataFrame:
    """Per job and day: summed measures, company and average bid (spend / clicks)."""
    out = fact.groupBy("job_id", "dates").agg(
        F.max("company_id").alias("company_id"),
        _sum0("clicks").alias("clicks"),
        _sum0("conversion").alias("conversions"),
        _sum0("qualified_application").alias("qualified"),
        _sum0("disqualified_application").alias("disqualified"),
        _sum0("spend_hour", "double").alias("spend"),
    )
    return out.withColumn("avg_bid", _ratio(F.col("spend"), F.col("clicks")))


def _per_job_day(fact: DataFrame, key: str) -> DataFrame:
    """Fold fact rows to (key, dates, job_id) before counting distinct jobs."""
    return fact.groupBy(key, "dates", "job_id").agg(
        _sum0("clicks").alias("clicks"),
        _sum0("conversion").alias("conversions"),
        (_sum0("qualified_application") + _sum0("disqualified_application")).alias("applications"),
        _sum0("qualified_application").alias("qualified"),
        _sum0("spend_hour", "double").alias("spend"),
    )


def company_daily(fact: DataFrame) -> DataFrame:
    """Per company and day: active jobs, clicks, conversions, applications and spend."""
    per_job = _per_job_day(fact, "company_id")
    return per_job.groupBy("company_id", "dates").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.sum("applications").cast("bigint").alias("applications"),
        F.sum("spend").cast("double").alias("spend"),
    )


def publisher_daily(fact: DataFrame) -> DataFrame:
    """Per publisher and day: traffic, conversions, spend and derived rates."""
    out = fact.groupBy("publisher_id", "dates").agg(
        _sum0("clicks").alias("clicks"),
        _sum0("conversion").alias("conversions"),
        (_sum0("qualified_application") + _sum0("disqualified_application")).alias("applications"),
        _sum0("spend_hour", "double").alias("spend"),
    )
    return out.select(
        "publisher_id",
        "dates",
        "clicks",
        "conversions",
        "applications",
        "spend",
        _ratio(F.col("conversions"), F.col("clicks")).alias("conversion_rate"),
        _ratio(F.col("spend"), F.col("conversions")).alias("cost_per_conversion"),
    )


def campaign_daily(fact: DataFrame) -> DataFrame:
    """Per campaign and day: jobs and publishers with clicks, total clicks and spend."""
    day = fact.groupBy("campaign_id", "dates").agg(
        _sum0("clicks").alias("clicks"), _sum0("spend_hour", "double").alias("spend")
    )
    clicked = fact.where(_z("clicks") > 0)
    jobs = (
        clicked.groupBy("campaign_id", "dates", "job_id").agg(F.lit(1).alias("_one"))
        .groupBy("campaign_id", "dates").agg(F.count(F.lit(1)).alias("jobs"))
    )
    pubs = (
        clicked.groupBy("campaign_id", "dates", "publisher_id").agg(F.lit(1).alias("_one"))
        .groupBy("campaign_id", "dates").agg(F.count(F.lit(1)).alias("publishers"))
    )
    keys = ["campaign_id", "dates"]
    out = day.join(jobs, keys, "left").join(pubs, keys, "left")
    return out.select(
        *keys,
        F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
        F.coalesce("publishers", F.lit(0)).cast("bigint").alias("publishers"),
        "clicks",
        "spend",
    )


def group_daily(fact: DataFrame) -> DataFrame:
    """Per job group and day: active jobs, clicks, applications, spend, qualified rate."""
    per_job = _per_job_day(fact, "group_id")
    out = per_job.groupBy("group_id", "dates").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("applications").cast("bigint").alias("applications"),
        F.sum("spend").cast("double").alias("spend"),
        F.sum("qualified").cast("bigint").alias("_qualified"),
    )
    return out.select(
        "group_id",
        "dates",
        "jobs",
        "clicks",
        "applications",
        "spend",
        _ratio(F.col("_qualified"), F.col("applications")).alias("qualified_rate"),
    )


def top_jobs_daily(fact: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The k most clicked jobs of each day; ties broken by the smaller job_id.

    Exact two-stage top-k: jobs of a day are first ranked within hash buckets of
    job_id, keeping k per bucket, so the final per-day ranking sees at most
    ``k * buckets`` candidates however many jobs a day has.
    """
    per_job = fact.groupBy("dates", "job_id").agg(
        _sum0("clicks").alias("clicks"), _sum0("spend_hour", "double").alias("spend")
    ).where(F.col("clicks") > 0)
    order = [F.col("clicks").desc(), F.col("job_id").asc()]
    bucket = F.pmod(F.xxhash64("job_id"), F.lit(buckets))
    local = per_job.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("dates", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("dates").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "dates", F.col("rank").cast("int").alias("rank"), "job_id", "clicks", "spend"
    )


def hour_of_day_profile(fact: DataFrame) -> DataFrame:
    """Per publisher and hour of day: clicks, active days, clicks per active day and share."""
    per_day = fact.groupBy("publisher_id", "hours", "dates").agg(_sum0("clicks").alias("clicks")).where(
        F.col("clicks") > 0
    )
    per_hour = per_day.groupBy("publisher_id", "hours").agg(
        F.sum("clicks").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("active_days")
    )
    # At most 24 rows per publisher reach this window.
    pub_total = F.sum("clicks").over(Window.partitionBy("publisher_id"))
    return per_hour.select(
        "publisher_id",
        "hours",
        "clicks",
        "active_days",
        (F.col("clicks") / F.col("active_days")).alias("clicks_per_active_day"),
        (F.col("clicks") / pub_total).alias("share"),
    )


def job_funnel_rates(fact: DataFrame) -> DataFrame:
    """Whole-period funnel per job with conversion and qualified rates."""
    out = fact.groupBy("job_id").agg(
        _sum0("clicks").alias("clicks"),
        _sum0("conversion").alias("conversions"),
        _sum0("qualified_application").alias("qualified"),
        _sum0("disqualified_application").alias("disqualified"),
    )
    return out.select(
        "job_id",
        "clicks",
        "conversions",
        "qualified",
        "disqualified",
        _ratio(F.col("conversions"), F.col("clicks")).alias("conversion_rate"),
        _ratio(F.col("qualified"), F.col("qualified") + F.col("disqualified")).alias("qualified_rate"),
    )
