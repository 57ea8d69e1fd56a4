"""The hourly funnel: clicks, conversions, applications, average bid and spend per grain.

The rollup is one ``groupBy`` over the counted events with conditional counts, so the
lake is scanned once and shuffled once; Spark's partial aggregation combines rows on
the map side, which also absorbs very popular jobs before the shuffle. The
per-action aggregates and their full outer alignment are kept for callers that
compute the measures separately; they give the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.schemas import GRAIN

# Value of the fact's source column for rows built from the event lake.
DEFAULT_SOURCE = "Cassandra"

FUNNEL_COLUMNS = [
    *GRAIN,
    "bid_set",
    "clicks",
    "spend_hour",
    "conversions",
    "qualified",
    "unqualified",
]


def _count_of(action: str) -> Column:
    """Rows of one action, null instead of 0."""
    return F.nullif(F.count_if(F.col("custom_track") == action), F.lit(0)).cast("bigint")


def _is_click() -> Column:
    return F.col("custom_track") == "click"


def hourly_funnel(events: DataFrame, with_latest: bool = False) -> DataFrame:
    """All six measures per grain in one pass. Bids on non-click actions are ignored.

    With ``with_latest`` the result also carries ``latest_event_time``, the latest
    event time among the grain's counted events.
    """
    clicks = _count_of("click")
    spend = F.sum(F.when(_is_click(), F.coalesce(F.col("bid"), F.lit(0)))).cast("double")
    aggs = [
        spend.alias("spend_hour"),
        clicks.alias("clicks"),
        _count_of("conversion").alias("conversions"),
        _count_of("qualified").alias("qualified"),
        _count_of("unqualified").alias("unqualified"),
    ]
    if with_latest:
        aggs.append(F.max("event_time").alias("latest_event_time"))
    out = events.groupBy(*GRAIN).agg(*aggs)
    cols = [*GRAIN, (F.col("spend_hour") / F.col("clicks")).alias("bid_set"), "clicks", "spend_hour",
            "conversions", "qualified", "unqualified"]
    if with_latest:
        cols.append("latest_event_time")
    return out.select(*cols)


def hourly_clicks(events: DataFrame) -> DataFrame:
    """Clicks, spend and average bid per grain; a null bid counts as 0 and lowers the average."""
    bid = F.coalesce(F.col("bid"), F.lit(0))
    return (
        events.where(_is_click())
        .groupBy(*GRAIN)
        .agg(F.sum(bid).cast("double").alias("spend_hour"), F.count(F.lit(1)).alias("clicks"))
        .select(*GRAIN, (F.col("spend_hour") / F.col("clicks")).alias("bid_set"), "clicks", "spend_hour")
    )


def hourly_action_count(events: DataFrame, action: str, name: str) -> DataFrame:
    """Number of events of one action per grain, only grains that have some."""
    return (
        events.where(F.col("custom_track") == action)
        .groupBy(*GRAIN)
        .agg(F.count(F.lit(1)).alias(name))
    )


def hourly_conversions(events: DataFrame) -> DataFrame:
    return hourly_action_count(events, "conversion", "conversions")


def hourly_qualified(events: DataFrame) -> DataFrame:
    return hourly_action_count(events, "qualified", "qualified")


def hourly_unqualified(events: DataFrame) -> DataFrame:
    return hourly_action_count(events, "unqualified", "unqualified")


def align_measures(*parts: DataFrame) -> DataFrame:
    """Full outer alignment of separately computed aggregates on the grain.

    Grain columns are never null here (ids were zero-filled, times validated), so
    the USING join merges keys from both sides and missing measures stay null.
    """
    joined = reduce(lambda a, b: a.join(b, GRAIN, "full"), parts)
    return joined.select(*FUNNEL_COLUMNS)


def company_lookup(jobs: DataFrame) -> DataFrame:
    """job_id -> company_id, the only two dimension columns the fact needs."""
    return jobs.select(F.col("id").alias("job_id"), "company_id")


def enrich_company(hourly: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the owning company by job; unknown jobs keep their rows with a null company.

    Campaign and group stay as the events carried them. The dimension is joined
    after aggregation, so the fact side is already small; Spark broadcasts the
    dimension only when its measured size is under ``autoBroadcastJoinThreshold``
    and otherwise plans a shuffle join that adaptive execution can still convert
    or split for skew.
    """
    out = hourly.join(company_lookup(jobs), "job_id", "left")
    cols = [*GRAIN, "company_id"] + [c for c in hourly.columns if c not in GRAIN]
    return out.select(*cols)


def to_fact(enriched: DataFrame, source: str = DEFAULT_SOURCE, with_latest: bool = False) -> DataFrame:
    """Shape enriched funnel rows into the fact's columns and names."""
    cols = [
        "job_id",
        "dates",
        "hours",
        "publisher_id",
        "company_id",
        "campaign_id",
        "group_id",
        F.col("unqualified").alias("disqualified_application"),
        F.col("qualified").alias("qualified_application"),
        F.col("conversions").alias("conversion"),
        "clicks",
        "bid_set",
        "spend_hour",
        F.lit(source).alias("sources"),
    ]
    if with_latest:
        cols.append(F.col("latest_event_time").alias("latest_update_time"))
    return enriched.select(*cols)


def job_hourly(
    events: DataFrame, jobs: DataFrame, source: str = DEFAULT_SOURCE, with_latest: bool = False
) -> DataFrame:
    """Counted events -> hourly funnel -> company -> fact rows."""
    funnel = hourly_funnel(events, with_latest=with_latest)
    return to_fact(enrich_company(funnel, jobs), source, with_latest)
