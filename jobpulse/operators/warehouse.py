"""Reading the warehouse fact: its high-water mark, compaction and daily totals.

Earlier loads appended partial rows for a grain and a repeated load left exact
copies, so readers first drop exact copies and then sum the parts of each grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.timeparse import DEFAULT_MARK, mark_literal, mark_text
from jobpulse.schemas import GRAIN, WAREHOUSE_COLUMNS

SUMMED = ["disqualified_application", "qualified_application", "conversion", "clicks", "spend_hour"]


def high_water_mark(warehouse: DataFrame) -> DataFrame:
    """One row: the latest load stamp as text (UTC, whole seconds), or the default mark."""
    latest = warehouse.agg(F.max("latest_update_time").alias("latest"))
    return latest.select(
        F.coalesce(mark_text(F.col("latest")), F.lit(DEFAULT_MARK)).alias("mark"),
        F.col("latest").isNull().alias("is_default"),
    )


def mark_value(warehouse: DataFrame, exact: bool = True) -> str:
    """The mark as text; one single-row action, so only a scalar reaches the driver.

    ``exact`` keeps fractional seconds (the gate compares the latest stamp as it
    is); otherwise the whole-second high-water mark text is returned.
    """
    if not exact:
        return high_water_mark(warehouse).first()["mark"]
    latest = warehouse.agg(F.date_format(F.max("latest_update_time"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return latest or DEFAULT_MARK


def _mean_bid() -> Column:
    return F.when(F.col("clicks") != 0, F.col("spend_hour") / F.col("clicks"))


def uncompacted_days(warehouse: DataFrame) -> DataFrame:
    """Dates with a grain in several rows, or with a row whose bid isn't its spend by click."""
    other_bid = ~F.col("bid_set").eqNullSafe(_mean_bid())
    grains = warehouse.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("parts"), F.max(other_bid).alias("other_bid"))
    return grains.where("parts > 1 or other_bid").select("dates").distinct()


def compact_warehouse(warehouse: DataFrame) -> DataFrame:
    """One row per grain: exact copies count once, partial rows are summed.

    ``dropDuplicates`` and the grain ``groupBy`` are both hash aggregates with
    map-side combine, so a grain split over many loads is folded before it is
    shuffled. Null key values group together.
    """
    distinct_rows = warehouse.select(*WAREHOUSE_COLUMNS).dropDuplicates()
    summed = distinct_rows.groupBy(*GRAIN).agg(
        *[F.sum(c).alias(c) for c in SUMMED],
        F.max("company_id").alias("company_id"),
        F.max("sources").alias("sources"),
        F.max("latest_update_time").alias("latest_update_time"),
    )
    return summed.select(
        "job_id",
        "dates",
        "hours",
        "publisher_id",
        "company_id",
        "campaign_id",
        "group_id",
        "disqualified_application",
        "qualified_application",
        "conversion",
        "clicks",
        _mean_bid().alias("bid_set"),
        "spend_hour",
        "sources",
        "latest_update_time",
    )


def warehouse_daily_totals(compacted: DataFrame) -> DataFrame:
    """Per date (null dates together): grains, summed measures and the latest load stamp."""

    def total(c: str, kind: str = "bigint"):
        return F.coalesce(F.sum(c), F.lit(0)).cast(kind)

    return compacted.groupBy("dates").agg(
        F.count(F.lit(1)).alias("grains"),
        total("clicks").alias("clicks"),
        total("conversion").alias("conversions"),
        total("qualified_application").alias("qualified"),
        total("disqualified_application").alias("disqualified"),
        total("spend_hour", "double").alias("spend"),
        F.max("latest_update_time").alias("last_update"),
    )


def reconcile(compacted: DataFrame, recomputed: DataFrame, first_day, mark: str) -> DataFrame:
    """Hourly grains where the warehouse and a fresh recompute from the lake disagree.

    Both sides are kept to the dates from ``first_day`` through the mark's date;
    null or missing measures read as 0. The full outer join is on the grain, whose
    values are unique on each side after compaction.
    """
    last_day = F.to_date(mark_literal(mark))

    def side(df: DataFrame, tag: str) -> DataFrame:
        kept = df.where(F.col("dates").between(F.lit(first_day).cast("date"), last_day))
        return kept.select(
            *GRAIN,
            F.lit(True).alias(f"{tag}_present"),
            *[F.coalesce(F.col(c), F.lit(0)).alias(f"{tag}_{c}") for c in SUMMED],
        )

    joined = side(compacted, "w").join(side(recomputed, "k"), GRAIN, "full")

    def val(tag: str, c: str):
        return F.coalesce(F.col(f"{tag}_{c}"), F.lit(0))

    differs = None
    for c in SUMMED:
        d = val("w", c) != val("k", c)
        differs = d if differs is None else differs | d
    side_name = (
        F.when(F.col("w_present") & F.col("k_present"), "both")
        .when(F.col("w_present"), "warehouse_only")
        .otherwise("lake_only")
    )
    return joined.where(differs).select(
        *GRAIN,
        side_name.alias("side"),
        val("w", "clicks").cast("bigint").alias("warehouse_clicks"),
        val("k", "clicks").cast("bigint").alias("lake_clicks"),
        val("w", "spend_hour").cast("double").alias("warehouse_spend"),
        val("k", "spend_hour").cast("double").alias("lake_spend"),
    )
