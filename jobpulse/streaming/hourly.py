"""Keep the hourly fact current while events stream into the lake.

Each micro-batch folds its counted events into partial hourly sums; the days it
touches are recomputed from all partial sums of those days and replace their
date partitions of the grain-keyed fact table (measures add up, ``bid_set`` is
summed spend over summed clicks). The tables hold the running state, so the
stream keeps no unbounded state of its own, and the result does not depend on how
events are split into batches.

An hour closes a fixed lateness after it ends: an event whose arrival time (the
time stamped in its create_time) is later than that is dropped as late. The rule
looks at each event alone, so the final table is the same for any batch sizes.
Each batch's partial sums are kept in a folder of their own next to the fact, which a
replay overwrites, so a repeated or half-written batch counts once. Once a day has many,
their total is kept too and stands for them, so a batch reads a bounded number of folders
however long the stream has run. Folders before a day's last total are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobpulse.functions.timeparse import arrival_time
from jobpulse.operators import events as ev
from jobpulse.operators import funnel
from jobpulse.schemas import FACT, FACT_COLUMNS, GRAIN
from jobpulse.sources import tables

MEASURES = ["disqualified_application", "qualified_application", "conversion", "clicks", "spend_hour"]


def on_time_events(tracking: DataFrame, lateness_seconds: int) -> DataFrame:
    """Counted events that arrived no later than ``lateness_seconds`` after their hour ended."""
    counted = ev.counted_events(tracking)
    hour_end = F.date_trunc("hour", "event_time") + F.expr("INTERVAL 1 HOUR")
    deadline = hour_end + F.make_dt_interval(secs=F.lit(float(lateness_seconds)))
    return counted.where(arrival_time("create_time") <= deadline)


def _fact_rows(summed: DataFrame, jobs: DataFrame) -> DataFrame:
    enriched = funnel.enrich_company(summed, jobs)
    return enriched.select(
        *[
            (F.col("spend_hour") / F.col("clicks")).alias("bid_set")
            if c == "bid_set"
            else F.lit(funnel.DEFAULT_SOURCE).alias("sources")
            if c == "sources"
            else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


def _partial(events: DataFrame) -> DataFrame:
    fun = funnel.hourly_funnel(events)
    return fun.select(
        *GRAIN,
        F.col("unqualified").alias("disqualified_application"),
        F.col("qualified").alias("qualified_application"),
        F.col("conversions").alias("conversion"),
        "clicks",
        "spend_hour",
    )


SUMS = (
    "job_id long, hours int, publisher_id long, campaign_id long, group_id long, disqualified_application long, "
    "qualified_application long, conversion long, clicks long, spend_hour double, dates date, part string"
)
#: Partial sums of a day that are read one by one before their total is kept.
FOLD_AFTER = 32
TOTAL = "-total"


def sums_path(table_path: str) -> str:
    """Where the partial sums of a fact table's batches lie, by day and batch."""
    return table_path.rstrip("/") + "_sums"


def _parts_of(spark: SparkSession, day_path: str, batch_id: int) -> list[str]:
    """Folders that together hold a day's sums up to a batch: the last total and what came after it.

    Names sort by batch, and a batch's own sums before the total that includes them."""
    names = [n for n in tables.folder_names(spark, day_path) if n.startswith("part=") and int(n[5:].removesuffix(TOTAL)) <= batch_id]
    totals = [i for i, n in enumerate(names) if n.endswith(TOTAL)]
    return names[totals[-1] :] if totals else names


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    jobs: DataFrame,
    table_path: str,
    lateness_seconds: int,
) -> None:
    """Fold one micro-batch into the fact table; replaying a batch changes nothing.

    The batch's partial sums overwrite the batch's own folders, and the days it touches are
    recomputed from all sums of those days. A failure at any step is repaired by the replay.
    """
    sums, part = sums_path(table_path), f"{batch_id:012}"
    own = tables.saved(_partial(on_time_events(batch, lateness_seconds)).withColumn("part", F.lit(part)))
    days = [r[0] for r in own.select("dates").distinct().collect()]  # of one batch
    if not days:
        return
    tables.replace_partitions(own, sums, "dates", "part")
    parts = {day: _parts_of(spark, f"{sums}/dates={day}", batch_id) for day in days}
    folders = [f"{sums}/dates={day}/{name}" for day, names in parts.items() for name in names]
    touched = spark.read.schema(SUMS).option("basePath", sums).parquet(*folders)
    summed = tables.saved(touched.groupBy(*GRAIN).agg(*[F.sum(c).alias(c) for c in MEASURES]))
    tables.replace_partitions(_fact_rows(summed, jobs), table_path)
    full = [day for day, names in parts.items() if len(names) > FOLD_AFTER]
    if full:
        total = summed.where(F.col("dates").isin(full)).withColumn("part", F.lit(part + TOTAL))
        tables.replace_partitions(total, sums, "dates", "part")


def start_hourly(
    spark: SparkSession,
    tracking_stream: DataFrame,
    jobs: DataFrame,
    table_path: str,
    checkpoint_path: str,
    lateness_seconds: int = 7200,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming rollup over a streaming DataFrame of lake rows.

    A fact table belongs to the checkpoint it was built with: a new checkpoint would read
    all events again and count them twice, so it needs a new table, and ValueError says so."""
    if tables.path_exists(spark, sums_path(table_path)) and not tables.path_exists(spark, f"{checkpoint_path}/metadata"):
        raise ValueError(f"{table_path} was built with another checkpoint than {checkpoint_path}; start a new table")
    writer = tracking_stream.writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(spark, df, batch_id, jobs, table_path, lateness_seconds)
    ).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    """The fact as it stands; empty while no event has counted."""
    if not tables.path_exists(spark, table_path):
        return spark.createDataFrame([], FACT)
    return spark.read.schema(FACT).parquet(table_path).select(*FACT_COLUMNS)
