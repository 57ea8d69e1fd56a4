"""Runnable jobs over a folder of tables, one function per job.

Every function takes the Spark session and ``base_dir``, a folder holding the
tables as ``<name>.parquet`` (``tracking``, ``job``, ``master_publisher``,
``warehouse_hourly``, ``tracking_messages``, ``hourly_messages``, ``log_lines``),
and returns a DataFrame. Jobs that write place their output in a fresh folder
under the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.config import new_run_dir, use_job_settings
from jobpulse.operators import events as ev
from jobpulse.operators import funnel, messages, quality, reports, visitors
from jobpulse.operators import warehouse as wh
from jobpulse.plans import etl
from jobpulse.sources import lake, tables
from jobpulse.schemas import TRACKING


def _tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    return lake.read_tracking(spark, lake.table_path(base_dir, "tracking"))


def _jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return lake.read_jobs(spark, lake.table_path(base_dir, "job"))


def _warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    return lake.read_warehouse(spark, lake.table_path(base_dir, "warehouse_hourly"))


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly fact computed over the whole lake (no write)."""
    use_job_settings(spark)
    return etl.build_job_hourly(_tracking(spark, base_dir), _jobs(spark, base_dir))


# --- the flagship ETL and its parts -------------------------------------------------


def job_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll the lake up into the hourly fact, write it partitioned by date, read it back."""
    use_job_settings(spark)
    out = new_run_dir(spark, "job_hourly")
    etl.write_job_hourly(_fact(spark, base_dir), out)
    return tables.read_fact_table(spark, out, with_stamp=False)


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted events with the rollup's columns, parsed time and zero-filled ids."""
    use_job_settings(spark)
    return ev.counted_events(_tracking(spark, base_dir))


def hourly_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """All six hourly measures per grain in one aggregate."""
    use_job_settings(spark)
    return funnel.hourly_funnel(ev.counted_events(_tracking(spark, base_dir)))


def hourly_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return funnel.hourly_clicks(ev.counted_events(_tracking(spark, base_dir)))


def hourly_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return funnel.hourly_conversions(ev.counted_events(_tracking(spark, base_dir)))


def hourly_qualified(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return funnel.hourly_qualified(ev.counted_events(_tracking(spark, base_dir)))


def hourly_unqualified(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return funnel.hourly_unqualified(ev.counted_events(_tracking(spark, base_dir)))


def align_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four per-action aggregates aligned on the grain by full outer joins."""
    use_job_settings(spark)
    counted = ev.counted_events(_tracking(spark, base_dir))
    return funnel.align_measures(
        funnel.hourly_clicks(counted),
        funnel.hourly_conversions(counted),
        funnel.hourly_qualified(counted),
        funnel.hourly_unqualified(counted),
    )


def enrich_company(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    counted = ev.counted_events(_tracking(spark, base_dir))
    return funnel.enrich_company(funnel.hourly_funnel(counted), _jobs(spark, base_dir))


def action_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register one view per counted action, then read all four back through SQL."""
    use_job_settings(spark)
    counted = ev.counted_events(_tracking(spark, base_dir))
    names = {"click": "clicks", "conversion": "conversion", "qualified": "qualified", "unqualified": "unqualified"}
    for action, view in names.items():
        rows = counted.where(F.col("custom_track") == action)
        if action == "click":
            rows = rows.withColumn("bid", F.coalesce(F.col("bid"), F.lit(0)))
        rows.createOrReplaceTempView(view)
    cols = "create_time, job_id, dates, hours, publisher_id, campaign_id, group_id, bid"
    sql = " UNION ALL ".join(f"SELECT '{v}' AS view, {cols} FROM {v}" for v in names.values())
    return spark.sql(sql)


# --- scans, marks and gates ---------------------------------------------------------


def scan_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lake with its declared 29-column schema, values untouched."""
    use_job_settings(spark)
    return _tracking(spark, base_dir).select(*[f.name for f in TRACKING.fields])


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return wh.high_water_mark(_warehouse(spark, base_dir))


def latest_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return ev.latest_event_time(_tracking(spark, base_dir))


def events_since(spark: SparkSession, base_dir: str, mark: str | None = None) -> DataFrame:
    """Lake rows at or after the mark; the mark is read once and used as a literal."""
    use_job_settings(spark)
    mark = mark or wh.mark_value(_warehouse(spark, base_dir), exact=False)
    return ev.events_since(_tracking(spark, base_dir), mark)


def freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate row: latest counted event, the warehouse mark, and whether the first is later."""
    use_job_settings(spark)
    mark = wh.mark_value(_warehouse(spark, base_dir))
    latest = ev.counted_events(_tracking(spark, base_dir)).agg(F.max("event_time").alias("source_latest"))
    m = F.lit(mark).cast("timestamp")
    return latest.select(
        "source_latest",
        m.alias("mark"),
        F.coalesce(F.col("source_latest") > m, F.lit(False)).alias("has_new_data"),
    )


# --- reports over the fact ----------------------------------------------------------


def daily_job_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_job_summary(_fact(spark, base_dir))


def company_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.company_daily(_fact(spark, base_dir))


def publisher_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.publisher_daily(_fact(spark, base_dir))


def campaign_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.campaign_daily(_fact(spark, base_dir))


def group_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.group_daily(_fact(spark, base_dir))


def top_jobs_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_jobs_daily(_fact(spark, base_dir))


def hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hour_of_day_profile(_fact(spark, base_dir))


def job_funnel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.job_funnel_rates(_fact(spark, base_dir))


# --- warehouse reads ----------------------------------------------------------------


def warehouse_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return wh.warehouse_daily_totals(wh.compact_warehouse(_warehouse(spark, base_dir)))


def publisher_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly clicks, conversions and spend per publisher, as the warehouse has them."""
    use_job_settings(spark)
    return reports.publisher_weekly(wh.compact_warehouse(_warehouse(spark, base_dir)))


def reconcile_warehouse(spark: SparkSession, base_dir: str, first_day: str = "2024-03-01") -> DataFrame:
    """Warehouse versus a fresh recompute from the lake, over the dates both cover."""
    use_job_settings(spark)
    warehouse = _warehouse(spark, base_dir)
    mark = wh.mark_value(warehouse)
    return wh.reconcile(wh.compact_warehouse(warehouse), _fact(spark, base_dir), first_day, mark)


# --- data quality -------------------------------------------------------------------


def tracking_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return ev.tracking_quality(_tracking(spark, base_dir))


def quarantine_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every dropped lake row with its reason to a quarantine table; read it back."""
    use_job_settings(spark)
    out = new_run_dir(spark, "quarantine_events")
    ev.quarantine_events(_tracking(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def orphan_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return quality.orphan_jobs(ev.counted_events(_tracking(spark, base_dir)), _jobs(spark, base_dir))


def attribute_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    counted = ev.counted_rows(_tracking(spark, base_dir), ["job_id", "campaign_id", "group_id"])
    return quality.attribute_mismatch(counted, _jobs(spark, base_dir))


def unknown_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    counted = ev.counted_rows(_tracking(spark, base_dir), ["publisher_id", "custom_track"])
    pubs = lake.read_publishers(spark, lake.table_path(base_dir, "master_publisher"))
    return quality.unknown_publishers(counted, pubs)


def distinct_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each publisher id of the master list once (a null id, if any, once as well)."""
    use_job_settings(spark)
    pubs = lake.read_publishers(spark, lake.table_path(base_dir, "master_publisher"))
    return pubs.select(F.col("id").alias("publisher_id")).distinct()


def duplicate_job_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return quality.duplicate_job_ids(_jobs(spark, base_dir))


def double_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    all_cols = [f.name for f in TRACKING.fields]
    return quality.double_clicks(ev.counted_rows(_tracking(spark, base_dir), all_cols))


def event_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return quality.event_lateness(ev.counted_events(_tracking(spark, base_dir)))


def late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    mark = wh.mark_value(_warehouse(spark, base_dir))
    return quality.late_events(ev.counted_events(_tracking(spark, base_dir)), mark)


def approx_job_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return quality.approx_job_reach(ev.counted_events(_tracking(spark, base_dir), extra=["id"]))


def visitor_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each visitor's visits: how long they browsed, how many jobs they opened, whether they converted."""
    use_job_settings(spark)
    return visitors.visitor_sessions(_tracking(spark, base_dir), gap_minutes)


def conversion_attribution(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Each conversion credited to the publisher whose click last brought the visitor to the job."""
    use_job_settings(spark)
    return visitors.conversion_attribution(ev.counted_events(_tracking(spark, base_dir), extra=["id"]), days)


def job_hourly_anomalies(spark: SparkSession, base_dir: str, first: str = "2024-03-01", last: str = "2024-04-30") -> DataFrame:
    """Hours in which a job's clicks or spend are far from the same hour of the week before."""
    use_job_settings(spark)
    return quality.job_hourly_anomalies(ev.counted_events(_tracking(spark, base_dir)), first, last)


def rebuild_from_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the hourly fact from lake, topic and log files into a new table; read it back."""
    use_job_settings(spark)
    out = new_run_dir(spark, "rebuild_from_sources")
    lines = lake.read_log_lines(spark, lake.table_path(base_dir, "log_lines"))
    etl.rebuild_from_sources(_tracking(spark, base_dir), _topic(spark, base_dir, "tracking_messages"), lines, _jobs(spark, base_dir), out)
    return tables.read_fact_table(spark, out)


# --- messages -----------------------------------------------------------------------


def _topic(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return lake.read_messages(spark, lake.table_path(base_dir, name))


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return messages.decode_messages(_topic(spark, base_dir, "tracking_messages"))


def decode_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return messages.decode_envelopes(_topic(spark, base_dir, "hourly_messages")).drop("timestamp")


def rejected_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every undecodable record of both topics to a quarantine table; read it back."""
    use_job_settings(spark)
    out = new_run_dir(spark, "rejected_messages")
    rejected = messages.rejected_messages(
        _topic(spark, base_dir, "tracking_messages"), _topic(spark, base_dir, "hourly_messages")
    )
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return messages.encode_messages(_tracking(spark, base_dir))


def topic_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    both = _topic(spark, base_dir, "tracking_messages").unionByName(_topic(spark, base_dir, "hourly_messages"))
    return messages.topic_offsets(both)


def ingest_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return messages.ingest_latency(_topic(spark, base_dir, "tracking_messages"))


def approx_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return messages.approx_lag_quantiles(_topic(spark, base_dir, "tracking_messages"))


def parse_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return messages.parse_log_lines(lake.read_log_lines(spark, lake.table_path(base_dir, "log_lines")))


# --- lake layout, topics and sinks --------------------------------------------------


def write_lake(tracking: DataFrame, path: str) -> None:
    """Write lake rows partitioned by event date; rewriting the same days replaces them.

    event_date is the date of the parsed ts with no lower bound (null when ts does
    not parse), so incremental loads can prune the days they do not need.
    """
    from jobpulse.functions.timeparse import parse_event_time

    cols = [f.name for f in TRACKING.fields]
    rows = tracking.select(*cols, F.to_date(parse_event_time("ts")).alias("event_date"))
    tables.replace_partitions(rows, path, "event_date")


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """The date-partitioned lake: 29 declared columns plus event_date."""
    from pyspark.sql.types import DateType, StructField, StructType

    schema = StructType(TRACKING.fields + [StructField("event_date", DateType(), True)])
    return spark.read.schema(schema).parquet(path)


def partition_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lake partitioned by event date into a new folder and read it back."""
    use_job_settings(spark)
    out = new_run_dir(spark, "partition_lake")
    write_lake(_tracking(spark, base_dir), out)
    return read_lake(spark, out)


def publish_messages(spark: SparkSession, base_dir: str, topic: str = "tracking-events") -> DataFrame:
    """Encode the lake as keyed messages, publish them in one write, read back what landed."""
    from jobpulse.sources import topics

    use_job_settings(spark)
    path = new_run_dir(spark, "topics") + f"/{topic}"
    records = messages.encode_messages(_tracking(spark, base_dir))
    topics.publish(records, topic, path)
    return topics.read_topic(spark, path).select("key", "value", "topic")


def _decoded_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.decode_envelopes(_topic(spark, base_dir, "hourly_messages"))


def sink_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert every accepted fact message into a new keyless table; read it back."""
    from jobpulse.operators import sinks

    use_job_settings(spark)
    out = new_run_dir(spark, "sink_insert")
    sinks.insert(_decoded_facts(spark, base_dir), out)
    return spark.read.parquet(out)


def sink_upsert(spark: SparkSession, base_dir: str, keys: tuple[str, ...] = ("job_id",)) -> DataFrame:
    """Upsert fact messages by record key into a new table; the last message per key wins."""
    from jobpulse.operators import sinks

    use_job_settings(spark)
    out = new_run_dir(spark, "sink_upsert")
    sinks.upsert(spark, _decoded_facts(spark, base_dir), out, list(keys))
    return sinks.read_keyed(spark, out)


def sink_keyed_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert fact messages with job_id as primary key into a new table; conflicts are kept aside."""
    from jobpulse.operators import sinks

    use_job_settings(spark)
    out = new_run_dir(spark, "sink_keyed_insert")
    conflicts = sinks.keyed_insert(spark, _decoded_facts(spark, base_dir), out + "/table", ["job_id"])
    conflicts.write.mode("overwrite").parquet(out + "/conflicts")
    return sinks.read_keyed(spark, out + "/table")


def sink_offset_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert fact messages keyed by topic coordinates into a new table; replays add nothing."""
    from jobpulse.operators import sinks

    use_job_settings(spark)
    out = new_run_dir(spark, "sink_offset_insert")
    sinks.offset_insert(spark, _decoded_facts(spark, base_dir), out)
    return sinks.read_inserted(spark, out)


def relay_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the hourly fact (with load stamps) to the job-hourly topic as envelopes."""
    from jobpulse.sources import topics
    from jobpulse.streaming.relay import FACT_TOPIC

    use_job_settings(spark)
    path = new_run_dir(spark, "topics") + f"/{FACT_TOPIC}"
    fact = etl.build_job_hourly(_tracking(spark, base_dir), _jobs(spark, base_dir), with_latest=True)
    topics.publish(messages.encode_envelopes(fact), FACT_TOPIC, path)
    return topics.read_topic(spark, path).select("key", "value", "topic")


# --- streams ------------------------------------------------------------------------


def _file_stream(spark: SparkSession, base_dir: str, name: str, schema, batch_bytes: int = 4 << 30) -> DataFrame:
    """A table as a streaming source: one file, or a folder whose new files are picked up.

    Batches are bounded by bytes, not by files: each costs seconds however little it holds, so a
    backlog of many small files is taken together.
    As a pattern the path may name either; a plain path would have to be a folder."""
    path = f"{base_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", str(batch_bytes)).parquet(path)


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw-event topic into a new landing lake; return the rows it added."""
    from jobpulse.schemas import MESSAGES
    from jobpulse.streaming import ingest

    use_job_settings(spark)
    out = new_run_dir(spark, "stream_ingest")
    q = ingest.start_ingest(
        spark,
        _file_stream(spark, base_dir, "tracking_messages", MESSAGES),
        _tracking(spark, base_dir),
        out + "/lake",
        out + "/quarantine",
        out + "/checkpoint",
    )
    q.awaitTermination()
    return ingest.read_landed(spark, out + "/lake")


def stream_job_hourly(spark: SparkSession, base_dir: str, lateness_seconds: int = 7200) -> DataFrame:
    """Stream the lake through the hourly rollup into a new fact table; return the final table."""
    from jobpulse.streaming import hourly

    use_job_settings(spark)
    out = new_run_dir(spark, "stream_job_hourly")
    q = hourly.start_hourly(
        spark,
        _file_stream(spark, base_dir, "tracking", TRACKING),
        _jobs(spark, base_dir),
        out + "/fact",
        out + "/checkpoint",
        lateness_seconds,
    )
    q.awaitTermination()
    return hourly.read_hourly(spark, out + "/fact")


def stream_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the job-hourly topic into a new warehouse table by coordinates; return it."""
    from jobpulse.operators import sinks
    from jobpulse.schemas import MESSAGES
    from jobpulse.streaming import relay

    use_job_settings(spark)
    out = new_run_dir(spark, "stream_relay")
    q = relay.start_relay(
        spark,
        _file_stream(spark, base_dir, "hourly_messages", MESSAGES),
        out + "/table",
        out + "/quarantine",
        out + "/checkpoint",
    )
    q.awaitTermination()
    return sinks.read_inserted(spark, out + "/table", relay.RELAY_COLUMNS)


def stream_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream log-line files into the plain-text topic stand-in; return what it holds."""
    from jobpulse.schemas import LOG_LINES
    from jobpulse.streaming import relay

    use_job_settings(spark)
    out = new_run_dir(spark, "stream_log_lines")
    q = relay.start_log_publisher(
        spark, _file_stream(spark, base_dir, "log_lines", LOG_LINES), out + "/topic", out + "/checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(out + "/topic").select("path", "line_no", "topic", "value")


# --- the event generator ------------------------------------------------------------


def _pools(spark: SparkSession, base_dir: str) -> DataFrame:
    from jobpulse.operators import synthetic

    pubs = lake.read_publishers(spark, lake.table_path(base_dir, "master_publisher"))
    return synthetic.id_pools(_jobs(spark, base_dir), pubs)


def id_pools(spark: SparkSession, base_dir: str) -> DataFrame:
    use_job_settings(spark)
    return _pools(spark, base_dir)


def synthetic_events(spark: SparkSession, base_dir: str, n: int = 100000, seed: int = 42) -> DataFrame:
    from jobpulse.operators import synthetic

    use_job_settings(spark)
    return synthetic.synthetic_events(spark, _pools(spark, base_dir).checkpoint(), n=n, seed=seed)


def produce_events(spark: SparkSession, base_dir: str, n: int = 100000, seed: int = 42) -> DataFrame:
    """Encode synthetic events as raw-event records, publish them in one write, read back."""
    from jobpulse.sources import topics
    from jobpulse.streaming.relay import EVENT_TOPIC

    use_job_settings(spark)
    path = new_run_dir(spark, "topics") + f"/{EVENT_TOPIC}"
    events = synthetic_events(spark, base_dir, n, seed)
    topics.publish(messages.encode_events(events), EVENT_TOPIC, path)
    return topics.read_topic(spark, path).select("key", "value", "topic")
