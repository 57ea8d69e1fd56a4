"""Declared schemas of the tables the jobs read and write. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    types = {
        "STRING": StringType(),
        "INT": IntegerType(),
        "BIGINT": LongType(),
        "DOUBLE": DoubleType(),
        "DATE": DateType(),
        "TIMESTAMP": TimestampType(),
        "BINARY": BinaryType(),
        "BOOLEAN": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# The raw event lake: 29 flat columns in the tracker's order.
TRACKING = _struct(
    "create_time STRING, bid INT, bn STRING, campaign_id BIGINT, cd INT, custom_track STRING, "
    "de STRING, dl STRING, dt STRING, ed STRING, ev INT, group_id BIGINT, id STRING, "
    "job_id BIGINT, md STRING, publisher_id BIGINT, rl STRING, sr STRING, ts STRING, tz INT, "
    "ua STRING, uid STRING, utm_campaign STRING, utm_content STRING, utm_medium STRING, "
    "utm_source STRING, utm_term STRING, v INT, vp STRING"
)

# Job dimension and publisher master list.
JOB = _struct("id BIGINT, company_id BIGINT, group_id BIGINT, campaign_id BIGINT")
MASTER_PUBLISHER = _struct("id BIGINT")

# Records as a message source hands them over.
MESSAGES = _struct(
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
)

# The eight fields the event producer writes into a raw-event message, in order.
EVENT_FIELDS = _struct(
    "create_time STRING, bid INT, campaign_id BIGINT, custom_track STRING, group_id BIGINT, "
    "job_id BIGINT, publisher_id BIGINT, ts STRING"
)

# The hourly fact as the ETL writes it.
FACT = _struct(
    "job_id BIGINT, dates DATE, hours INT, publisher_id BIGINT, company_id BIGINT, "
    "campaign_id BIGINT, group_id BIGINT, disqualified_application BIGINT, "
    "qualified_application BIGINT, conversion BIGINT, clicks BIGINT, bid_set DOUBLE, "
    "spend_hour DOUBLE, sources STRING"
)

# The hourly fact with its load stamp, as the warehouse keeps it.
WAREHOUSE = StructType(FACT.fields + [StructField("latest_update_time", TimestampType(), True)])

# Fact payload fields carried by the job-hourly topic (bid_currency is a later addition).
ENVELOPE_PAYLOAD = StructType(WAREHOUSE.fields + [StructField("bid_currency", StringType(), True)])

# Where a record stood in its topic.
PLACE = _struct("topic STRING, partition INT, offset BIGINT")

# Raw tracker log files, one row per line.
LOG_LINES = _struct("path STRING, line_no BIGINT, value STRING")

# The hourly grain shared by every fact table.
GRAIN = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id"]

FACT_COLUMNS = [f.name for f in FACT.fields]
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE.fields]
