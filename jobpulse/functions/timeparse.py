"""Column expressions for event times, arrival times and the warehouse mark.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse mark used when no load has been stamped yet, and the lower bound
# below which events are never counted.
DEFAULT_MARK = "1998-01-01 23:59:59"

# Accepted event-time text: yyyy-MM-dd, a space or 'T', HH:mm:ss, optional
# fractional seconds, with surrounding white space ignored.
EVENT_TIME_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?)\s*$"

# Offset between the UUID epoch (1582-10-15) and the Unix epoch, in 100 ns ticks.
UUID_EPOCH_OFFSET_TICKS = 122192928000000000

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_event_time(ts: Column | str) -> Column:
    """Wall-clock TIMESTAMP of a text event time, null when it is not a valid calendar time.

    Day-first text, junk, hour 25 or 30 February all give null; the session runs in UTC,
    so the value reads back as the same wall-clock time.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    # No match extracts '', which try_cast turns into null like any other bad text.
    core = F.regexp_extract(ts, EVENT_TIME_PATTERN, 1)
    return F.translate(core, "T", " ").try_cast("timestamp")


def arrival_time(create_time: Column | str) -> Column:
    """Time stamped inside a version 1 UUID, cut to microseconds, on the event-time wall clock."""
    c = F.col(create_time) if isinstance(create_time, str) else create_time

    # The time's high, middle and low digits, put in order.
    digits = F.concat(F.substring(c, 16, 3), F.substring(c, 10, 4), F.substring(c, 1, 8))
    ticks = F.conv(digits, 16, 10).cast("bigint")
    # Whole-number division: as a fraction, so many ticks would be rounded.
    micros = F.call_function("div", ticks, F.lit(10)) - F.lit(UUID_EPOCH_OFFSET_TICKS // 10)
    return F.when(c.rlike(UUID_PATTERN), F.timestamp_micros(micros))


def mark_text(ts: Column) -> Column:
    """Format a timestamp as the mark text, fractional seconds cut off."""
    return F.date_format(ts, TEXT_FORMAT)


def mark_literal(mark: str) -> Column:
    """A mark as a timestamp literal, so comparisons against it can be pushed down."""
    return F.lit(mark).cast("timestamp")
