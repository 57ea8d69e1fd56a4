"""jobpulse: hourly performance rollups for job-advertising activity logs, on Spark.

The library turns raw tracker events (clicks, conversions and applications) into an
hourly fact table per job, publisher, campaign and group, keeps that table current
through incremental loads or Structured Streaming, and moves rows through
message topics and warehouse sinks. Every operator is a DataFrame transformation;
input and output locations are always passed in by the caller.
"""

__all__ = ["config", "schemas"]
