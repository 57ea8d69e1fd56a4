"""Message codecs and topic statistics.

Raw events travel as keyed, schemaless JSON objects; hourly fact rows travel as
JSON envelopes carrying a schema and a payload. Decoders never fail on a bad
record: every record is either accepted with typed fields or rejected with the
first reason that applies, so a flow keeps going past bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions import jsonfields as J
from jobpulse.functions.timeparse import mark_text, parse_event_time
from jobpulse.schemas import ENVELOPE_PAYLOAD, EVENT_FIELDS, TRACKING

COORDINATES = ["topic", "partition", "offset"]

# Fields of a raw-event message and how each is typed.
EVENT_INTEGERS = ["campaign_id", "group_id", "job_id", "publisher_id"]
EVENT_STRINGS = ["custom_track", "ts"]

# Payload fields of a fact envelope: the ones that must be present, and types.
ENVELOPE_REQUIRED = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id", "sources"]
ENVELOPE_INTEGERS = [
    "job_id",
    "publisher_id",
    "company_id",
    "campaign_id",
    "group_id",
    "disqualified_application",
    "qualified_application",
    "conversion",
    "clicks",
]
ENVELOPE_NUMBERS = ["bid_set", "spend_hour"]
ENVELOPE_STRINGS = ["sources", "bid_currency"]


def _text(c: Column) -> Column:
    return c.cast("string")


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def with_variant(df: DataFrame, text: Column, containers: tuple[str, ...], name: str = "_v") -> DataFrame:
    """Parse JSON text once into a VARIANT, plus one map of member types per object.

    Each container (``$`` for the record, ``$.payload`` for an envelope) is cast to
    ``map<string,variant>`` once and ``transform_values`` turns it into member name
    -> JSON type name ('BIGINT', 'STRING', 'DOUBLE', 'DECIMAL(..)', 'VOID' for JSON
    null, ...); the map is null when the container is not an object. Every check
    then reads these staged columns, so the generated code stays small.

    The parsed value and the maps are guarded by ``spark_partition_id() >= 0``
    (always true). The guard is nondeterministic, and Catalyst neither pushes a
    filter through nor inlines a projection holding nondeterministic expressions,
    so later filters on the decoded result (accepted or rejected) read the staged
    columns instead of being rewritten to re-parse the JSON once per check.
    """
    staged = F.spark_partition_id() >= 0
    whole = df.withColumn(f"{name}_whole", F.when(staged, J.parse_with_end(text)))
    parsed = whole.withColumn(name, F.when(staged, J.alone(F.col(f"{name}_whole")))).drop(f"{name}_whole")
    maps = [
        F.when(
            staged,
            F.transform_values(
                J.get(F.col(name), c, "map<string,variant>"), lambda _k, x: F.schema_of_variant(x)
            ),
        ).alias(_map_col(c))
        for c in containers
    ]
    return parsed.select("*", *maps)


def _map_col(container: str) -> str:
    return "_m" + container.replace("$", "").replace(".", "_")


def _split(path: str) -> tuple[str, str]:
    container, _, member = path.rpartition(".")
    return container, member


def _k(path: str) -> Column:
    """JSON type name of a member (null when absent or when its container is not an object)."""
    container, member = _split(path)
    return F.element_at(F.col(_map_col(container)), F.lit(member))


def _present(path: str) -> Column:
    return F.coalesce(_k(path) != "VOID", F.lit(False))


def _object(container: str) -> Column:
    return F.col(_map_col(container)).isNotNull()


def _optional(path: str, check: Column) -> Column:
    """A member that may be absent or JSON null, but must have its type when present."""
    return ~_present(path) | F.coalesce(check, F.lit(False))


def _int(path: str) -> Column:
    return _k(path) == "BIGINT"


def _str(path: str) -> Column:
    return _k(path) == "STRING"


def _num(path: str) -> Column:
    return (_k(path) == "BIGINT") | (_k(path) == "DOUBLE") | _k(path).startswith("DECIMAL")


# Objects whose member types the decoders stage.
EVENT_CONTAINERS = ("$",)
ENVELOPE_CONTAINERS = ("$", "$.payload")


def event_reject_reason(value_text: Column, v: Column) -> Column:
    """Reason a raw-event JSON value is rejected, null when it is accepted.

    Reads the columns added by ``with_variant(df, text, EVENT_CONTAINERS)``.
    """
    typed = _all(
        [_str("$.create_time") & (F.length(J.get(v, "$.create_time", "string")) > 0)]
        + [_optional("$.bid", _int("$.bid") & J.get(v, "$.bid", "int").isNotNull())]
        + [_optional(f"$.{f}", _int(f"$.{f}")) for f in EVENT_INTEGERS]
        + [_optional(f"$.{f}", _str(f"$.{f}")) for f in EVENT_STRINGS]
    )
    return (
        F.when(value_text.isNull(), "null_value")
        .when(v.isNull(), "not_json")
        .when(~_object("$"), "not_object")
        .when(~_present("$.create_time"), "missing_field")
        .when(~typed, "wrong_type")
    )


def _event_fields(v: Column, ok: Column) -> list[Column]:
    return [F.when(ok, J.get(v, f"$.{f.name}", f.dataType.simpleString())).alias(f.name) for f in EVENT_FIELDS.fields]


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per raw-event record; rejected records keep null fields.

    ``keep`` carries further record columns (such as ``timestamp``) along.
    """
    parsed = with_variant(messages, _text(F.col("value")), EVENT_CONTAINERS)
    reason = event_reject_reason(_text(F.col("value")), F.col("_v"))
    staged = parsed.select(
        "topic", "partition", "offset", *keep, _text(F.col("key")).alias("key_text"),
        "_v", reason.alias("_reason"),
    )
    ok = F.col("_reason").isNull()
    return staged.select(
        "topic", "partition", "offset", *keep, "key_text", ok.alias("accepted"),
        *_event_fields(F.col("_v"), ok),
    )



def envelope_reject_reason(value_text: Column, v: Column) -> Column:
    """Reason a fact envelope is rejected, null when it is accepted.

    Reads the columns added by ``with_variant(df, text, ENVELOPE_CONTAINERS)``.
    """

    def p(f: str) -> str:
        return f"$.payload.{f}"

    dates_ok = _str(p("dates")) & J.text_date(J.get(v, p("dates"), "string")).isNotNull()
    stamp_ok = _str(p("latest_update_time")) & J.text_datetime(
        J.get(v, p("latest_update_time"), "string")
    ).isNotNull()
    typed = _all(
        [_optional(p(f), _int(p(f))) for f in ENVELOPE_INTEGERS]
        + [_optional(p("hours"), _int(p("hours")) & J.get(v, p("hours"), "int").isNotNull())]
        + [_optional(p(f), _num(p(f))) for f in ENVELOPE_NUMBERS]
        + [_optional(p(f), _str(p(f))) for f in ENVELOPE_STRINGS]
        + [_optional(p("dates"), dates_ok), _optional(p("latest_update_time"), stamp_ok)]
    )
    required = _all([_present(p(f)) for f in ENVELOPE_REQUIRED])
    return (
        F.when(value_text.isNull(), "null_value")
        .when(v.isNull(), "not_json")
        .when(~(_object("$") & _object("$.payload") & F.coalesce(_k("$.schema").startswith("OBJECT"), F.lit(False))), "not_object")
        .when(~required, "missing_field")
        .when(~typed, "wrong_type")
    )


def _payload_fields(v: Column, ok: Column) -> list[Column]:
    out = []
    for f in ENVELOPE_PAYLOAD.fields:
        path = f"$.payload.{f.name}"
        if f.name == "dates":
            val = J.text_date(J.get(v, path, "string"))
        elif f.name == "latest_update_time":
            val = J.text_datetime(J.get(v, path, "string"))
        else:
            val = J.get(v, path, f.dataType.simpleString())
        out.append(F.when(ok, val).alias(f.name))
    return out


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """One typed fact row per job-hourly record; rejected records keep null fields."""
    parsed = with_variant(messages, _text(F.col("value")), ENVELOPE_CONTAINERS)
    reason = envelope_reject_reason(_text(F.col("value")), F.col("_v"))
    staged = parsed.select(
        "topic", "partition", "offset", "timestamp", _text(F.col("key")).alias("key_text"),
        "_v", reason.alias("_reason"),
    )
    ok = F.col("_reason").isNull()
    return staged.select(
        "topic", "partition", "offset", "timestamp", "key_text", ok.alias("accepted"),
        *_payload_fields(F.col("_v"), ok),
    )


def rejected_messages(event_records: DataFrame | None, envelope_records: DataFrame | None) -> DataFrame:
    """Every record that its topic's decoder rejects, unchanged, with the reason."""
    parts = []
    kinds = ((event_records, event_reject_reason, EVENT_CONTAINERS), (envelope_records, envelope_reject_reason, ENVELOPE_CONTAINERS))
    for df, reason_of, paths in kinds:
        if df is None:
            continue
        reason = reason_of(_text(F.col("value")), F.col("_v"))
        parts.append(
            with_variant(df, _text(F.col("value")), paths)
            .select("topic", "partition", "offset", "key", "value", reason.alias("reason")).where(
                F.col("reason").isNotNull()
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_messages(tracking: DataFrame) -> DataFrame:
    """Lake rows as keyed messages: publisher id text as key, all columns as a JSON object.

    Null columns are left out of the JSON; strings keep every character.
    """
    cols = [f.name for f in TRACKING.fields]
    return tracking.select(
        "create_time",
        F.col("publisher_id").cast("string").cast("binary").alias("key"),
        F.to_json(F.struct(*cols)).cast("binary").alias("value"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Raw-event messages in the producer's field order, keyed by publisher id."""
    cols = [f.name for f in EVENT_FIELDS.fields]
    return events.select(
        F.col("publisher_id").cast("string").cast("binary").alias("key"),
        F.to_json(F.struct(*cols)).cast("binary").alias("value"),
    )


def envelope_schema_json() -> str:
    """The schema member of a fact envelope: each field's type and whether it is optional."""
    import json

    kinds = {"bigint": "int64", "int": "int32", "double": "double", "string": "string", "date": "string",
             "timestamp": "string"}
    required = set(ENVELOPE_REQUIRED)
    fields = [
        {"type": kinds[f.dataType.simpleString()], "optional": f.name not in required, "field": f.name}
        for f in ENVELOPE_PAYLOAD.fields
        if f.name != "bid_currency"
    ]
    return json.dumps({"type": "struct", "fields": fields, "optional": False, "name": "job_hourly"},
                      separators=(",", ":"))


def encode_envelopes(fact: DataFrame) -> DataFrame:
    """Fact rows as schema-carrying JSON envelopes keyed by job id; null measures stay JSON null."""
    payload_cols = []
    for f in ENVELOPE_PAYLOAD.fields:
        if f.name == "bid_currency":
            continue
        c = F.col(f.name)
        if f.name == "dates":
            c = F.date_format(c, "yyyy-MM-dd")
        elif f.name == "latest_update_time":
            c = mark_text(c)
        payload_cols.append(c.alias(f.name))
    payload = F.to_json(F.struct(*payload_cols), {"ignoreNullFields": "false"})
    value = F.concat(F.lit('{"schema":' + envelope_schema_json() + ',"payload":'), payload, F.lit("}"))
    return fact.select(
        F.col("job_id").cast("string").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def topic_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct offsets, range, gaps, replays, null values, times."""
    out = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return out.select(
        "topic",
        "partition",
        "records",
        "distinct_offsets",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("records") - F.col("distinct_offsets")).alias("replayed_rows"),
        "null_values",
        "first_timestamp",
        "last_timestamp",
    )


def accepted_lags(messages: DataFrame) -> DataFrame:
    """Accepted raw-event records, each coordinate once, with the topic lag in seconds."""
    decoded = decode_messages(messages.dropDuplicates(COORDINATES), keep=("timestamp",)).where("accepted")
    parsed = decoded.withColumn("event_time", parse_event_time("ts")).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1e6)
    return parsed.withColumn("lag_seconds", lag)


def ingest_latency(messages: DataFrame) -> DataFrame:
    """Per hour of topic arrival (UTC): records, mean and max lag, records over an hour late."""
    lags = accepted_lags(messages)
    return lags.groupBy(F.to_date("timestamp").alias("dates"), F.hour("timestamp").cast("int").alias("hours")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("lag_seconds").alias("mean_lag_seconds"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.count_if(F.col("lag_seconds") > 3600).alias("late_records"),
    )


def approx_lag_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per arrival date: exact record count and approximate lag quantiles 0.5, 0.9, 0.99.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches on
    the map side; rank error is about 1 / ``accuracy`` of the day's records.
    """
    lags = accepted_lags(messages)
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], accuracy)
    out = lags.groupBy(F.to_date("timestamp").alias("dates")).agg(
        F.count(F.lit(1)).alias("records"), q.alias("_q")
    )
    return out.select(
        "dates",
        "records",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Tracker log lines as typed events: 'ok', 'blank' or 'rejected' per line."""
    stripped = F.regexp_replace(F.regexp_replace(F.col("value"), r"^[\s\x{FEFF}]+", ""), r"\s+$", "")
    staged = with_variant(lines.select("path", "line_no", stripped.alias("_line")), F.col("_line"), EVENT_CONTAINERS)
    reason = event_reject_reason(F.col("_line"), F.col("_v"))
    staged = staged.select("path", "line_no", "_line", "_v", reason.alias("_reason"))
    status = F.when(F.col("_line") == "", "blank").when(F.col("_reason").isNull(), "ok").otherwise("rejected")
    ok = status == "ok"
    return staged.select("path", "line_no", status.alias("status"), *_event_fields(F.col("_v"), ok))
