"""Encoders and decoders for the three message types: readings, reading alerts and window alerts.

Decoders preserve the input columns and add the payload fields and a ``broken`` flag.
Encoders return ``topic`` and ``payload``. All support batch and streaming DataFrames and require no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, date_format, struct, when
from pyspark.sql.types import StructType

from dewline.functions.payloads import to_json_payload, payload_text, with_json_fields
from dewline.functions.projections import with_columns_once
from dewline.functions.times import parse_timestamp
from dewline.functions.topics import topic_name
from dewline.schemas import (
    METRICS,
    READING_ALERT_MESSAGE_SCHEMA,
    READING_MESSAGE_SCHEMA,
    WINDOW_ALERT_MESSAGE_SCHEMA,
)

# Timestamp wire formats. UTC is written as +00:00 in readings and Z in window bounds; the emit time has no zone.
READING_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"
WINDOW_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
EMIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_EXPLICIT_NULLS = {"ignoreNullFields": "false"}


def with_message_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Add a message's fields, skipping timestamp parsing for callers that do not need it."""
    return with_json_fields(records, payload_text(col("payload")), schema)


def decode_readings(records: DataFrame) -> DataFrame:
    """Add a reading's fields and ``event_time``, which comes from ``ts`` and never from the broker timestamp."""
    return _with_event_time(with_message_fields(records, READING_MESSAGE_SCHEMA))


def decode_reading_alerts(records: DataFrame) -> DataFrame:
    """Add a reading alert's fields and the ``event_time`` of the reading that triggered it."""
    return _with_event_time(with_message_fields(records, READING_ALERT_MESSAGE_SCHEMA))


def decode_window_alerts(records: DataFrame) -> DataFrame:
    """Add a window alert's fields and parse its bounds into ``window_start`` and ``window_end`` timestamps."""
    bounds = {
        f"window_{bound}": parse_timestamp(col("window")[bound])
        for bound in ("start", "end")
    }
    return with_columns_once(
        with_message_fields(records, WINDOW_ALERT_MESSAGE_SCHEMA), bounds
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode each reading as JSON with explicit nulls, routed to its site's sensor topic."""
    message = struct("sensor_id", col("event_time").alias("ts"), *METRICS)
    payload = to_json_payload(
        message, METRICS, {**_EXPLICIT_NULLS, "timestampFormat": READING_TIME_FORMAT}
    )
    return readings.select(
        topic_name("site", "raw").alias("topic"), payload.alias("payload")
    )


def encode_reading_alerts(alerts: DataFrame) -> DataFrame:
    """Encode each alert as JSON with explicit nulls, routed to its site's temperature or humidity topic."""
    is_temperature = col("metric") == "temperature"
    topic = when(is_temperature, topic_name("site", "temperature")).otherwise(
        topic_name("site", "humidity")
    )
    payload = to_json_payload(
        struct(*READING_ALERT_MESSAGE_SCHEMA.names), ["value"], _EXPLICIT_NULLS
    )
    return alerts.select(topic.alias("topic"), payload.alias("payload"))


def encode_window_alerts(
    alerts: DataFrame, emitted_at: Column | None = None
) -> DataFrame:
    """Encode each alert as JSON, omitting null fields. ``emitted_at`` defaults to the batch's processing time."""
    emit_time = current_timestamp() if emitted_at is None else emitted_at
    message = struct(
        struct(
            col("window_start").alias("start"), col("window_end").alias("end")
        ).alias("window"),
        "t_avg",
        "h_avg",
        "code",
        "message",
        date_format(emit_time, EMIT_TIME_FORMAT).alias("timestamp"),
    )
    payload = to_json_payload(
        message, ["t_avg", "h_avg"], {"timestampFormat": WINDOW_TIME_FORMAT}
    )
    return alerts.select(
        topic_name("site", "window").alias("topic"), payload.alias("payload")
    )


def _with_event_time(messages: DataFrame) -> DataFrame:
    return with_columns_once(messages, {"event_time": parse_timestamp(col("ts"))})
