"""Streaming jobs that aggregate and correlate high-volume reading alerts for escalation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.numbers import finite_or_null
from dewline.functions.times import HOUR, MINUTE, add_seconds
from dewline.operators.lateness import WATERMARK_DELAY_S
from dewline.operators.messages import decode_reading_alerts
from dewline.operators.readings import has_sensor_and_event_time
from dewline.scaling.copies import deduplicate_stream
from dewline.schemas import SENSOR_KEYS
from dewline.sources.feeds import Feed
from dewline.streaming.lifecycle import (
    LIVE_TRIGGER,
    Trigger,
    event_time_shift,
    start_parquet_sink,
    stream_setting,
)

BURST_GAP_S = 5 * MINUTE
BREACH_JOIN_HORIZON_S = HOUR

_LOCAL_SESSION_MERGE_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_alert_tickets(
    source: Feed,
    *,
    table: str,
    checkpoint: str,
    sites: Sequence[str] | None = None,
    gap_s: int = BURST_GAP_S,
    delay_s: int = WATERMARK_DELAY_S,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Append one ticket per site, code and session window. Sessions close after ``gap_s`` seconds with no alerts."""
    shift_s = event_time_shift(source.spark, checkpoint)
    tickets = (
        decode_reading_alerts(source.stream(sites))
        .withColumn("event_time", add_seconds("event_time", shift_s))
        .withWatermark("event_time", f"{delay_s} seconds")
        .groupBy("site", "code", session_window("event_time", f"{gap_s} seconds"))
        .agg(
            add_seconds(F.min("event_time"), -shift_s).alias("first_at"),
            add_seconds(F.max("event_time"), -shift_s).alias("last_at"),
            count("*").alias("alerts"),
            F.min(finite_or_null("value")).alias("min_value"),
            F.max(finite_or_null("value")).alias("max_value"),
        )
        .drop("session_window")
    )
    # Merge sessions within each partition first, so a high-volume site shuffles only partial aggregates.
    with stream_setting(source.spark, _LOCAL_SESSION_MERGE_SETTING, "true"):
        return start_parquet_sink(tickets, table, checkpoint, trigger)


def read_alert_tickets(spark: SparkSession, table: str) -> DataFrame:
    """Read the output of :func:`start_alert_tickets`."""
    return spark.read.schema(
        "site STRING, code STRING, first_at TIMESTAMP, last_at TIMESTAMP, alerts BIGINT, "
        "min_value DOUBLE, max_value DOUBLE"
    ).parquet(table)


def start_double_breaches(
    source: Feed,
    *,
    table: str,
    checkpoint: str,
    sites: Sequence[str] | None = None,
    forget_after_s: int | None = BREACH_JOIN_HORIZON_S,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Join the temperature and humidity alert streams on sensor and event time to find readings that raised both.

    Both sides are deduplicated first to prevent join fan-out. Alerts more than ``forget_after_s`` seconds behind
    the latest event time of both streams are evicted from the join state.
    """

    def stream_metric_alerts(metric: str) -> DataFrame:
        value, code = col("value"), col("code")
        alerts = (
            decode_reading_alerts(source.stream(sites).filter(col("kind") == metric))
            .filter(has_sensor_and_event_time() & value.isNotNull() & code.isNotNull())
            .select(
                *SENSOR_KEYS,
                "event_time",
                code.alias(f"{metric}_code"),
                value.alias(metric),
            )
        )
        return deduplicate_stream(alerts, "event_time", forget_after_s)

    breaches = stream_metric_alerts("temperature").join(
        stream_metric_alerts("humidity"), [*SENSOR_KEYS, "event_time"]
    )
    return start_parquet_sink(breaches, table, checkpoint, trigger)


def read_double_breaches(spark: SparkSession, table: str) -> DataFrame:
    """Read the output of :func:`start_double_breaches`."""
    return spark.read.schema(
        "site STRING, sensor_id INT, event_time TIMESTAMP, temperature_code STRING, humidity_code STRING, "
        "temperature DOUBLE, humidity DOUBLE"
    ).parquet(table)
