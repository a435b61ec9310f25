"""Operational monitoring: message counts, the latest records, and a formatted alert report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, when
from pyspark.sql.types import StructType

from dewline.functions.labels import short_time, two_decimals, window_label
from dewline.functions.numbers import sum_if
from dewline.functions.payloads import payload_text, with_json_fields
from dewline.operators.messages import with_message_fields
from dewline.operators.reading_alerts import with_limit_flags
from dewline.scaling.ranks import get_top_n_per_group
from dewline.schemas import (
    ARRIVAL_ORDER,
    METRICS,
    READING_ALERT_MESSAGE_SCHEMA,
    READING_MESSAGE_SCHEMA,
    RECORD_KEYS,
    SENSOR_KEYS,
    WINDOW_ALERT_MESSAGE_SCHEMA,
)

# Maps each record kind to its counter column.
COUNTER_COLUMNS = {
    "raw": "raw",
    "temperature": "temp_alerts",
    "humidity": "hum_alerts",
    "window": "spark_alerts",
}

LATEST_RECORDS_LIMIT = 15

_SENSOR_ID_SCHEMA = StructType([READING_MESSAGE_SCHEMA["sensor_id"]])


def build_audit_rows(records: DataFrame) -> DataFrame:
    """Return every record with its payload as unparsed text, or null if the payload is not valid UTF-8."""
    return records.select(
        "kind",
        "site",
        *RECORD_KEYS,
        "arrived_at",
        payload_text(col("payload")).alias("payload_text")
    )


def count_records(records: DataFrame) -> DataFrame:
    """Count ``records`` per site, kind and sensor.

    Only raw records are decoded, so IDs that appear only in alerts do not count as sensors. All kinds share one
    scan, because two scans of a cached batch would start concurrently and each would fetch it from the feed.
    """
    kind = col("kind")
    masked = records.filter(kind.isNotNull()).withColumn(
        "payload", when(kind == "raw", col("payload"))
    )
    return (
        with_message_fields(masked, _SENSOR_ID_SCHEMA)
        .groupBy(*SENSOR_KEYS, "kind")
        .agg(count("*").alias("records"))
    )


def compute_feed_counters(
    record_counts: DataFrame, known_sensors: DataFrame
) -> DataFrame:
    """Return each site's record count per kind and its exact number of previously unseen ``sensors``."""
    counters = (
        sum_if(col("kind") == kind, "records").alias(counter)
        for kind, counter in COUNTER_COLUMNS.items()
    )
    flagged = record_counts.join(
        known_sensors.withColumn("known", lit(True)), list(SENSOR_KEYS), "left"
    )
    return flagged.groupBy("site").agg(
        *counters, (count("sensor_id") - count("known")).alias("sensors")
    )


def get_latest_records(
    records: DataFrame,
    limit: int = LATEST_RECORDS_LIMIT,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Return the latest ``limit`` records per topic by arrival order, merging in the ``previous`` result if given."""
    candidates = build_audit_rows(records)
    if previous is not None:
        candidates = candidates.unionByName(previous.drop("place"))
    latest = get_top_n_per_group(
        candidates, ["kind", "topic"], [desc(name) for name in ARRIVAL_ORDER], limit
    )
    return latest.select(
        "kind",
        "site",
        "topic",
        "place",
        "partition_no",
        "offset_no",
        "arrived_at",
        "payload_text",
    )


def build_alert_report(
    reading_alert_records: DataFrame, window_alert_records: DataFrame
) -> DataFrame:
    """Return one formatted row per alert record from either feed; columns specific to the other feed are null."""
    reading_alerts = with_message_fields(
        reading_alert_records, READING_ALERT_MESSAGE_SCHEMA
    )
    window_alerts = with_message_fields(
        window_alert_records, WINDOW_ALERT_MESSAGE_SCHEMA
    )
    report = reading_alerts.select(
        "kind", *RECORD_KEYS, *_reading_alert_labels()
    ).unionByName(
        window_alerts.select("kind", *RECORD_KEYS, *_window_alert_labels()),
        allowMissingColumns=True,
    )
    return report.select(
        *(name for name in report.columns if name != "message"), "message"
    )


def build_monitor_panels(latest: DataFrame) -> dict[str, DataFrame]:
    """Split the result of :func:`get_latest_records` into one display table per kind, newest first within each site."""

    def decode_records(kind: str, schema: StructType) -> DataFrame:
        records = latest.filter(col("kind") == kind)
        return with_json_fields(records, col("payload_text"), schema).orderBy(
            "site", "place"
        )

    ts = short_time(col("ts")).alias("ts")
    panels = {
        "raw": with_limit_flags(
            decode_records("raw", READING_MESSAGE_SCHEMA).select(
                *SENSOR_KEYS, ts, *METRICS
            )
        )
    }
    for kind in METRICS:
        panels[kind] = decode_records(kind, READING_ALERT_MESSAGE_SCHEMA).select(
            "site", *_reading_alert_labels()
        )
    panels["window"] = decode_records("window", WINDOW_ALERT_MESSAGE_SCHEMA).select(
        "site", *_window_alert_labels()
    )
    return panels


def _reading_alert_labels() -> list[Column | str]:
    return [
        "sensor_id",
        short_time(col("ts")).alias("ts"),
        "value",
        "threshold",
        "message",
    ]


def _window_alert_labels() -> list[Column | str]:
    means = (two_decimals(col(mean)).alias(mean) for mean in ("t_avg", "h_avg"))
    return [
        window_label(col("window")).alias("window_label"),
        *means,
        "code",
        "message",
    ]
