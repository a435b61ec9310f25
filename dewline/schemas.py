"""Explicit schemas for stored tables and JSON messages. Schema inference is never used."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

METRICS = ("temperature", "humidity")

# Sensor ids are unique only within a site, so a sensor needs a composite key.
SENSOR_KEYS = ("site", "sensor_id")

# The unique key of a broker record, and the sort columns that define arrival order.
RECORD_KEYS = ("topic", "partition_no", "offset_no")
ARRIVAL_ORDER = ("arrived_at", "partition_no", "offset_no")

# The columns of a rule file.
BOUNDS = ("humidity_min", "humidity_max", "temperature_min", "temperature_max")
RULE_FILE_COLUMNS = ("id", *BOUNDS, "code", "message")

RULE_BODY_SCHEMA = (
    ", ".join(f"{bound} DOUBLE" for bound in BOUNDS) + ", code STRING, message STRING"
)
FEED_SCHEMA = "topic STRING, partition_no INT, offset_no BIGINT, arrived_at TIMESTAMP, payload BINARY"

TABLE_SCHEMAS = {
    "readings": (
        "site STRING, sensor_id BIGINT, event_time TIMESTAMP, temperature DOUBLE, humidity DOUBLE, "
        "arrived_at TIMESTAMP"
    ),
    "sensor_feed": FEED_SCHEMA,
    "reading_alert_feed": FEED_SCHEMA,
    "window_alert_feed": FEED_SCHEMA,
    "job_logs": "file_path STRING, line_no BIGINT, site STRING, line_text STRING",
    "alert_conditions": ", ".join(f"{column} STRING" for column in RULE_FILE_COLUMNS),
    "rule_history": f"site STRING, saved_at TIMESTAMP, rule_no BIGINT, cond_id BIGINT, {RULE_BODY_SCHEMA}",
    "rule_files": "file_path STRING, csv_text STRING",
    "maintenance_periods": "period_id BIGINT, site STRING, starts_at TIMESTAMP, ends_at TIMESTAMP, task STRING",
}

READING_MESSAGE_SCHEMA = (
    StructType()
    .add("sensor_id", IntegerType())
    .add("ts", StringType())
    .add("temperature", DoubleType())
    .add("humidity", DoubleType())
)

# The archive allows 64-bit ids, which the alert jobs read as null.
ARCHIVED_READING_MESSAGE_SCHEMA = StructType(
    [StructField("sensor_id", LongType()), *READING_MESSAGE_SCHEMA.fields[1:]]
)

READING_ALERT_MESSAGE_SCHEMA = (
    StructType()
    .add("sensor_id", IntegerType())
    .add("ts", StringType())
    .add("metric", StringType())
    .add("value", DoubleType())
    .add("threshold", StringType())
    .add("code", StringType())
    .add("message", StringType())
)

WINDOW_ALERT_MESSAGE_SCHEMA = (
    StructType()
    .add("window", StructType().add("start", StringType()).add("end", StringType()))
    .add("t_avg", DoubleType())
    .add("h_avg", DoubleType())
    .add("code", StringType())
    .add("message", StringType())
    .add("timestamp", StringType())
)


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
