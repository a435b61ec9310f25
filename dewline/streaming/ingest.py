"""Streaming jobs that ingest raw sensor messages into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.times import HOUR, utc_date
from dewline.operators.feed_health import reading_status
from dewline.operators.messages import decode_readings
from dewline.operators.readings import has_sensor_and_event_time
from dewline.scaling.copies import deduplicate_stream
from dewline.schemas import ARRIVAL_ORDER, METRICS, RECORD_KEYS, SENSOR_KEYS
from dewline.sources.feeds import Feed
from dewline.sources.outputs import AppendTable, DailyTable, KeyedTable, LoadId
from dewline.sources.workspace import cached
from dewline.streaming.lifecycle import (
    LIVE_TRIGGER,
    Trigger,
    start_foreach_batch,
    start_parquet_sink,
)

DEDUP_HORIZON_S = HOUR

_READING_SCHEMA = "site STRING, sensor_id INT, event_time TIMESTAMP, temperature DOUBLE, humidity DOUBLE"
_INGESTED_SCHEMA = (
    "topic STRING, partition_no INT, offset_no BIGINT, site STRING, sensor_id INT, ts STRING, "
    "event_time TIMESTAMP, temperature DOUBLE, humidity DOUBLE, status STRING, arrived_at TIMESTAMP"
)


def ingested_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of valid readings, partitioned by UTC event date."""
    return DailyTable(spark, path, _INGESTED_SCHEMA, "event_day")


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of invalid messages, with any decoded fields, their ``status`` and the raw payload."""
    return AppendTable(spark, path, f"{_INGESTED_SCHEMA}, payload BINARY")


def sensor_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each sensor's latest reading, with arrival time, partition and offset as tiebreakers."""
    extra_ddl = "first_event_time TIMESTAMP, records BIGINT, arrived_at TIMESTAMP, partition_no INT, offset_no BIGINT"
    return KeyedTable(spark, path, f"{_READING_SCHEMA}, {extra_ddl}", SENSOR_KEYS)


def read_distinct_readings(spark: SparkSession, table: str) -> DataFrame:
    """Read the output of :func:`start_reading_dedup`."""
    return spark.read.schema(_READING_SCHEMA).parquet(table)


def start_ingest(
    source: Feed,
    *,
    table: str,
    quarantine: str,
    checkpoint: str,
    sites: Sequence[str] | None = None,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Decode each message once and append it to the readings table if valid, or to the quarantine table if not."""
    valid_table = ingested_table(source.spark, table)
    invalid_table = quarantine_table(source.spark, quarantine)
    is_valid = col("status") == "ok"

    def write_batch(batch: DataFrame, load: LoadId) -> None:
        with cached(batch):
            valid_table.append(
                batch.filter(is_valid).withColumn("event_day", utc_date("event_time")),
                load,
            )
            invalid_table.append(batch.filter(~is_valid), load)

    readings = decode_readings(source.stream(sites)).withColumn(
        "status", reading_status()
    )
    raw_payload = when(~is_valid, col("payload")).alias("payload")
    df = readings.select(
        *RECORD_KEYS,
        *SENSOR_KEYS,
        "ts",
        "event_time",
        *METRICS,
        "status",
        "arrived_at",
        raw_payload,
    )
    return start_foreach_batch(df, write_batch, checkpoint, trigger)


def start_reading_dedup(
    source: Feed,
    *,
    table: str,
    checkpoint: str,
    sites: Sequence[str] | None = None,
    forget_after_s: int | None = DEDUP_HORIZON_S,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Append deduplicated readings. A correction (same event time, different value) is not a duplicate.

    ``forget_after_s`` is the watermark delay: older readings are evicted from state, and dropped if they arrive late.
    """
    readings = (
        decode_readings(source.stream(sites))
        .filter(has_sensor_and_event_time())
        .select(*SENSOR_KEYS, "event_time", *METRICS)
    )
    return start_parquet_sink(
        deduplicate_stream(readings, "event_time", forget_after_s),
        table,
        checkpoint,
        trigger,
    )


def start_sensor_state(
    source: Feed,
    *,
    table: str,
    checkpoint: str,
    sites: Sequence[str] | None = None,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Upsert each sensor's latest reading by event time. Out-of-order readings are counted but do not replace it."""
    state_table = sensor_state_table(source.spark, table)
    readings = decode_readings(source.stream(sites)).filter(has_sensor_and_event_time())
    first_event_time = col("event_time").alias("first_event_time")
    record_count = lit(1).alias("records")
    updates_df = readings.select(
        *SENSOR_KEYS,
        "event_time",
        *METRICS,
        *ARRIVAL_ORDER,
        first_event_time,
        record_count,
    )
    return start_foreach_batch(
        updates_df,
        lambda batch, load: state_table.merge(batch, _merge_sensor_states, load),
        checkpoint,
        trigger,
    )


def _merge_sensor_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return (
        stored.unionByName(incoming)
        .groupBy(*SENSOR_KEYS)
        .agg(
            F.max(struct("event_time", *ARRIVAL_ORDER, *METRICS)).alias("newest"),
            F.min("first_event_time").alias("first_event_time"),
            F.sum("records").alias("records"),
        )
        .select(*SENSOR_KEYS, "newest.*", "first_event_time", "records")
    )
