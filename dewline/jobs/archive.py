"""An archive with one row per sensor and event time. Resends are deduplicated and corrections overwrite old values."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from dewline.functions.times import utc_date
from dewline.operators.messages import decode_readings
from dewline.operators.readings import has_sensor_and_event_time
from dewline.schemas import METRICS, SENSOR_KEYS, TABLE_SCHEMAS
from dewline.sources.outputs import AppendTable, LoadId, VersionedTable
from dewline.sources.workspace import cached


class ReadingArchive:
    """An archive partitioned by UTC event day, with a quarantine table for rows missing a sensor or event time."""

    def __init__(self, spark: SparkSession, table: str, quarantine: str) -> None:
        self._table = VersionedTable(
            spark,
            table,
            f"{TABLE_SCHEMAS['readings']}, event_day DATE",
            partition_by=["event_day"],
        )
        self.quarantine = AppendTable(
            spark, quarantine, f"{TABLE_SCHEMAS['readings']}, payload BINARY"
        )

    def merge_readings(self, readings: DataFrame, load_id: LoadId) -> None:
        """Upsert parsed readings, rewriting only the affected day partitions."""
        incoming = _with_event_day(readings).withColumn(
            "payload", lit(None).cast("binary")
        )
        # An initial load may be the full history and has no partitions to look up. Two scans are cheaper than caching.
        with cached(incoming) if self._table.partitions() else nullcontext():
            self._merge(incoming, load_id)

    def merge_records(self, sensor_records: DataFrame, load_id: LoadId) -> None:
        """Decode raw records once and upsert them. Invalid records are quarantined with their payload."""
        payload = when(~has_sensor_and_event_time(), col("payload")).alias("payload")
        readings = decode_readings(sensor_records).select(
            "site",
            col("sensor_id").cast("long"),
            "event_time",
            *METRICS,
            "arrived_at",
            payload,
        )
        with cached(_with_event_day(readings)) as incoming:
            self._merge(incoming, load_id)

    def read(self) -> DataFrame:
        """Return the archived readings."""
        return self._table.read().drop("event_day")

    def _merge(self, readings: DataFrame, load_id: LoadId) -> None:
        """Quarantine invalid rows and upsert the rest. Readings are passed unfiltered to avoid caching them twice."""
        self.quarantine.append(readings.filter(~has_sensor_and_event_time()), load_id)
        self._table.merge(readings, _merge_latest_records, load_id)


def _with_event_day(readings: DataFrame) -> DataFrame:
    """Add ``event_day``, leaving it null for invalid rows so they do not trigger a partition rewrite."""
    return readings.withColumn(
        "event_day", when(has_sensor_and_event_time(), utc_date("event_time"))
    )


def _merge_latest_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the last-arriving row per key. Ties use the highest metric values, so load order does not matter."""
    merge_keys = [*SENSOR_KEYS, "event_time", "event_day"]
    latest = F.max(struct("arrived_at", *METRICS)).alias("winner")
    valid = incoming.filter(has_sensor_and_event_time()).drop("payload")
    return (
        stored.unionByName(valid)
        .groupBy(merge_keys)
        .agg(latest)
        .select(*merge_keys, "winner.*")
    )
