"""Streaming queries for feed monitoring: the alert audit, per-site counters and latest records."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.monitoring import (
    COUNTER_COLUMNS,
    LATEST_RECORDS_LIMIT,
    build_audit_rows,
    compute_feed_counters,
    get_latest_records,
    count_records,
)
from dewline.schemas import RECORD_KEYS, SENSOR_KEYS
from dewline.sources.feeds import Feed
from dewline.sources.outputs import KeyedTable, LoadId
from dewline.sources.workspace import cached
from dewline.streaming.lifecycle import (
    LIVE_TRIGGER,
    Trigger,
    meanwhile,
    start_foreach_batch,
    start_parquet_sink,
)

_RECORD_TEXT_SCHEMA = (
    "partition_no INT, offset_no BIGINT, arrived_at TIMESTAMP, payload_text STRING"
)
_COUNTERS_SCHEMA = "site STRING, " + ", ".join(
    f"{name} BIGINT" for name in (*COUNTER_COLUMNS.values(), "sensors")
)
_LATEST_RECORDS_SCHEMA = (
    f"kind STRING, site STRING, topic STRING, place INT, {_RECORD_TEXT_SCHEMA}"
)


class MonitorTables:
    """Monitoring tables in one directory: per-site ``counters``, ``latest`` records and known ``sensors``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.counters = KeyedTable(
            spark, f"{folder}/counters", _COUNTERS_SCHEMA, ["site"]
        )
        self.latest = KeyedTable(
            spark, f"{folder}/latest", _LATEST_RECORDS_SCHEMA, ["site"]
        )
        self.sensors = KeyedTable(
            spark, f"{folder}/sensors", "site STRING, sensor_id INT", SENSOR_KEYS
        )

    def update(
        self, records: DataFrame, load_id: LoadId, latest: int = LATEST_RECORDS_LIMIT
    ) -> None:
        """Merge a batch of records into the tables, reading it once and rewriting only the affected buckets.

        Retries are idempotent: each table skips loads it has already committed, and ``sensors`` is written last.
        """
        has_sensor_id = col("sensor_id").isNotNull()
        bucket_exprs = (
            self.counters.bucket(),
            self.latest.bucket(),
            when(has_sensor_id, self.sensors.bucket()),
        )
        with cached(records), cached(count_records(records)) as record_counts:
            counter_buckets, latest_buckets, sensor_buckets = record_counts.agg(
                *map(collect_set, bucket_exprs)
            ).first()

            def update_latest_records() -> None:
                self.latest.replace(
                    get_latest_records(
                        records, latest, self.latest.read(latest_buckets)
                    ),
                    latest_buckets,
                    load_id,
                )

            with meanwhile(records.sparkSession, update_latest_records):
                known_sensors = self.sensors.read(sensor_buckets)
                batch_sensors = record_counts.filter(has_sensor_id).select(*SENSOR_KEYS)
                counters = _merge_counters(
                    self.counters.read(counter_buckets),
                    compute_feed_counters(record_counts, known_sensors),
                )
                self.counters.replace(counters, counter_buckets, load_id)
                if sensor_buckets:
                    self.sensors.replace(
                        known_sensors.union(batch_sensors).distinct(),
                        sensor_buckets,
                        load_id,
                    )


def start_feed_monitor(
    feeds: Sequence[Feed],
    *,
    folder: str,
    checkpoint: str,
    sites: Sequence[str] | None = None,
    latest: int = LATEST_RECORDS_LIMIT,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start a query that updates the :class:`MonitorTables` in ``folder`` with each micro-batch from the feeds."""
    update_tables = partial(MonitorTables(feeds[0].spark, folder).update, latest=latest)
    return start_foreach_batch(
        _union_feed_streams(feeds, sites), update_tables, checkpoint, trigger
    )


def start_alert_audit(
    alert_feeds: Sequence[Feed],
    *,
    table: str,
    checkpoint: str,
    sites: Sequence[str] | None = None,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Append all alert records, including malformed and duplicate ones, to a table partitioned by ``kind``."""
    return start_parquet_sink(
        build_audit_rows(_union_feed_streams(alert_feeds, sites)),
        table,
        checkpoint,
        trigger,
        partition_by=["kind"],
    )


def read_alert_audit(spark: SparkSession, table: str) -> DataFrame:
    """Read the audit table. Filtering on ``kind`` enables partition pruning."""
    audit_df = spark.read.schema(
        f"kind STRING, site STRING, topic STRING, {_RECORD_TEXT_SCHEMA}"
    ).parquet(table)
    return audit_df.select("kind", "site", *RECORD_KEYS, "arrived_at", "payload_text")


def _merge_counters(
    existing_counters: DataFrame, batch_counters: DataFrame
) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in (*COUNTER_COLUMNS.values(), "sensors")
    )
    return existing_counters.unionByName(batch_counters).groupBy("site").agg(*sum_exprs)


def _union_feed_streams(
    feeds: Sequence[Feed], sites: Sequence[str] | None
) -> DataFrame:
    return reduce(DataFrame.unionByName, (feed.stream(sites) for feed in feeds))
