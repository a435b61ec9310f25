"""Storage for broker records, with time-based retention and small-file compaction."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, unix_micros

from dewline.functions.times import HOUR, add_seconds, utc_date
from dewline.schemas import FEED_SCHEMA
from dewline.sources.locations import StoragePath
from dewline.sources.outputs import LoadId, VersionedTable
from dewline.sources.workspace import materialize

logger = logging.getLogger(__name__)

RETENTION_HOURS = 168
TARGET_FILE_BYTES = 64 * 1024 * 1024

_PARTITION_KEYS = ["feed", "topic", "partition_no"]
# Compact a partition when its file count exceeds the target count for its size by this factor.
_COMPACTION_FACTOR = 4


class FeedStore:
    """A table of records from multiple feeds, partitioned by ``feed`` and UTC arrival day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.table = VersionedTable(
            spark,
            path,
            f"{FEED_SCHEMA}, feed STRING, arrival_day DATE",
            ["feed", "arrival_day"],
        )

    def add(self, records: DataFrame, load_id: LoadId) -> None:
        """Append records, which must have a ``feed`` column. An already processed load is skipped."""
        self.table.append(
            records.withColumn("arrival_day", utc_date("arrived_at")), load_id
        )

    def apply_retention(self, hours: int = RETENTION_HOURS) -> DataFrame:
        """Expire and compact, then report expired and retained records per topic and partition.

        Files written by an earlier run may be removed from the table but are never physically deleted by this run.
        Their folders are logged, and ``table.unused_folders()`` lists them for manual cleanup.
        """
        expired_counts = self.expire(hours)
        self.compact()
        self.table.free_replaced()
        for folder in self.table.unused_folders():
            logger.warning(
                "%s is no longer part of the table, and can be deleted", folder
            )
        retained = self.table.read().select(
            *_PARTITION_KEYS, "offset_no", octet_length("payload").alias("bytes")
        )
        return (
            retained.unionByName(expired_counts, allowMissingColumns=True)
            .groupBy(_PARTITION_KEYS)
            .agg(
                coalesce(F.sum("expired"), lit(0)).alias("expired"),
                count("offset_no").alias("kept"),
                F.min("offset_no").alias("first_offset"),
                coalesce(F.sum("bytes"), lit(0)).alias("kept_bytes"),
            )
        )

    def expire(self, hours: int = RETENTION_HOURS) -> DataFrame:
        """Remove records that arrived more than ``hours`` before the latest record, and return their counts.

        Fully expired days are dropped from the table metadata. Only the day containing the cutoff is rewritten.
        """
        cutoff_time = add_seconds(F.max("arrived_at"), -hours * HOUR)
        bounds = self.table.read().agg(
            unix_micros(cutoff_time), utc_date(cutoff_time).cast("string")
        )
        cutoff_micros, cutoff_day = bounds.first()
        affected_partitions = [
            (feed, day) for feed, day in self.table.partitions() if day <= cutoff_day
        ]
        records = self.table.read(affected_partitions)
        is_expired = unix_micros("arrived_at") < cutoff_micros
        counts = materialize(
            records.filter(is_expired)
            .groupBy(_PARTITION_KEYS)
            .agg(count("*").alias("expired"))
        )
        if affected_partitions:
            self.table.replace(
                records.filter((col("arrival_day") == cutoff_day) & ~is_expired),
                affected_partitions,
            )
        return counts

    def compact(self, compaction_factor: int = _COMPACTION_FACTOR) -> None:
        """Compact partitions with over ``compaction_factor`` times their target file count, keeping all records."""
        to_compact = []
        for partition, folders in self.table.partitions().items():
            file_sizes = [
                size
                for folder in folders
                for size in StoragePath(self._spark, folder).file_sizes()
            ]
            if len(file_sizes) > max(
                1, math.ceil(compaction_factor * sum(file_sizes) / TARGET_FILE_BYTES)
            ):
                to_compact.append(partition)
        if to_compact:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            self.table.replace(
                self.table.read(to_compact).hint("rebalance", "feed", "arrival_day"),
                to_compact,
            )
