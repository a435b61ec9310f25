"""Feeds give jobs a transport-agnostic way to read and publish a channel's messages."""

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from dewline.functions.topics import Channel
from dewline.schemas import FEED_SCHEMA
from dewline.sources.locations import StoragePath, ManagedFolder
from dewline.sources.outputs import AppendTable, LoadId
from dewline.sources.tables import empty_dataframe, streamable_path

EARLIEST = "earliest"
LATEST = "latest"
START_POSITIONS = (EARLIEST, LATEST)

# The number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_INDEX_BITS = 33
# A backlog with more files than this is skipped with an anti join instead of an IN list in the plan.
_PRUNED_FILES = 10_000


class Feed(ABC):
    """Base class for reading and publishing one channel over one transport.

    Records have the columns ``topic, partition_no, offset_no, arrived_at, payload, kind, site``.
    When ``sites`` is ``None``, all sites are read.
    """

    def __init__(self, spark: SparkSession, channel: Channel) -> None:
        self.spark = spark
        self.channel = channel

    def stream(
        self,
        sites: Sequence[str] | None = None,
        start: str = EARLIEST,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Read the records as a stream. ``start`` applies only the first time ``checkpoint`` is used."""
        if start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {', '.join(START_POSITIONS)}, not {start!r}"
            )
        if start == LATEST and checkpoint is None:
            raise ValueError(
                "starting at the latest record needs a checkpoint to remember it in"
            )
        return self._of_sites(self._stream(sites, start, checkpoint), sites)

    def read(self, sites: Sequence[str] | None = None) -> DataFrame:
        """Read the feed's current records as a batch."""
        return self._of_sites(self._read(sites), sites)

    @abstractmethod
    def publish(self, messages: DataFrame, load_id: LoadId) -> None:
        """Publish keyless messages with ``topic`` and ``payload`` columns. Raises if the write fails."""

    @abstractmethod
    def _stream(
        self, sites: Sequence[str] | None, start: str, checkpoint: str | None
    ) -> DataFrame:
        """Return a stream of the records for ``sites``, possibly including other sites."""

    @abstractmethod
    def _read(self, sites: Sequence[str] | None) -> DataFrame:
        """Return a batch of the records for ``sites``, possibly including other sites."""

    def _of_sites(self, records: DataFrame, sites: Sequence[str] | None) -> DataFrame:
        labelled = self.channel.label(records)
        return (
            labelled
            if sites is None
            else labelled.filter(col("site").isin(list(sites)))
        )


class FolderFeed(Feed):
    """A feed that stores broker records in Parquet files partitioned by ``kind``. Publishing is exactly-once."""

    def __init__(
        self,
        spark: SparkSession,
        channel: Channel,
        path: str,
        max_files_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark, channel)
        self._root = StoragePath(spark, path)
        self._max_files_per_batch = max_files_per_batch

    def publish(self, messages: DataFrame, load_id: LoadId) -> None:
        """Add broker metadata to the messages and store them.

        Each Spark partition acts as a broker partition, with offsets starting at the current time in nanoseconds.
        """
        base_offset = time.time_ns()
        row_index = monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
        records = messages.select(
            "topic",
            spark_partition_id().alias("partition_no"),
            (row_index + base_offset).alias("offset_no"),
            current_timestamp().alias("arrived_at"),
            "payload",
        )
        self.store(records, load_id)

    def store(self, records: DataFrame, load_id: LoadId) -> None:
        """Append records that already have a broker partition, offset and arrival time."""
        table = AppendTable(
            self.spark,
            self._root.path,
            f"{FEED_SCHEMA}, kind STRING",
            partition_by=["kind"],
        )
        table.append(self.channel.label(records).drop("site"), load_id)

    def _read(self, sites: Sequence[str] | None) -> DataFrame:
        if not self._root.exists():
            return empty_dataframe(self.spark, FEED_SCHEMA)
        return self.spark.read.schema(FEED_SCHEMA).parquet(
            self._root.path, recursiveFileLookup=True
        )

    def _stream(
        self, sites: Sequence[str] | None, start: str, checkpoint: str | None
    ) -> DataFrame:
        if not self._root.exists():
            self._root.make_folder()
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if self._max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self._max_files_per_batch)
        records = reader.parquet(
            streamable_path(self.spark, self._root.path), recursiveFileLookup=True
        )
        backlog = None if checkpoint is None else self._skipped_files(start, checkpoint)
        if backlog is None:
            return records
        paths = [row.file_path for row in backlog.take(_PRUNED_FILES + 1)]
        if len(paths) <= _PRUNED_FILES:
            # A filter on file metadata prunes whole files, so the skipped backlog is never opened.
            return records.filter(~col("_metadata.file_path").isin(paths))
        return (
            records.select("*", "_metadata.file_path")
            .join(backlog, "file_path", "anti")
            .drop("file_path")
        )

    def _skipped_files(self, start: str, checkpoint: str) -> DataFrame | None:
        """Return the files that existed when the stream first started from ``LATEST``, or ``None`` if it did not.

        The manifest is persisted in the checkpoint directory.
        """
        checkpoint_dir = StoragePath(self.spark, checkpoint)

        def write_manifest() -> str:
            manifest = ManagedFolder(checkpoint_dir, "backlog-")
            files = self.spark.read.load(
                self._root.path, format="binaryFile", recursiveFileLookup=True
            )
            files.select("_metadata.file_path").write.parquet(manifest.path)
            return manifest.name

        name = (checkpoint_dir / f"{self.channel.name}.start").remembered(
            write_manifest if start == LATEST else lambda: EARLIEST
        )
        manifest = checkpoint_dir / name
        return (
            self.spark.read.schema("file_path STRING").parquet(manifest.path)
            if manifest.exists()
            else None
        )
