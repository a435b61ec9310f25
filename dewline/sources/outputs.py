"""Parquet tables with idempotent writes, so a failed job can retry without losing or duplicating rows.

Each load is written to its own directory and committed with a single rename. Like streaming checkpoints,
this requires a file system with atomic renames. Concurrent writers to a table are not supported.
"""

import json
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import StructType

from dewline.schemas import as_struct
from dewline.sources.locations import StoragePath, ManagedFile, ManagedFolder
from dewline.sources.tables import empty_dataframe
from dewline.sources.workspace import cached, get_shuffle_partitions

# Partition column values as strings, such as ("sensor_feed", "2026-03-08").
Partition = tuple[str, ...]

# Retain replaced files for this many versions so that in-flight readers can still access them.
RETAINED_VERSIONS = 20


class LoadId(NamedTuple):
    """Idempotency key for a write: a stream's writer name and batch ID, or a caller-supplied load name."""

    writer: str
    number: int = 0

    @property
    def folder_name(self) -> str:
        """The directory name for this load in an append-only table."""
        return f"load={self.writer}-{self.number:010d}"


class AppendTable:
    """An append-only table with atomic loads. Spark can also read or stream it as plain Parquet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._root = StoragePath(spark, path)
        self._schema = as_struct(schema)
        self._partition_by = list(partition_by)

    def append(self, df: DataFrame, load: LoadId) -> None:
        """Append rows unless the load is already committed. An empty partitioned load leaves no directory."""
        target = self._root / load.folder_name
        if target.exists():
            return
        staging_dir = self._drafted(df)
        if staging_dir.names():
            staging_dir.rename_to(target)
        else:
            staging_dir.discard()

    def read(self) -> DataFrame:
        """Read all committed loads."""
        if not self._root.exists():
            return empty_dataframe(self._root.spark, self._schema)
        return (
            self._root.spark.read.schema(self._schema)
            .parquet(self._root.path)
            .select(self._schema.names)
        )

    def _drafted(self, df: DataFrame) -> ManagedFolder:
        staging_dir = ManagedFolder(self._root, "_draft-")
        df.select(self._schema.names).write.partitionBy(self._partition_by).parquet(
            staging_dir.path
        )
        return staging_dir


class DailyTable(AppendTable):
    """An :class:`AppendTable` partitioned by day first, so each day can be read or expired independently.

    A load is committed one day at a time. Retrying an interrupted load commits the remaining days.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str) -> None:
        super().__init__(spark, path, f"{schema}, {day} DATE", [day])

    def append(self, df: DataFrame, load: LoadId) -> None:
        """Append rows to their day partitions, skipping partitions that already contain this load."""
        staging_dir = self._drafted(df)
        for day in staging_dir.names():
            target = self._root / day / load.folder_name
            if not target.exists():
                (self._root / day).make_folder()
                (staging_dir / day).rename_to(target)
        staging_dir.discard()

    def read_day(self, day: date) -> DataFrame:
        """Read a single day's partition without listing the others."""
        partition_dir = self._root / f"{self._partition_by[0]}={day}"
        if not partition_dir.exists():
            return empty_dataframe(partition_dir.spark, self._schema)
        reader = partition_dir.spark.read.schema(self._schema).option(
            "basePath", self._root.path
        )
        return reader.parquet(partition_dir.path).select(self._schema.names)


@dataclass
class _Snapshot:
    """The data directories of one table version and the last committed load of each writer."""

    number: int = 0
    parts: list[tuple[str, Partition]] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A table that supports atomic partition overwrites.

    Data is never modified in place: each version has a manifest listing its directories. Directories written by
    this instance are deleted ``RETAINED_VERSIONS`` versions after being replaced. The table owner must clean up
    those from earlier runs, which :meth:`unused_folders` lists. Partition values must be dates or plain names.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._versions = self._root / "_versions"
        self._schema = as_struct(schema)
        self._partition_by = list(partition_by)
        self._own: dict[str, ManagedFolder] = {}
        self._own_listing: ManagedFile | None = None
        self._replaced: deque[tuple[int, Callable[[], None]]] = deque()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        paths = [
            self._folder(name, partition)
            for name, partition in self._current().parts
            if partitions is None or partition in partitions
        ]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        df = (
            self._spark.read.schema(self._schema)
            .option("basePath", self._root.path)
            .parquet(*paths)
        )
        return df.select(self._schema.names)

    def partitions(self) -> dict[Partition, list[str]]:
        """Map each current partition to its data directories."""
        partition_dirs: dict[Partition, list[str]] = {}
        for name, partition in self._current().parts:
            partition_dirs.setdefault(partition, []).append(
                self._folder(name, partition)
            )
        return partition_dirs

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._current().number

    def has(self, load: LoadId | None) -> bool:
        """Return whether this load, or a later one from the same writer, has been committed."""
        return (
            load is not None
            and self._current().loads.get(load.writer, -1) >= load.number
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table. Already committed loads are skipped."""
        if self.has(load):
            return
        snapshot = self._current()
        load_dir = ManagedFolder(self._root, "load=v")
        df.select(self._schema.names).write.partitionBy(self._partition_by).parquet(
            load_dir.path
        )
        replaced = {
            part
            for part in snapshot.parts
            if partitions is None or part[1] in partitions
        }
        snapshot.number += 1
        snapshot.parts = [part for part in snapshot.parts if part not in replaced]
        snapshot.parts += [
            (load_dir.name, partition)
            for partition in self._partitions_in(load_dir.name)
        ]
        if load is not None:
            snapshot.loads[load.writer] = load.number
        manifest = ManagedFile(
            self._versions, f"{snapshot.number:012d}.json", json.dumps(asdict(snapshot))
        )

        cleanups = [
            partial(self._own[name].discard, self._relative(p))
            for name, p in replaced
            if name in self._own
        ]
        if self._own_listing is not None:
            cleanups.append(self._own_listing.discard)
        self._replaced.extend((snapshot.number, cleanup) for cleanup in cleanups)
        self._own_listing = manifest
        managed_dirs = {**self._own, load_dir.name: load_dir}
        self._own = {
            name: managed_dirs[name]
            for name, _ in snapshot.parts
            if name in managed_dirs
        }
        self.free_replaced(RETAINED_VERSIONS)

    def append(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Append rows. Already committed loads are skipped."""
        self.replace(df, (), load)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: LoadId | None = None,
    ) -> None:
        """Overwrite only the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        if self.has(load):
            return
        if not self._partition_by or not self._current().parts:
            self.replace(merge_fn(self.read(), updates_df), load=load)
            return
        with cached(updates_df):
            values = (
                updates_df.select(
                    [col(name).cast("string") for name in self._partition_by]
                )
                .dropna()
                .distinct()
            )
            affected_partitions = {tuple(row) for row in values.collect()}
            self.replace(
                merge_fn(self.read(affected_partitions), updates_df),
                affected_partitions,
                load,
            )

    def free_replaced(self, grace_versions: int = 0) -> None:
        """Delete files that this instance wrote and then replaced at least ``grace_versions`` versions ago."""
        while (
            self._replaced
            and self._replaced[0][0] <= self._replaced[-1][0] - grace_versions
        ):
            _, cleanup = self._replaced.popleft()
            cleanup()

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current snapshot, left behind by overwrites or failed writes."""
        names = self._root.names()
        existing_parts = {
            (name, partition)
            for name in names
            for partition in self._partitions_in(name)
        }
        return sorted(
            self._folder(*part) for part in existing_parts - set(self._current().parts)
        )

    def _current(self) -> _Snapshot:
        names = self._versions.names()
        if not names:
            return _Snapshot()
        manifest = json.loads((self._versions / names[-1]).read_text())
        parts = [(name, tuple(partition)) for name, partition in manifest["parts"]]
        return _Snapshot(manifest["number"], parts, manifest["loads"])

    def _relative(self, partition: Partition) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self._partition_by, partition)
        )

    def _folder(self, name: str, partition: Partition) -> str:
        return f"{self._root.path}/{name}/{self._relative(partition)}".rstrip("/")

    def _partitions_in(self, name: str) -> list[Partition]:
        partitions: list[Partition] = [()]
        for _ in self._partition_by:
            partitions = [
                (*parent, entry.partition("=")[2])
                for parent in partitions
                for entry in StoragePath(
                    self._spark, self._folder(name, parent)
                ).names()
            ]
        return partitions


class KeyedTable:
    """A streaming state table, hash-bucketed by key so that each batch rewrites only the affected buckets.

    As with Spark's state stores, the bucket count is fixed to the shuffle partition count at the first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._table = VersionedTable(spark, path, f"{schema}, bucket INT", ["bucket"])
        self._width = StoragePath(spark, path) / "_buckets"
        self._keys = list(keys)
        self.has, self.version = self._table.has, self._table.version

    def bucket(self) -> Column:
        """Return the bucket ID expression. Key column types must match the table schema."""
        num_buckets = int(
            self._width.remembered(
                lambda: str(get_shuffle_partitions(self._width.spark))
            )
        )
        return pmod(F.hash(*self._keys), num_buckets)

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the distinct bucket IDs for the keys in ``df``."""
        return {row[0] for row in df.select(self.bucket()).distinct().collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given buckets."""
        return self._table.read(_buckets_to_partitions(buckets)).drop("bucket")

    def replace(
        self, df: DataFrame, buckets: Collection[int] | None, load: LoadId
    ) -> None:
        """Overwrite the given buckets, or all of them. A ``bucket`` column in ``df`` overrides the key hash."""
        bucketed_df = (
            df if "bucket" in df.columns else df.withColumn("bucket", self.bucket())
        )
        self._table.replace(
            bucketed_df.hint("rebalance", "bucket"),
            _buckets_to_partitions(buckets),
            load,
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: LoadId,
    ) -> None:
        """Overwrite affected buckets with ``merge_fn(existing_df, updates_df)``, skipping already committed loads."""
        if self.has(load):
            return
        if not self.version():
            self.replace(merge_fn(self.read(), updates_df), None, load)
            return
        with cached(updates_df):
            affected_buckets = self.buckets_of(updates_df)
            self.replace(
                merge_fn(self.read(affected_buckets), updates_df),
                affected_buckets,
                load,
            )


def _buckets_to_partitions(buckets: Collection[int] | None) -> set[Partition] | None:
    return None if buckets is None else {(str(bucket),) for bucket in buckets}


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the versioned table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
