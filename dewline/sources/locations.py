"""Path utilities for any file system Spark is configured to use, built on Hadoop's ``FileSystem`` API."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted directory entry names, excluding those Spark treats as hidden."""
        return sorted(self._entries())

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each entry listed by :meth:`names`."""
        return [status.getLen() for status in self._entries().values()]

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. The file must not already exist."""
        staging_path = self.draft()
        stream = self._files.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.rename_to(self)

    def remembered(self, default_factory: Callable[[], str]) -> str:
        """Return the file's contents, initializing it from ``default_factory`` if it does not exist."""
        if not self.exists():
            self.create_text(default_factory())
        return self.read_text()

    def draft(self) -> StoragePath:
        """Return a unique hidden sibling path for staging uncommitted data."""
        return StoragePath(
            self.spark, f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
        )

    def rename_to(self, target: StoragePath) -> None:
        """Rename this staging path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(
                f"{target.path} was written by another job in the meantime"
            )
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _entries(self) -> dict[str, JavaObject]:
        statuses = self._files.listStatus(self._path) if self.exists() else []
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }


class ManagedFile(StoragePath):
    """A small file created by this instance, which can therefore safely delete it."""

    def __init__(self, parent: StoragePath, name: str, text: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{name}")
        self.create_text(text)

    def discard(self) -> None:
        """Delete the file."""
        self._files.delete(self._path, False)


class ManagedFolder(StoragePath):
    """A directory with a unique generated name, so it only contains data written by the current run."""

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def discard(self, subdir: str = "") -> None:
        """Delete a subdirectory written by this run, then the directory itself if no data remains."""
        self._files.delete((self / subdir)._path, True)
        if not self.names():
            self._files.delete(self._path, True)
