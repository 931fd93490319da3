"""File system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, for clients that don't know the default file system."""
        return self._files.makeQualified(self._path).toString()

    def names(self, subpath: str = ".") -> list[str]:
        """Return the sorted entry names in ``subpath``, or an empty list if it doesn't exist."""
        if not self.holds(subpath):
            return []
        entries = self._files.listStatus(self._to_path(self._path, subpath))
        return sorted(entry.getPath().getName() for entry in entries)

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._to_path(self._path, name))

    def write(self, name: str, content: bytes) -> None:
        with closing(self._files.create(self._to_path(self._path, name))) as file:
            file.write(content)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._to_path(self._path, name))) as file:
            return file.readAllBytes().decode()


class OwnedFolder(Folder):
    """A folder that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._path):
            raise FileExistsError(f"{path} exists already.")
        self._files.mkdirs(self._path)

    def remove(self, subpath: str = ".") -> None:
        self._files.delete(self._to_path(self._path, subpath), True)


class TempFolder(OwnedFolder):
    """A randomly named temporary folder under ``parent``, deleted when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._files.deleteOnExit(self._path)

    def remove(self, subpath: str = ".") -> None:
        super().remove(subpath)
        self._files.cancelDeleteOnExit(self._to_path(self._path, subpath))
