"""Directory operations via the Hadoop FileSystem API, so paths resolve as they do for Spark's readers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(str(path)).getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(self._path(str(path))).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def create(self) -> None:
        self._fs.mkdirs(self._path(self.uri))

    def names(self, subdir: str) -> list[str]:
        """List a subdirectory's entries in sorted order, skipping hidden and marker files. Empty if it is missing."""
        path = self._path(self / subdir)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising `FileExistsError` instead of overwriting."""
        target_path = self._path(self / name)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self / name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subdirectory and delete it on exit."""
        folder = Folder(self.spark, self / f"{prefix}-{uuid.uuid4().hex}")
        folder.create()
        try:
            yield folder
        finally:
            folder.discard()

    def discard(self) -> None:
        """Recursively delete this directory. Use only on working directories named and created by the current run."""
        self._fs.delete(self._path(self.uri), True)
