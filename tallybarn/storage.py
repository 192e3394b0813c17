"""Hadoop file system operations that Spark's reader and writer do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def mounted_path(self, path: str) -> str | None:
        """Return the local file system path for ``path``, or ``None`` if it is on remote storage."""
        uri = self._files.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def has_files(self, path: str) -> bool:
        """Return whether ``path`` is a file or contains one at any depth."""
        return self._files.listFiles(self._path(path), True).hasNext()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def usage(self, directory: str) -> tuple[int, int]:
        """Return the data file count and total bytes of a Spark output directory."""
        summary = self._files.getContentSummary(self._path(directory))
        return (
            summary.getFileCount() - self.exists(f"{directory}/_SUCCESS"),
            summary.getLength(),
        )

    def list(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_temporary(self, directory: str) -> None:
        """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if it already exists."""
        path = self._path(directory)
        if self._files.exists(path):
            raise FileExistsError(directory)
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)

    def remove_temporary(self, directory: str) -> None:
        """Immediately delete a directory created by :meth:`make_temporary`. Other paths are ignored."""
        path = self._path(directory)
        if self._files.cancelDeleteOnExit(path):
            self._files.delete(path, True)
