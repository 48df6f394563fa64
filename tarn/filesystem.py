"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the entry names in a small directory, or an empty list if it does not exist."""
        statuses = (
            self._hadoop.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [status.getPath().getName() for status in statuses]

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._hadoop.open(self._path(path))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def copy(self, path: str, new_path: str) -> None:
        """Copy a file or directory."""
        source = (self._hadoop, self._path(path))
        target = (self._hadoop, self._path(new_path))
        self._file_util.copy(*source, *target, False, self._hadoop.getConf())

    def move(self, path: str, new_path: str) -> None:
        """Move a directory written by this run to its final path."""
        if not self._hadoop.rename(self._path(path), self._path(new_path)):
            raise OSError(f"could not move {path} to {new_path}")

    def create(self, path: str, content: bytes) -> None:
        """Write a new small file."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> bool:
        """Create a small text file atomically via rename. Return False if it already exists."""
        final_path = self._path(f"{directory}/{name}")
        if self._hadoop.exists(final_path):
            return False
        temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
        self.create(temp_path, text.encode())
        return self._hadoop.rename(self._path(temp_path), final_path)

    def delete(self, path: str) -> None:
        """Delete a file or directory. Callers must only pass paths they wrote in this run."""
        self._hadoop.delete(self._path(path), True)
