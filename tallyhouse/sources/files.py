"""File system operations not covered by Spark's readers and writers."""

from __future__ import annotations

import posixpath
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing; `modified` is in milliseconds since the Unix epoch."""

    name: str
    is_folder: bool
    size: int
    modified: int


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem for a location: HDFS, object store or local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        if self._system.getUri().getScheme() == "file":
            # Skip checksum sidecar files, which make a file unreadable after a manual edit.
            self._system = self._system.getRawFileSystem()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def entries(self, path: str) -> list[FileEntry]:
        """List a directory, sorted by name, excluding the hidden files that Spark also ignores."""
        if not self.exists(path):
            return []
        return sorted(
            FileEntry(
                name,
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._system.listStatus(self._path(path))
            if not (name := status.getPath().getName()).startswith(("_", "."))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(path).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file using `create_bytes`."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Raise `FileExistsError` if it already exists."""
        temp_path = posixpath.join(posixpath.dirname(path), f"_{uuid4().hex}")
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.rename(temp_path, path):
            self.remove_own(temp_path)
            raise FileExistsError(f"{path} was written by another job in the meantime")

    def rename(self, path: str, target: str) -> bool:
        """Rename a file or directory unless `target` exists, and return whether it succeeded."""
        return not self.exists(target) and self._system.rename(
            self._path(path), self._path(target)
        )

    def copy_over(self, source: str, target: str) -> None:
        """Copy a file from any file system to `target`, overwriting any existing file."""
        source_path = self._path(source)
        reader = source_path.getFileSystem(self._system.getConf()).open(source_path)
        try:
            writer = self._system.create(self._path(target), True)
            try:
                reader.transferTo(writer)
            finally:
                writer.close()
        finally:
            reader.close()

    def remove_own(self, path: str) -> None:
        """Recursively delete `path`. Use only for uniquely named paths the caller just wrote."""
        self._system.delete(self._path(path), True)
