"""Directory and small-file operations on any file system the Spark session can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A path on any Hadoop file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def uri(self) -> str:
        """Return the fully qualified URI, as required by other clients of the same storage."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def create_with_text(self, text: str) -> None:
        self.create_with_bytes(text.encode())

    def create_with_bytes(self, content: bytes) -> None:
        """Create this file atomically: readers see either the full content or no file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._text)

    def new_temporary_folder(self, prefix: str, until_exit: bool = True) -> StoragePath:
        """Create a uniquely named subdirectory, by default deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(temp_dir._path)
        if until_exit:
            self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def folder_for_a_while(self, prefix: str) -> Iterator[StoragePath]:
        """Create a uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self.new_temporary_folder(prefix, until_exit=False)
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._path, True)
