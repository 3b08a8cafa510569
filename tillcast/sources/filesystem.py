"""Small-file operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File metadata: relative path, full path, URI, modification time in milliseconds and size in bytes."""

    name: str
    path: str
    uri: str
    modified: int
    size: int


class Folder:
    """A handle to a folder that may not exist yet. Its methods never overwrite or delete files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.has(""):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(""))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def files(self) -> Iterator[FileInfo]:
        """Recursively yield metadata for every file in this folder."""
        root = self._files.makeQualified(self._at("")).toString()
        statuses = self._files.listFiles(self._at(""), True)
        while statuses.hasNext():
            status = statuses.next()
            path = status.getPath().toString()
            uri = self._hadoop_path(path).toUri().toString()
            yield FileInfo(
                path.removeprefix(root).lstrip("/"),
                path,
                uri,
                status.getModificationTime(),
                status.getLen(),
            )

    def claim(self, name: str) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._files.createNewFile(self._at(name))

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically by writing to a hidden temporary file and renaming it."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._at(name)):
            raise OSError(f"Could not write {self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
