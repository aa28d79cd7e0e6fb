"""File operations needed for commits, on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def open_storage(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.uri`` (not percent-encoded) to a file system and path for Spark tasks."""
    scheme, host, path = re.fullmatch(r"(?s)([^:]+):(?://([^/]*))?(.*)", uri).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )


class Folder:
    """A directory on cluster storage, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path_class(self._root, name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._path_class(self._root, name))

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries the caller has just created."""
        self._fs.delete(self._path_class(self._root, name), True)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_class(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_path = self._path_class(self._root, f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path_class(self._root, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by someone else"
            )

    def publish_next(self, text: str) -> int:
        """Write a text file named with the next sequence number, and return that number."""
        sequence_number = int((self.last_name("*.txt") or "0").removesuffix(".txt")) + 1
        self.publish_text(f"{sequence_number:012d}.txt", text)
        return sequence_number

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._path_class(self._root, pattern)) or []
