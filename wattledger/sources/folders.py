"""Lightweight metadata operations on any Hadoop-compatible file system."""

import hashlib
import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._path(path)).toString()

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        return self._files.globStatus(self._path(f"{escaped_path}/{pattern}")) or []

    def _relative(self, status) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._relative(status) for status in self._matches(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return self._relative(matches[len(matches) - 1]) if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write to a temporary file and rename it so readers never see partial content. Raise if `name` exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(f"{self.path}/{temp_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder within this folder. Raise if the target already exists."""
        target = self._path(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(f"{self.path}/{name}"), target
        ):
            raise FileExistsError(
                f"Another writer has published {self.path}/{new_name}"
            )

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._path(self.path)).getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files under the path are added, removed or rewritten."""
        path = self._path(self.path)
        if not self._files.exists(path):
            return "absent"
        listing = self._files.listFiles(path, True)
        file_metadata = []
        while listing.hasNext():
            status = listing.next()
            file_metadata.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def delete(self) -> None:
        self._files.delete(self._path(self.path), True)
