"""Metadata file I/O and directory listings on any Hadoop-compatible file system."""

from collections.abc import Iterable
from hashlib import blake2b
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._uri = getattr(spark._jvm, "java.net.URI")
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, relative_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{relative_path}"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching base name, if any, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def has_data(self, relative_path: str) -> bool:
        """Return whether the path is or contains a non-empty file, stopping at the first match."""
        files = self._fs.listFiles(self._resolve(relative_path), True)
        while files.hasNext():
            if files.next().getLen():
                return True
        return False

    def file_stamps(self, uris: Iterable[str]) -> dict[str, str]:
        """Return the paths of Spark-listed files, keyed by a hash of path, size and mtime."""
        paths = (self._hadoop_path(self._uri(uri)) for uri in uris)
        paths_by_fingerprint = {}
        for status in map(self._fs.getFileStatus, paths):
            path = status.getPath().toString()
            signature = f"{path}:{status.getLen()}:{status.getModificationTime()}"
            paths_by_fingerprint[
                blake2b(signature.encode(), digest_size=12).hexdigest()
            ] = path
        return paths_by_fingerprint

    def stamp(self, relative_path: str) -> str:
        """Return a fingerprint (file count, size, mtime) to detect file or directory changes."""
        path = self._resolve(relative_path)
        summary = self._fs.getContentSummary(path)
        modified_at = self._fs.getFileStatus(path).getModificationTime()
        return f"{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Atomically create a UTF-8 text file. See `publish_bytes`."""
        self.publish_bytes(relative_path, text.encode())

    def publish_bytes(self, relative_path: str, contents: bytes) -> None:
        """Atomically create a file by renaming a temporary file. The target must not exist."""
        target_path = self._resolve(relative_path)
        temp_path = self._resolve(f"{relative_path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(contents))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{self.path(relative_path)} was written by another job"
            )

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._resolve(pattern)) or []

    def _resolve(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))
