"""Small-file I/O and directory listings on the file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
