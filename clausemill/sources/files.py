"""Small-file I/O and listings on any file system that Spark can read."""

import uuid
from functools import partial

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._at("").getFileSystem(self._settings)

    def uri(self) -> str:
        return self._system.makeQualified(self._at("")).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path, in the format used by Spark's file readers."""
        return self._system.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def count(self, pattern: str) -> int:
        return len(self._system.globStatus(self._at(pattern)) or ())

    def row_groups(self, pattern: str) -> int:
        """Count the row groups in the matching Parquet files. A row group cannot be split across tasks."""
        total = 0
        for status in self._system.globStatus(self._at(pattern)) or ():
            file = self._java(
                "org.apache.parquet.hadoop.util.HadoopInputFile"
            ).fromStatus(status, self._settings)
            reader = self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
                file
            )
            try:
                total += reader.getRowGroups().size()
            finally:
                reader.close()
        return total

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        matches = self._system.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.path}/{name} was written by another job in the meantime."
            )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
