"""File system helpers for any storage Spark is configured for (HDFS, object store, local disk)."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_of(str(path))
        self._storage = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._storage.makeQualified(hadoop_path).toString()

    def exists(self, name: str) -> bool:
        return self._storage.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return (
            self.exists(name)
            and self._storage.getFileStatus(self._locate(name)).isFile()
        )

    def size(self, name: str) -> int:
        """Return the size of a file or folder in bytes."""
        return self._storage.getContentSummary(self._locate(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every path that matches a glob."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the maximum of ``names(pattern)`` without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        return self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        target = self._locate(name)
        temp_path = self._locate(f"{name}.{uuid4().hex}.tmp")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._storage.exists(target) and self._storage.rename(temp_path, target):
            return True
        self._storage.delete(temp_path, False)
        if not self._storage.exists(target):
            raise OSError(f"could not create {self.path}/{name}")
        return False

    def move(self, name: str, destination: "Folder") -> None:
        """Move a file or folder into ``destination``, where its name must not already exist."""
        self._storage.mkdirs(self._path_of(destination.path))
        source = self._locate(name)
        target = destination._locate(name)
        if destination.exists(name) or not self._storage.rename(source, target):
            raise OSError(f"could not move {self.path}/{name} to {destination.path}")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        subfolder = self._locate(name)
        self._storage.mkdirs(subfolder)
        self._storage.deleteOnExit(subfolder)
        return f"{self.path}/{name}"

    @contextmanager
    def working_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield a ``temporary_subfolder`` and delete it when the context exits."""
        subfolder = self.temporary_subfolder(prefix)
        try:
            yield subfolder
        finally:
            self._storage.delete(self._path_of(subfolder), True)

    def _locate(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._storage.globStatus(self._locate(pattern)) or []
