"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's shared file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    def names(self) -> list[str]:
        """List the names of direct children, or return an empty list if the directory is missing."""
        if not self._fs.exists(self._path):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f"_{uuid4().hex}.unfinished")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.contains(name) or not self._fs.rename(
            temp_path, self._new_path(self._path, name)
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def child_for_application(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_path(self._path, f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def child_for_block(self, prefix: str) -> Iterator[str]:
        """Yield a temporary subdirectory that is deleted recursively when the context exits."""
        temp_dir = self._new_path(self._path, f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)
