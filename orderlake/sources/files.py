"""File system operations for stores, on whichever Hadoop-compatible file system Spark is using."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path``, for which PySpark has no public API."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def qualified(self) -> str:
        """Return the fully qualified URI, which is the same for equivalent paths."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        fs, glob_path = (self / pattern)._resolve()
        return fs.globStatus(glob_path) or ()

    def has(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def glob(self, pattern: str) -> list["Location"]:
        """Return the sorted glob matches under this path; empty if it is not a directory."""
        paths = sorted(status.getPath().toString() for status in self._matches(pattern))
        return [Location(self.spark, path) for path in paths]

    def touch(self) -> None:
        """Create an empty file at this path."""
        fs, path = self._resolve()
        fs.create(path).close()

    def _new_folder(self, prefix: str) -> "Location":
        directory = self / f"{prefix}{uuid4().hex}"
        fs, path = directory._resolve()
        fs.mkdirs(path)
        return directory

    def temporary(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        directory = self._new_folder(prefix)
        fs, path = directory._resolve()
        fs.deleteOnExit(path)
        return directory

    @contextmanager
    def scratch(self, prefix: str) -> Iterator["Location"]:
        """Yield a new, uniquely named subdirectory and delete it if the block succeeds.

        On failure it is left in place so the next run can find it.
        """
        directory = self._new_folder(prefix)
        yield directory
        fs, path = directory._resolve()
        fs.delete(path, True)
