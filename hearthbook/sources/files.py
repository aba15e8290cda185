"""File system utilities built on the session's Hadoop FileSystem API."""

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration (HDFS, ABFS, local, etc.)."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._name = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._name)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, such as one returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._name

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self._name}/{child}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the session's working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def names(self, pattern: str) -> list[str]:
        """List the names of children that match a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus((self / pattern)._path) or []
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to_new(self, target: "Location") -> bool:
        """Atomically rename this directory to ``target``. Return False if the target exists or the rename fails.

        If the target is created concurrently, Hadoop moves the directory *into* it. The final check detects this.
        """
        if target.exists() or not self._fs.rename(self._path, target._path):
            return False
        return not (target / self.name).exists()

    def create_temporary(self, prefix: str) -> tuple["Location", Callable[[], None]]:
        """Create a uniquely named subdirectory that is deleted when the application exits.

        Returns the directory and a cleanup function that deletes it earlier.
        """
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)

        def cleanup() -> None:
            self._fs.delete(temp_dir._path, True)
            self._fs.cancelDeleteOnExit(temp_dir._path)

        return temp_dir, cleanup
