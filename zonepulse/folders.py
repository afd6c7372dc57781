"""Directory operations using the Hadoop FileSystem API (local, HDFS or object storage)."""

import re
import time
import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._location = self._java("hadoop.fs.Path")(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.{class_name}")

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._location)

    def holds(self, name: str) -> bool:
        """Return whether the directory has a direct child with this name."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self.exists():
            self._files.mkdirs(self._location)

    def add_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 text file, raising an error if it already exists."""
        output_stream = self._files.create(self._location.suffix(f"/{name}"), False)
        try:
            output_stream.write(text.encode())
        finally:
            output_stream.close()

    def date_files_by_name(self, pattern: str) -> None:
        """Set increasing modification times on matching files in name order, starting from the current time."""
        paths = [
            status.getPath()
            for status in self._files.globStatus(self._location.suffix(f"/{pattern}"))
        ]
        for mtime_ms, path in enumerate(
            sorted(paths, key=str), start=time.time_ns() // 1_000_000
        ):
            self._files.setTimes(path, mtime_ms, -1)

    def modified_at_ms(self) -> int:
        return self._files.getFileStatus(self._location).getModificationTime()

    def partition_values(self, column: str) -> list[str]:
        """Return the values of top-level ``column=value`` partitions, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as a single "{path,path}" string to avoid Py4J calls for each entry.
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = self._java("commons.lang3.ArrayUtils").toString(paths)
        return re.findall(rf"/{column}=([^/,]*)(?:,|}}$)", listing)


class TemporaryFolder(Folder):
    """A temporary directory with a unique random name, so cleanup only deletes this run's files."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._location)
