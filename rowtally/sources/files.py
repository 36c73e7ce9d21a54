"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same way on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        fs, path = self._resolve()
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        fs, path = self._resolve()
        temp_path = path.suffix(".partial")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.path)

    def new_folder_until_exit(self) -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder()
        fs, path = temp_dir._resolve()
        fs.deleteOnExit(path)
        return temp_dir

    @contextmanager
    def new_folder_for_block(self) -> Iterator["Location"]:
        """Create a temporary subdirectory that is deleted when the `with` block exits."""
        temp_dir = self._new_folder()
        fs, path = temp_dir._resolve()
        try:
            yield temp_dir
        finally:
            fs.delete(path, True)

    def _new_folder(self) -> "Location":
        temp_dir = self / f"scratch-{uuid.uuid4().hex}"
        fs, path = temp_dir._resolve()
        if fs.exists(path) or not fs.mkdirs(path):
            raise FileExistsError(temp_dir.path)
        return temp_dir

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)

    def _resolve(self):
        path = self._class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
