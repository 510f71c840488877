"""List directories and read and write small text files on any Hadoop-compatible file system."""

import os
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI such as ``/data/out``, ``hdfs://...`` or ``s3a://...``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is the same for equivalent paths."""
        return self._system.makeQualified(self._path).toString()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._entries(subdir))

    def file_sizes(self, subdir: str = ".") -> list[int]:
        """Return the size in bytes of each data file in this directory or ``subdir``."""
        return [
            status.getLen()
            for status in self._entries(subdir)
            if status.getPath().getName()[0] not in "._"
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._system.create(self._path_type(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if not self._linked(temp_name, name):
                self.publish(temp_name, name)
        finally:
            self._system.delete(self._path_type(self._path, temp_name), False)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a staged file or directory to its final name, raising if the target already exists."""
        target = self._path_type(self._path, name)
        if self._system.exists(target) or not self._system.rename(
            self._path_type(self._path, temp_name), target
        ):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def _linked(self, temp_name: str, name: str) -> bool:
        """Try to hard-link a local file. Unlike a local rename, this raises instead of overwriting the target."""
        uri = self._system.makeQualified(self._path).toUri()
        if uri.getScheme() != "file":
            return False
        try:
            os.link(f"{uri.getPath()}/{temp_name}", f"{uri.getPath()}/{name}")
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def _entries(self, subdir: str) -> list:
        path = self._path_type(self._path, subdir)
        return list(self._system.listStatus(path)) if self._system.exists(path) else []


class OwnFiles:
    """Tracks the paths a run creates and deletes only those, so no argument, setting or stored path can lose data."""

    def __init__(self) -> None:
        self._made: dict[str, SparkSession] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._made))

    def __contains__(self, path: str) -> bool:
        return path in self._made

    def new_folder(self, spark: SparkSession, prefix: str) -> str:
        """Register and return a unique path for this run to write to."""
        path = f"{prefix}{uuid4().hex}"
        self._made[path] = spark
        return path

    def publish_text(
        self, spark: SparkSession, folder: str, name: str, text: str
    ) -> None:
        Folder(spark, folder).publish_text(name, text)
        self._made[f"{folder}/{name}"] = spark

    def hand_over(self, new_owner: "OwnFiles") -> None:
        new_owner._made |= self._made
        self._made = {}

    def remove(self, path: str, inside: str | None = None) -> None:
        """Delete a path created by this run, or only its direct child named ``inside``."""
        if (
            path not in self._made
            or inside is not None
            and ("/" in inside or not inside.strip("."))
        ):
            raise PermissionError(f"{path} was not made by this run")
        folder = Folder(self._made[path], path)
        folder._system.delete(
            folder._path_type(folder._path, inside) if inside else folder._path, True
        )
        if inside is None:
            del self._made[path]
