"""Paths on any file system that Spark supports, and small JSON records stored there."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed via the Hadoop FileSystem API, so HDFS and object stores work like local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        child._file_system = self._file_system
        return child

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0] or ".")

    def absolute(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path, which may be a glob pattern, matches anything."""
        return bool(self._file_system.globStatus(self._hadoop_path))

    def subfolders(self) -> list[Location]:
        """List subfolders sorted by name, excluding those that Spark treats as hidden."""
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def matches(self, pattern: str, last_n: int | None = None) -> list[Location]:
        """List entries matching a glob pattern in name order, optionally only the ``last_n``."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or ()
        count = len(statuses)
        start = 0 if last_n is None else max(0, count - last_n)
        return [
            self / statuses[index].getPath().getName() for index in range(start, count)
        ]

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> Location:
        """Create this folder if it does not exist, and return it."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def make_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        self._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    def remove_temporary_folder(self) -> None:
        """Immediately delete a folder created by :meth:`make_temporary_folder`. No-op for any other path."""
        if self._file_system.cancelDeleteOnExit(self._hadoop_path):
            self._file_system.delete(self._hadoop_path, True)

    def move_to(self, target: Location) -> None:
        target.parent.make_folder()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create or replace the file by writing a hidden temporary file and renaming it."""
        jvm = self.spark._jvm
        temp_file = self.parent / f".{self.name}.draft"
        stream = self._file_system.create(temp_file._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists():
            temp_file.move_to(self)
            return
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        context.rename(temp_file._hadoop_path, self._hadoop_path, options)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class JsonRecordFile:
    """A small JSON object in a file, read and written without running a Spark job."""

    def __init__(self, file: Location) -> None:
        self.file = file

    def read(self) -> dict[str, Any]:
        """Return the parsed object, or an empty dict if the file does not exist."""
        return json.loads(self.file.read_text()) if self.file.exists() else {}

    def write(self, content: dict[str, Any]) -> None:
        self.file.write_text(json.dumps(content))


def unique_name() -> str:
    """Generate a unique folder name ending in the current UTC timestamp."""
    return f"{uuid.uuid4().hex[:12]}-{datetime.now(UTC):%Y%m%dT%H%M%S}"
