"""Paths on any file system that Spark can access."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession

from loadbay.errors import LoadError


class Location:
    """A file or directory on local disk, HDFS or an object store. Used for metadata I/O only."""

    def __init__(self, spark: SparkSession, uri: str | PathLike) -> None:
        self._spark = spark
        self.uri = str(uri)

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        child = Location(self._spark, f"{self.uri.rstrip('/')}/{name}")
        child._file_system = self._file_system
        return child

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rsplit("/", 1)[-1]

    def local_path(self) -> str | None:
        """Return the local file system path, or None for any other file system."""
        uri = self._file_system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def entries(self) -> list[Location]:
        """List this directory, skipping the hidden names (``_`` or ``.`` prefix) Spark ignores."""
        if not self.exists():
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
        statuses = self._file_system.listStatus(self._path)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            self._java_class("scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        names = (path.rsplit("/", 1)[-1] for path in joined.split("\0") if path)
        return [self / name for name in sorted(names) if not _is_hidden(name)]

    def data_files(self) -> list[Location]:
        return [
            file
            for entry in self.entries()
            for file in (entry.data_files() if entry.is_folder() else [entry])
        ]

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._path)
        return self

    def make_temporary_folder(self) -> Location:
        """Create this directory, which must not exist, and mark it for deletion on JVM exit."""
        self._make_new_folder()
        self._file_system.deleteOnExit(self._path)
        return self

    @contextmanager
    def as_work_folder(self) -> Iterator[Location]:
        """Create this directory, which must not exist, and delete it when the context exits."""
        self._make_new_folder()
        try:
            yield self
        finally:
            self._file_system.delete(self._path, True)

    def move_to(self, destination: Location) -> None:
        if destination.exists() or not self._file_system.rename(
            self._path, destination._path
        ):
            raise LoadError(f"cannot move {self} to {destination}")

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8-sig")

    def write_bytes(self, data: bytes) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def remove_file(self) -> None:
        self._file_system.delete(self._path, False)

    def _make_new_folder(self) -> None:
        if self.exists():
            raise LoadError(f"{self} already exists")
        self.make_folder()

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, name)

    @cached_property
    def _path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
