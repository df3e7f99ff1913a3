"""Directories with atomic commits on any Hadoop-compatible file system.

A batch, table version or model is written to a hidden staging directory, then renamed into place.
Nothing is overwritten, so a failed job does not affect readers. Like a Structured Streaming
checkpoint, this requires a file system with atomic rename.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip names that begin with an underscore.
_STAGING_DIR = "_drafts"


class Folder:
    """A file system path, accessed with a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self._hadoop_path.getParent().toString() or ".")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of the files at or below this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def file_count(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getFileCount()

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that begin with ``prefix``."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def new_child(self, prefix: str) -> Folder:
        """Return a unique child path without creating it."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child._made_here = True
        return child

    def temporary_child(self, prefix: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self.new_child(prefix).create()
        child._file_system.deleteOnExit(child._hadoop_path)
        return child

    def move_to(self, target: Folder) -> None:
        """Rename this directory to ``target``, which must not exist."""
        target.parent.create()
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If a concurrent writer created the target first, Hadoop moved this directory inside it.
        if (target / self.name).exists():
            (target / self.name).move_to(self)
            raise FileExistsError(target.path)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a hidden staging path; on success, rename it to this path, which must not exist."""
        if self.exists():
            raise FileExistsError(self.path)
        staging_dir = (self.parent / _STAGING_DIR).new_child("draft")
        try:
            yield staging_dir
            staging_dir.move_to(self)
        except Exception:
            staging_dir.discard()
            raise
        self._made_here = True

    def discard(self) -> None:
        """Delete the directory; raise ``PermissionError`` unless this instance created it."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        self._file_system.delete(self._hadoop_path, True)

    def read_json(self, name: str) -> Any:
        with closing(self._file_system.open((self / name)._hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to the new file ``name`` in this directory."""
        with closing(
            self._file_system.create((self / name)._hadoop_path, False)
        ) as stream:
            stream.write(content)

    def remember(self, compute_value: Callable[[], Any]) -> Any:
        """Return the value persisted in this directory, computing and storing it on first use."""
        if not self.exists():
            with self.draft() as staging_dir:
                staging_dir.write_json("value.json", compute_value())
        return self.read_json("value.json")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
