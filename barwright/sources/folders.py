"""File operations that Spark's readers and writers lack, for any file system Spark supports."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def new_run_path(parent: str, name: str) -> str:
    """Return a unique output path for a run. Paths of successive runs sort chronologically."""
    return f"{str(parent).rstrip('/')}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, self._hadoop_path.getParent().toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list["Location"]:
        """List this directory's entries sorted by name; empty if the directory does not exist."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return [self / name for name in names]

    def glob(self, pattern: str) -> list["Location"]:
        """List the paths under this directory that match a glob pattern such as ``*/_SUCCESS``."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [Location(self.spark, status.getPath().toString()) for status in matches]

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        self._file_system.createNewFile(self._hadoop_path)

    def write_json(self, document: Mapping[str, Any]) -> None:
        """Write a small JSON document, such as model parameters or job metrics."""
        with closing(self._file_system.create(self._hadoop_path)) as file:
            file.write(json.dumps(document, indent=2).encode())

    def read_json(self) -> dict[str, Any]:
        """Read a document written by :meth:`write_json`."""
        with closing(self._file_system.open(self._hadoop_path)) as file:
            return json.loads(file.readAllBytes())

    def move_to(self, target: "Location") -> None:
        """Rename a file or directory."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def move_into(self, target: "Location") -> None:
        """Move this directory's contents into ``target``, creating it if needed."""
        if target.exists():
            for entry in self.children():
                entry.move_to(target / entry.name)
        else:
            target.parent.make_folder()
            self.move_to(target)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory, recursively."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    @contextmanager
    def working_folder(self) -> Iterator["Location"]:
        """Yield a unique temporary subdirectory, which is deleted on success and kept on failure."""
        temp_dir = self / uuid.uuid4().hex
        temp_dir.make_folder()
        yield temp_dir
        self._file_system.delete(temp_dir._hadoop_path, True)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
