"""Directory operations on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark readers skip files and directories whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A path or URI, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, uri: str, parent: Location | None = None):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._parent = parent

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}", self)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri or "/")

    @cached_property
    def _fs(self):
        if self._parent is not None:
            return self._parent._fs
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the absolute, percent-encoded URI, formatted as in `_metadata.file_path`."""
        return (
            self._fs.makeQualified(self._path)
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def unmounted(self) -> str:
        """Return the ASCII URI of an existing path with mounts resolved, for non-Hadoop clients."""
        return self._fs.resolvePath(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_a_file(self) -> bool:
        """Return whether this location, treated as a glob, matches any non-hidden file."""
        statuses = self._fs.globStatus(self._path) or ()
        return any(
            status.isFile()
            and not status.getPath().getName().startswith(HIDDEN_PREFIXES)
            for status in statuses
        )

    def matching_folders(self) -> Iterator[str]:
        """Return the full paths of the directories matching this location, treated as a glob."""
        statuses = self._fs.globStatus(self._path) or ()
        return (
            status.getPath().toString() for status in statuses if status.isDirectory()
        )

    def children(self) -> list[Location]:
        """Return the direct children of this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            self / status.getPath().getName()
            for status in self._fs.listStatus(self._path)
        ]

    def matching(self, pattern: str) -> list[Location]:
        """Return the direct children of this directory whose names match the glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._path) or ()
        return [self / status.getPath().getName() for status in statuses]

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    def move_to(self, target: Location) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_note(self) -> dict | None:
        """Read a small JSON file, returning None if it is missing or truncated."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_note(self, payload: dict) -> None:
        self.write_bytes(json.dumps(payload).encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


class ScratchDirectory(Location):
    """A uniquely named scratch directory. This is the only type of location that can be deleted."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent}/work-{uuid4().hex}", parent)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
