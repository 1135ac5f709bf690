"""Paths on any file system accessible to the Spark session."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tableferry.errors import LoadError


def generate_unique_name(prefix: str) -> str:
    """Return a unique name starting with ``prefix``, valid for a directory, table or database."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class SharedPath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: object):
        self._text = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_mounted = self._system.getUri().getScheme() == "file"

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: object) -> SharedPath:
        return self._at(f"{self._text}/{name}")

    @property
    def parent(self) -> SharedPath:
        return self._at(self._text.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    @property
    def mounted(self) -> Path | None:
        """The local file system path, or None on a distributed file system."""
        if not self._is_mounted:
            return None
        return Path(self._system.pathToFile(self._hadoop_path).getPath())

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """List this directory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create this file atomically, or return False if it already exists."""
        if local_path := self.mounted:
            return _create_via_hard_link(local_path, text)
        temp_path = self.parent / generate_unique_name(".draft")
        stream = self._system.create(temp_path._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = temp_path._rename(self)
        if not created:
            self._system.delete(temp_path._hadoop_path, False)
        return created

    def move_to(self, destination: SharedPath) -> None:
        """Rename this file or directory to a path that does not exist yet."""
        destination.parent.make_folder()
        if not self._rename(destination):
            raise LoadError("write_conflict", f"cannot move {self} to {destination}")

    @contextmanager
    def draft_folder(self) -> Iterator[SharedPath]:
        """Yield a new hidden staging subdirectory, and delete it if the block succeeds.

        It is kept after an error, because recovery may still need its contents.
        """
        staging_dir = self / generate_unique_name("_draft")
        yield staging_dir
        self._system.delete(staging_dir._hadoop_path, True)

    @property
    def _hadoop_path(self):
        return self._path_class(self._text)

    def _at(self, path: str) -> SharedPath:
        clone = copy.copy(self)
        clone._text = path
        return clone

    def _rename(self, destination: SharedPath) -> bool:
        is_available = not destination.exists()
        return is_available and self._system.rename(
            self._hadoop_path, destination._hadoop_path
        )


def _create_via_hard_link(path: Path, text: str) -> bool:
    """Create a file atomically with a hard link, which, unlike a local rename, never overwrites."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(generate_unique_name(".draft"))
    temp_path.write_text(text, encoding="utf-8")
    try:
        path.hardlink_to(temp_path)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True
