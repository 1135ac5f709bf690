"""Executor-side file I/O through PyArrow, for formats that Spark has no writer for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tableferry.paths import SharedPath

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, path: object) -> SharedPath:
    """Create a job's output folder, raising if it already exists so nothing is overwritten."""
    folder = SharedPath(spark, path)
    if folder.exists():
        raise FileExistsError(f"{folder} exists already")
    folder.make_folder()
    return folder


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing to a temporary file and renaming it on success.

    A lost executor leaves only a hidden temporary file, and the task retry starts from scratch.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))
