"""Binary files that tasks stream to and from shared storage (a mount, HDFS or an object store)."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from marketflow.sources.folders import Folder


def create_output_dir(spark: SparkSession, path: str) -> None:
    """Create an output directory. Raise ``FileExistsError`` if it is not empty, to prevent overwrites."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A failed attempt leaves a hidden file that readers ignore, and its retry writes the same
    content under the same name.
    """
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", uri))
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
