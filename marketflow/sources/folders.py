"""Path operations for any Hadoop-compatible file system."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the Hadoop FileSystem API.

    Jobs commit their output by renaming a completed folder into place. Like Spark's own streaming
    checkpoints, they therefore require a file system with atomic renames.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden entries that Spark's readers ignore."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def largest_file_bytes(self) -> int:
        """Return the size in bytes of the largest file in this folder or its subfolders."""
        fs, path = self._resolve()
        listing, max_bytes = fs.listFiles(path, True), 0
        while listing.hasNext():
            max_bytes = max(max_bytes, listing.next().getLen())
        return max_bytes

    def touch(self) -> None:
        """Set this entry's modification time later than that of any previously touched entry."""
        time.sleep(0.001)
        fs, path = self._resolve()
        fs.setTimes(path, time.time_ns() // 10**6, -1)

    def staging(self) -> Folder:
        """Return a unique staging path inside this folder that is hidden from readers."""
        return self / f"_staging-{uuid.uuid4().hex}"

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on uniquely named folders created by this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits. Use only on folders written by this run."""
        fs, path = self._resolve()
        _open_uncached_file_system(
            self.spark.sparkContext, fs.getUri().toString()
        ).deleteOnExit(path)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@cache
def _open_uncached_file_system(context: SparkContext, uri: str):
    """Open a private FileSystem instance that stays open until exit.

    Hadoop deletes ``deleteOnExit`` paths on close, and any caller may close the shared instance.
    """
    jvm = context._jvm
    hadoop_conf = context._jsc.hadoopConfiguration()
    return jvm.org.apache.hadoop.fs.FileSystem.newInstance(
        jvm.java.net.URI(uri), hadoop_conf
    )
