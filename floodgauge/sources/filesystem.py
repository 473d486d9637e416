"""File and directory operations on any Spark-accessible storage, via the Hadoop FileSystem API."""

from __future__ import annotations

import copy
import uuid
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system. Join path segments with ``/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute_path(self) -> str:
        """Return the absolute path within the file system, without a URI scheme."""
        return self._system.makeQualified(self._handle).toUri().getPath()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._handle)

    def require(self, description: str) -> str:
        """Return the path, which may be a glob; raise ``FileNotFoundError`` if nothing matches."""
        if not self._system.globStatus(self._handle):
            raise FileNotFoundError(f"{description} not found: {self.path}")
        return self.path

    def replaceable(self, extension: str) -> str:
        """Return the path, or raise if it has visible entries other than ``part-*.<extension>``.

        Spark's overwrite mode deletes everything at the target path, so without this check a
        mistyped output path could delete the input.
        """
        unexpected = [
            name
            for name in self.names()
            if not fnmatchcase(name, f"part-*.{extension}")
        ]
        if unexpected:
            raise FileExistsError(
                f"refusing to replace {self.path}: it holds {unexpected[0]!r}"
            )
        return self.path

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, column: str) -> list[int]:
        """Return the sorted partition values of the ``column=N`` entries in this directory."""
        prefix = f"{column}="
        return sorted(
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def make_folder(self) -> Location:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._handle)
        return self

    def publish_as(self, target: Location) -> None:
        """Atomically rename this fully written file or directory. ``target`` must not exist."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise FileExistsError(f"cannot publish {self.path} as {target.path}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file to this directory."""
        staging_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(staging_file._handle)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.publish_as(self / name)


class OwnedFolder(Location):
    """A newly created, uniquely named directory: the only kind of path this package deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, f"{parent.path.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self.make_folder()

    def subfolder(self, name: str) -> OwnedFolder:
        """Return an existing subdirectory as an ``OwnedFolder`` of the same writer."""
        owned_dir, child = copy.copy(self), self / name
        owned_dir.path, owned_dir._handle = child.path, child._handle
        return owned_dir

    def publish_as(self, target: Location) -> None:
        """Rename the fully written directory to ``target`` and keep ownership at the new path."""
        super().publish_as(target)
        self.path, self._handle = target.path, target._handle

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> OwnedFolder:
        """Mark the directory for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._handle)
        return self
