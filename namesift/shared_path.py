"""Lightweight driver-side file operations on any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path whose string form is the fully qualified URI."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def location(self) -> str:
        """Return the URI with ViewFS mounts resolved, for tasks that bypass Hadoop."""
        if self._path.toUri().getScheme() != "viewfs":
            return str(self)
        ancestor = self._path
        while not self._system.exists(ancestor):
            ancestor = ancestor.getParent()
        relative_path = str(self).removeprefix(ancestor.toString())
        return self._system.resolvePath(ancestor).toString() + relative_path

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*", last: int | None = None) -> list[str]:
        """List the sorted entry names matching a glob pattern, optionally only the ``last`` N."""
        matches = self._system.globStatus((self / pattern)._path) or ()
        start = 0 if last is None else max(len(matches) - last, 0)
        return [
            matches[index].getPath().getName() for index in range(start, len(matches))
        ]

    def make_folder(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Fail if the path exists."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the path recursively. Only use on paths the caller created in this run."""
        self._system.delete(self._path, True)

    def move_to(self, target: SharedPath) -> None:
        """Rename the file to ``target``, whose parent directory must exist."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read the entire contents of a small file as text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        """Create the file atomically by writing ``text`` to a temporary file and renaming it."""
        temp_path = (
            SharedPath(self._spark, self._path.getParent())
            / f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)


def fail_if_exists(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, before any expensive work is done."""
    if SharedPath(spark, path).exists():
        raise FileExistsError(f"the output folder {path} already exists")
