"""File operations using the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystemClient:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match ``pattern``."""
        matches = (
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )
        return sorted(match.getPath().toString() for match in matches)

    def make_folder(self, directory: str) -> str:
        """Create a directory and its parents, and return its fully qualified path."""
        if not self._system.mkdirs(self._path(directory)):
            raise OSError(f"could not create {directory}")
        return self.qualified(directory)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small file to a temporary path, then rename it to ``path`` once complete."""
        stream = self._system.create(self._path(f"{path}.partial"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{path}.partial", path)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch directory that the caller created in this run."""
        self._system.delete(self._path(directory), True)
