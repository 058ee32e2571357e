"""File listing and small-file I/O on the cluster's configured file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

REPLACED = "_replaced"


class Folder:
    """A directory on HDFS, an object store or local disk. Paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, relative_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._at(relative_path))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._at(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._at(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, relative_path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{relative_path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        with closing(self._files.create(self._at(temp_path))) as stream:
            stream.write(text.encode())
        self.move(temp_path, relative_path)

    def make_folder(self, relative_path: str) -> None:
        """Create an empty directory."""
        self._files.mkdirs(self._at(relative_path))

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield the name of a temporary directory that is ignored by readers and deleted on exit."""
        temp_name = f"_temporary-{uuid4().hex}"
        try:
            yield temp_name
        finally:
            self._files.delete(self._at(temp_name), True)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        destination = self._at(target)
        self._files.mkdirs(destination.getParent())
        if self.exists(target) or not self._files.rename(self._at(source), destination):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def archive(self, relative_path: str) -> None:
        """Move a file or directory, if it exists, into ``_replaced/<day>``.

        Spark readers ignore that directory, and the library never deletes anything from it.
        """
        if self.exists(relative_path):
            timestamp = f"{datetime.now(UTC):%Y-%m-%d/%H%M%S%f}"
            self.move(
                relative_path,
                f"{REPLACED}/{timestamp}-{relative_path.replace('/', '.')}",
            )

    def replace(self, target: str, source: str) -> None:
        """Archive ``target`` and replace it with ``source``. Retry if interrupted by a crash."""
        self.archive(target)
        self.move(source, target)

    def _at(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))
