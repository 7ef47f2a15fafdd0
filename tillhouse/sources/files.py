"""File system utilities for local, HDFS and object store paths."""

from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed via the session's Hadoop configuration. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI."""
        return self._fs.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._root)

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._resolve(name))

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """List the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        depth = pattern.count("/") + 1
        files = (status for status in self._glob(pattern) if status.isFile())
        return {
            "/".join(f.getPath().toString().split("/")[-depth:]): f.getLen()
            for f in files
        }

    def last_name(self, pattern: str) -> str | None:
        """Return the basename of the last glob match in sort order, without fetching the others."""
        sorted_statuses = self._glob(pattern)
        return (
            sorted_statuses[len(sorted_statuses) - 1].getPath().getName()
            if len(sorted_statuses)
            else None
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Write a small file atomically, without overwriting an existing file."""
        temp_name = f"{name}.{uuid4().hex}.pending"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._resolve(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._resolve(temp_name), target
        ):
            self._fs.delete(self._resolve(temp_name), False)
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder without overwriting, creating parent folders as needed."""
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._resolve(name), target):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._resolve(pattern)) or []


class TemporaryFolder(Folder):
    """A folder with a unique random name. This is the only kind of folder that is ever deleted.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._fs.delete(self._root, True)

    def free(self, name: str = "") -> int:
        """Delete a subfolder, or the whole folder if `name` is omitted; return the bytes freed."""
        if not self.exists(name):
            return 0
        size = self._fs.getContentSummary(self._resolve(name)).getLength()
        self._fs.delete(self._resolve(name), True)
        return size

    def remove_on_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._root)
