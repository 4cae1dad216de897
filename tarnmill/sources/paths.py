"""Read and write small metadata files on any file system Spark is configured for."""

from bisect import bisect_left
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._path_class(location)
        self.filesystem = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def url(self) -> str:
        """The fully qualified URL, including the scheme."""
        return self.filesystem.makeQualified(self.path).toString()

    def names(self) -> list[str]:
        """Return the names of this directory's entries in ascending order."""
        entries = self.filesystem.listStatus(self.path)
        return sorted(entry.getPath().getName() for entry in entries)

    def child(self, name: str) -> "SharedPath":
        child = copy(self)
        child.path = self._path_class(self.path, name)
        return child

    def exists(self) -> bool:
        return self.filesystem.exists(self.path)

    def rename(self, target: "SharedPath") -> None:
        if not self.filesystem.rename(self.path, target.path):
            raise OSError(f"{self.url} could not be renamed to {target.url}")

    def read_text(self) -> str:
        stream = self.filesystem.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with `text`. The file must not already exist."""
        temp_path = self._path_class(self.path.getParent(), f".{uuid4().hex}")
        stream = self.filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self.filesystem.rename(temp_path, self.path):
            raise FileExistsError(self.url)


class AppendOnlyLog:
    """A directory of small, immutable text entries numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = SharedPath(spark, location)

    def last(self) -> int:
        """Return the last entry number, or 0. Uses binary search, as listing a long log is slow."""
        upper_bound = 1
        while self._note(upper_bound).exists():
            upper_bound *= 2
        candidates = range(1, upper_bound)
        return bisect_left(
            candidates, True, upper_bound // 2, key=lambda n: not self._note(n).exists()
        )

    def read(self, entry_no: int) -> str:
        return self._note(entry_no).read_text()

    def write(self, entry_no: int, text: str) -> None:
        self._note(entry_no).create_text(text)

    def _note(self, entry_no: int) -> SharedPath:
        return self._folder.child(f"{entry_no:010d}")
