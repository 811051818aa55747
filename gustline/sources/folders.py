"""File and directory utilities for any file system configured in Spark."""

from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names of this directory's direct children that match a glob pattern."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return sorted(
            entry.getPath().getName()
            for entry in file_system.listStatus(path, glob_filter)
        )

    def lines_with(self, text: str) -> list[str]:
        """Return the lines of this UTF-8 file that contain `text`, without keeping other lines in memory."""
        file_system, path = self._resolve()
        java = self.spark._jvm.java
        contains_text = java.util.regex.Pattern.compile(
            text, java.util.regex.Pattern.LITERAL
        ).asPredicate()
        with closing(
            java.io.BufferedReader(
                java.io.InputStreamReader(file_system.open(path), "UTF-8")
            )
        ) as reader:
            return list(reader.lines().filter(contains_text).toArray())

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to `target`, which must not exist."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def absolute(self) -> str:
        """Return the absolute path with its scheme, unescaped as Spark readers and tables expect."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def touch(self) -> None:
        """Create an empty marker file."""
        file_system, path = self._resolve()
        file_system.createNewFile(path)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


class ScratchSpace:
    """Track temporary paths so that cleanup never deletes pre-existing data."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def claim(self, location: Location) -> Location:
        """Register a location for cleanup before it is written. Existing paths are never registered."""
        if not location.exists():
            self._made.add(location.path)
        return location

    def release(self, location: Location) -> None:
        """Delete a location only if this instance registered it."""
        if location.path in self._made:
            self._made.remove(location.path)
            file_system, path = location._resolve()
            file_system.delete(path, True)
