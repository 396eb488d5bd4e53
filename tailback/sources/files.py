"""Basic file operations through Spark's configured Hadoop FileSystem."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or local disk. Entry names are relative to this path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._at("")).toString()

    @property
    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List a directory's entries in sorted order, excluding those Spark treats as hidden."""
        return sorted(self._visible(name))

    def is_empty(self) -> bool:
        """Return whether the directory is missing or has no visible entries. Short-circuits."""
        return not any(self._visible(""))

    def _visible(self, name: str) -> Iterator[str]:
        if not self.exists(name):
            return
        for status in self._files.listStatus(self._at(name)):
            entry = status.getPath().getName()
            if not entry.startswith(("_", ".")):
                yield entry

    def count(self, pattern: str) -> int:
        """Count the entries matching the glob ``pattern``."""
        return len(self._files.globStatus(self._at(pattern)) or ())

    def last_match(self, pattern: str) -> str | None:
        """Return the last name matching the glob ``pattern``, fetching no others from the JVM."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent directories as needed. The target must not exist."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self.exists(parent := new_name.rpartition("/")[0]):
            self.create(parent)
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only on entries that the caller created."""
        if not name.strip("/") or ".." in name.split("/"):
            raise ValueError(f"{name!r} is not an entry of {self.path}")
        self._files.delete(self._at(name), True)
