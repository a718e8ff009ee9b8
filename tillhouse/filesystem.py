"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: set[str] = set()

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including its scheme."""
        return self._fs.makeQualified(self._at(name)).toString()

    def names(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._at(name)):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def files(self, pattern: str = "") -> Iterator[tuple[str, int]]:
        """Yield the relative path and size of files matching a glob, recursing into directories."""
        root = self.uri("")
        pending = list(self._fs.globStatus(self._at(pattern)) or ())
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += self._fs.listStatus(status.getPath())
            else:
                yield status.getPath().toString()[len(root) :].lstrip(
                    "/"
                ), status.getLen()

    def modified(self, name: str) -> int:
        """Return a file's modification time in milliseconds since the Unix epoch."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def copy(self, name: str, target: "Folder", target_name: str) -> None:
        """Stream a copy of a file to ``target``. The destination must not already exist."""
        target_path = target._at(target_name)
        hadoop_conf = self._fs.getConf()
        self._file_util.copy(
            self._fs, self._at(name), target._fs, target_path, False, False, hadoop_conf
        )

    def read_note(self, name: str) -> Any:
        """Read a small JSON document, returning ``None`` if it is missing or partially written."""
        if not self._fs.exists(self._at(name)):
            return None
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        finally:
            stream.close()

    def write_note(self, name: str, payload: Any) -> None:
        """Write a small JSON document, overwriting any existing file."""
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(json.dumps(payload).encode())
        finally:
            stream.close()

    def make(self, name: str) -> None:
        """Create a subdirectory, raising ``FileExistsError`` if it already exists."""
        if self._fs.exists(self._at(name)):
            raise FileExistsError(self.uri(name))
        if not self._fs.mkdirs(self._at(name)):
            raise OSError(f"Could not create {self.uri(name)}")
        self._made.add(name)

    def discard(self, name: str) -> None:
        """Delete a subdirectory created by this instance; raise ``PermissionError`` for others."""
        if name not in self._made:
            raise PermissionError(f"{self.uri(name)} was not made by this run")
        self._fs.delete(self._at(name), True)
        self._made.remove(name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        if self._fs.exists(self._at(target)):
            raise FileExistsError(self.uri(target))
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {self.uri(source)} to {self.uri(target)}")
