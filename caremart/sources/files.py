"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop client, so any path that Spark can read is supported.
"""

from posixpath import dirname
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """List the paths directly under `folder`, or return an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        return [entry.getPath().toString() for entry in entries]

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob, or None if none match."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, never overwriting an existing file."""
        temp_path = f"{dirname(path)}/.draft-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to `target`, which must not already exist."""
        self._fs.mkdirs(self._path(dirname(target)))
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)


class TemporaryFolder(FileSystem):
    """A new, uniquely named folder in `parent`, removed on `close` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.path = self.absolute(f"{parent}/caremart-{label}-{uuid4().hex}")
        self._own = self._path(self.path)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def new_child(self) -> "TemporaryChild":
        return TemporaryChild(self._fs, self._path(self._own, uuid4().hex))

    def close(self) -> None:
        self._fs.cancelDeleteOnExit(self._own)
        self._fs.delete(self._own, True)


class TemporaryChild:
    """An initially unused path in a `TemporaryFolder` that can be deleted before its parent."""

    def __init__(self, file_system: JavaObject, path: JavaObject):
        self._fs, self._own = file_system, path
        self.path = path.toString()

    def close(self) -> None:
        self._fs.delete(self._own, True)
