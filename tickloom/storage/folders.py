"""File system operations that jobs need besides reading and writing tables.

They use the session's Hadoop configuration, so they work wherever Spark itself can write.
"""

from copy import copy
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._fs.makeQualified(path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return self._extended(f"/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def make_folder(self) -> "SharedPath":
        """Create the directory and any missing parents."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self}")
        return self

    def rename(self, target: "SharedPath") -> None:
        """Rename the file or directory to ``target``, which must not already exist."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._extended(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    @property
    def _path(self) -> JavaObject:
        return self._hadoop_path(self._text)

    def _extended(self, suffix: str) -> "SharedPath":
        extended = copy(self)
        extended._text += suffix
        return extended


class ManagedFolder:
    """A new, uniquely named directory. The library can delete files only within managed directories."""

    def __init__(self, parent: SharedPath, label: str):
        self.name = f"{label}_{uuid4().hex}"
        self.path = (parent / self.name).make_folder()

    def __str__(self) -> str:
        return str(self.path)

    def remove(self, relative_path: str = ".") -> None:
        """Recursively delete ``relative_path``, which defaults to the directory itself."""
        if ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path} may lie outside {self}")
        self.path._fs.delete((self.path / relative_path)._path, True)
