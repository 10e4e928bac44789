"""Small-file operations on any file system that Spark is configured to access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.location: str = self._root.toString()

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._child(name))

    def create(self, name: str = ".") -> None:
        self._files.mkdirs(self._child(name))

    def names(self, name: str) -> list[str]:
        """List the names of the entries in a folder."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.location}/{new_name}")
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.location}")

    def _child(self, name: str):
        return self._path_class(self._root, name)
