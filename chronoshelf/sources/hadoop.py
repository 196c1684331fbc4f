"""Lightweight file operations using the session's Hadoop filesystems and Spark's credentials."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any filesystem that Spark can read. File names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._child(""))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, excluding those Spark treats as hidden."""
        if not self.exists(subfolder):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(subfolder))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        return len(self._fs.globStatus(self._child(pattern)))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self) -> None:
        self._fs.delete(self._child(""), True)
