"""Helpers for small files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a shared disk. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return posixpath.join(self.location, name)

    def uri(self) -> str:
        """Return the fully qualified URI, so catalogs do not depend on the working directory."""
        return self._file_system.makeQualified(self._resolve("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Checks the folder itself by default."""
        return self._file_system.exists(self._resolve(name))

    def names_in(self, subfolder: str) -> list[str]:
        """Return the sorted names of a subfolder's entries."""
        entries = self._file_system.listStatus(self._resolve(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._file_system.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` instead of overwriting one."""
        target_path = self._resolve(name)
        temp_path = self._resolve(f".draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(self.path(name))

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Create an empty subfolder with a name that is unique across runs."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._resolve(name))
        return ManagedFolder(self.path(name), self._file_system, self._resolve(name))

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path(name))


class ManagedFolder:
    """A folder created by this run. The library never removes any other folder."""

    def __init__(self, location: str, file_system: JavaObject, hadoop_path: JavaObject):
        self.location = location
        self._file_system = file_system
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder and its contents when the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)
