"""File operations not covered by DataFrame readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the folders directly under ``path``."""
        entries = self._files.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self, path: str) -> list[str]:
        """Return the sorted names of the files directly under ``path``."""
        entries = self._files.listStatus(self._path(path))
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def rename(self, path: str, new_path: str) -> None:
        if not self._files.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if ``path`` already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_temporary_folder(self, parent: str) -> TemporaryFolder:
        """Create a uniquely named temporary folder under ``parent``."""
        path = f"{parent}/tillwise-temporary-{uuid.uuid4().hex}"
        return TemporaryFolder(self._files, self._path(path), path)


class TemporaryFolder:
    """A temporary folder owned by this run, deleted by ``release`` or on application exit."""

    def __init__(self, hadoop_fs, hadoop_path, path: str):
        self._files = hadoop_fs
        self._handle = hadoop_path
        self.path = path
        hadoop_fs.mkdirs(hadoop_path)
        hadoop_fs.deleteOnExit(hadoop_path)

    def release(self) -> None:
        self._files.cancelDeleteOnExit(self._handle)
        self._files.delete(self._handle, True)
