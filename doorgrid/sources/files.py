"""File utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.path}/{name}"

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._to_path(path)).toString()

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        path = self._to_path(self.child(subdir))
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._to_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        final_path = self._to_path(self.child(name))
        temp_path = self._to_path(self.child(f"{name}.{uuid.uuid4().hex}.draft"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(f"another writer published {self.child(name)} first")

    def new_name(self, prefix: str) -> str:
        """Reserve a unique entry name. Only entries reserved this way can be discarded."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry if this instance reserved its name; otherwise do nothing."""
        if name in self._made:
            self._made.remove(name)
            self._fs.delete(self._to_path(self.child(name)), True)

    def temporary_child(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its path."""
        path = self.child(self.new_name(prefix))
        self._fs.mkdirs(self._to_path(path))
        self._fs.deleteOnExit(self._to_path(path))
        return path
