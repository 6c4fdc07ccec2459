"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, entry: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{entry}"

    def qualified(self) -> str:
        """Return the fully qualified root path, with its scheme, as Spark's file sources do."""
        return self._fs.makeQualified(self._path_class(self.root)).toString()

    def exists(self, entry: str) -> bool:
        """Return whether the entry exists. File system errors are propagated."""
        return self._fs.exists(self._path(entry))

    def names(self, entry: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(entry):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(entry))
        ]

    def subfolders(self) -> list[str]:
        """Return the subfolder names, or an empty list if this folder does not exist."""
        statuses = self._fs.listStatus(self._path("")) if self.exists("") else []
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def read_text(self, entry: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(entry))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, entry: str, text: str) -> None:
        """Create a UTF-8 text file; see :meth:`create_bytes`."""
        self.create_bytes(entry, text.encode())

    def create_bytes(self, entry: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{entry}.{uuid.uuid4().hex}.partial")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(entry) or not self._fs.rename(temp_path, self._path(entry)):
            raise FileExistsError(self.uri(entry))

    def remove(self, entry: str) -> None:
        """Delete a subfolder recursively. Use only on one that the caller has just created."""
        self._fs.delete(self._path(entry), True)

    def _path(self, entry: str):
        return self._path_class(self.uri(entry))
