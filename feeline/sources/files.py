"""File utilities for any file system accessible to Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(str(path))
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def names_in(self, name: str) -> list[str]:
        """Return a subfolder's sorted, non-hidden entries, or an empty list if it is missing."""
        path = self._resolve(name)
        if not self._system.exists(path):
            return []
        entries = (
            status.getPath().getName() for status in self._system.listStatus(path)
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def has_file(self, name: str) -> bool:
        return self._system.isFile(self._resolve(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._resolve(name)
        temp_path = self._resolve(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def new_temporary_subfolder(self) -> str:
        """Create a subfolder that is deleted on application exit and return its path."""
        path = self._resolve(f"feeline-stage-{uuid4().hex}")
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)
        return path.toString()

    def _resolve(self, name: str):
        return self._path_class(self._root, name)
