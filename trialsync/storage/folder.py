"""Listing, reading and writing small control files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._path_class(self.path))

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path_class(self.path)).toString()

    def require_new(self) -> str:
        """Return the :meth:`uri` to write to; raise FileExistsError if the folder is not empty."""
        if self.find("*"):
            raise FileExistsError(self.path)
        return self.uri()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._child(pattern)) or ()
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def size(self) -> int:
        """Return the total size of the folder in bytes."""
        return self._files.getContentSummary(self._path_class(self.path)).getLength()

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically, without overwriting an existing one."""
        target_path = self._child(name)
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        if self._files.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"could not create {self.path}/{name}")

    def move_to(self, path: str) -> bool:
        """Rename the folder and return whether the rename succeeded."""
        target_path = self._path_class(path)
        self._files.mkdirs(self._files.makeQualified(target_path).getParent())
        return self._files.rename(self._path_class(self.path), target_path)

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")
