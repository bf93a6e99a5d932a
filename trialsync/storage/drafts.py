"""Atomic publishing of datasets.

A dataset is written to a hidden draft folder and then renamed, which is atomic on HDFS, POSIX file
systems and object stores with a hierarchical namespace. Published data is never deleted: a replaced
dataset is archived in a hidden sibling folder until the retention policy expires it.
"""

import uuid

from pyspark.sql import SparkSession

from trialsync.storage.folder import Folder


class Draft(Folder):
    """A hidden staging folder next to ``target_path``, deleted on context exit unless published."""

    def __init__(self, spark: SparkSession, target_path: str):
        self._spark = spark
        self._name = f".draft-{uuid.uuid4().hex}"
        super().__init__(spark, _sibling_path(target_path, self._name))

    def __enter__(self) -> "Draft":
        self._files.mkdirs(self._path_class(self.path))
        return self

    def __exit__(self, *_exc_info) -> None:
        self._files.delete(self._path_class(self.path), True)

    def claim(self, path: str) -> bool:
        """Publish to ``path``, or return False if it exists. Exactly one concurrent draft wins."""
        target = Folder(self._spark, path)
        if target.exists():
            return False
        if not self.move_to(path):
            if target.exists():
                return False
            raise OSError(f"could not publish {path}")
        # If a concurrent writer has just published, the rename nests this draft inside its folder.
        nested_draft = Folder(self._spark, f"{path}/{self._name}")
        if nested_draft.exists():
            nested_draft.move_to(self.path)
            return False
        return True

    def replace(self, path: str) -> None:
        """Publish to ``path``, archiving the existing dataset first.

        A crash between the two renames leaves nothing at ``path``. :func:`resolve_published_path`
        then falls back to the archived dataset, and the next replacement needs no recovery step.
        """
        archive = _superseded_folder(self._spark, path)
        while not self.claim(path):
            version = max(map(int, archive.find("[0-9]*")), default=0) + 1
            existing = Folder(self._spark, path)
            if (
                not existing.move_to(f"{archive.path}/{version:08d}")
                and existing.exists()
            ):
                raise OSError(f"could not replace {path}")


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its latest archived version if a replacement was interrupted."""
    if Folder(spark, path).exists():
        return path
    archive = _superseded_folder(spark, path)
    return next(
        (f"{archive.path}/{name}" for name in reversed(archive.find("[0-9]*"))), path
    )


def _superseded_folder(spark: SparkSession, path: str) -> Folder:
    name = path.rstrip("/").rpartition("/")[2]
    return Folder(spark, _sibling_path(path, f".superseded/{name}"))


def _sibling_path(path: str, name: str) -> str:
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{name}"
