"""The shared folder for intermediate results, named by ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from trialsync.storage.files import write_table
from trialsync.storage.folder import Folder

_LOG = logging.getLogger(__name__)


class _ScratchScope:
    """Tracks the ``folders`` that the innermost :func:`scratch_space` must clean up."""

    def __init__(self):
        self.folders: ContextVar[list[_ScratchFolder]] = ContextVar("scratch folders")

    def __reduce__(self):
        # Task closures may reference this object, and a ContextVar cannot be pickled.
        return _ScratchScope, ()


_SCRATCH_SCOPE = _ScratchScope()


class _ScratchFolder(Folder):
    """A uniquely named subfolder of the shared folder, safe to delete without affecting others."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_folder(spark)}/trialsync-{uuid.uuid4().hex}"
        )
        _SCRATCH_SCOPE.folders.get([]).append(self)

    def release(self) -> None:
        """Delete the folder. A failure only wastes space and must not fail a job or mask errors."""
        try:
            self._files.delete(self._path_class(self.path), True)
        except Py4JError as error:
            _LOG.warning("Could not release %s: %s", self.path, error)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="trialsync-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output path, or a new scratch folder if none is given (a dry run)."""
    return output.rstrip("/") if output else _ScratchFolder(spark).path


@contextmanager
def scratch_space() -> Iterator[None]:
    """Delete the staged tables and dry-run outputs created in a block on exit, even on error.

    The block must write out anything it needs to keep: DataFrames backed by those tables become
    invalid on exit. Scopes can be nested and are per thread. Outside a scope nothing is deleted.
    """
    folders = []
    token = _SCRATCH_SCOPE.folders.set(folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.folders.reset(token)
        for folder in folders:
            folder.release()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once, into a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`materialize`, but write a table so readers can prune columns and partitions."""
    return write_table(
        rows, resolve_output_folder(rows.sparkSession, None), partition_by
    )


def stage_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, staging each result, and return the final staged table.

    Once a result is written, the step's scratch tables and the previous result are deleted. Peak
    storage is therefore set by the largest step, not the number of steps, and one table remains.
    """
    previous_folder = None
    for step in steps:
        result_folder = _ScratchFolder(rows.sparkSession)
        with scratch_space():
            rows = write_table(step(rows), result_folder.path)
        if previous_folder:
            previous_folder.release()
        previous_folder = result_folder
    return rows
