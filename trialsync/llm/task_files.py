"""Read and write binary files on shared storage from within tasks, using Arrow file systems.

Each task attempt writes to a unique file name and returns that name as a row. The rows are saved
as a manifest through Spark's commit protocol, so files from failed or duplicate attempts are
never read.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def new_file_name(suffix: str) -> str:
    """Generate a file name that is unique across task attempts and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop leaves local paths unescaped, which a strict URI parser would reject.
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
