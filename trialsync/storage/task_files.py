"""Direct file access to shared storage from Spark tasks, using Arrow file systems."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsync.storage.folder import Folder


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    # Hadoop leaves local paths unescaped, which a strict URI parser would reject.
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_file_atomically(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[str]
) -> None:
    """Write a file atomically via a temporary file. A retried task overwrites it."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.attempt-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk.encode())
    filesystem.move(temp_path, path)


def write_named_files(lines_df: DataFrame, path: str, header: str) -> None:
    """Overwrite ``path`` with one text file per ``name``: the header, then each ``line`` in order.

    A file's lines must be contiguous within one partition. Spark's partitioned writer makes several
    storage calls per file and then renames each file on the driver. Here the write tasks move the
    files into place themselves, and the ``_SUCCESS`` marker signals that the output is complete.
    """
    uri = Folder(lines_df.sparkSession, path).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        for name, runs in groupby(_runs(batches), itemgetter(0)):
            write_file_atomically(
                filesystem,
                f"{root}/{name}",
                chain([f"{header}\n"], map(itemgetter(1), runs)),
            )
        yield from ()

    output_df = lines_df.select("name", F.concat("line", F.lit("\n")).alias("line"))
    output_df.mapInArrow(write_partition, output_df.schema).write.partitionBy(
        "name"
    ).mode("overwrite").text(path)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Yield (name, concatenated lines) for each run of consecutive equal names in each batch."""
    for names, lines in (batch.columns for batch in batches):
        runs = pc.run_end_encode(names)
        spans = pairwise([0, *runs.run_ends.to_pylist()])
        for name, (start, end) in zip(runs.values.to_pylist(), spans):
            yield name, "".join(lines[start:end].to_pylist())
