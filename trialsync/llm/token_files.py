"""Store a tokenised corpus in binary files that support random access by token position.

Each task writes one file, which is a sequence of segments of bounded size. A segment of ``n``
documents has this layout, in little-endian 64-bit words::

    "DACTOK01", n, the number of leading documents with a null id
    n document ids
    n + 1 token offsets
    the tokens, as directly addressable codes

The Parquet table ``manifest`` lists the segments, each with the position of its first token.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialsync.llm.addressable_codes import CodedSequence, encode_sequence
from trialsync.llm.arrays import to_blobs
from trialsync.llm.sharing import share
from trialsync.llm.task_files import create_file, new_file_name, open_file
from trialsync.llm.texts import slice_by_bytes, sanitize_utf8
from trialsync.llm.tokenizer_files import TextEncoder
from trialsync.operators.joins import join_lookup
from trialsync.session import get_shuffle_partitions
from trialsync.storage.folder import Folder
from trialsync.storage.workspace import stage

_MAGIC = int.from_bytes(b"DACTOK01", "little")
_HEADER_WORDS = 3
_MANIFEST_SCHEMA = "name string, offset long, start long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_SLOT = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    segment_bytes: int = 4 << 20,
) -> None:
    """Tokenise each full ``text``, append ``end_id``, and write a new folder sorted by ``doc_id``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, which only needs to exist on the driver. A
    segment holds documents totalling about ``segment_bytes`` of text, or a single larger document.

    Every row is written. A null or empty text encodes to just ``end_id``. Null ids sort first, and
    rows with the same id are ordered by a hash of their text. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, folder).require_new()
    encoder = share(spark, TextEncoder(tokenizer_path))
    sort_keys = ("doc_id", F.xxhash64("text"))
    segments = stage(
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_utf8())
        .mapInArrow(
            partial(_write_file, output_dir, encoder, end_id, segment_bytes),
            _MANIFEST_SCHEMA,
        )
    )
    # There is one row per task, and file names sort in the same order as the range partitions.
    files = segments.groupBy("name").agg(F.sum("n_tokens").alias("size"))
    running_total = F.sum("size").over(Window.orderBy("name"))
    files = files.select("name", (running_total - F.col("size")).alias("before"))
    manifest = join_lookup(segments, files, ["name"]).withColumn(
        "start", F.expr("before + start")
    )
    manifest.drop("before").write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` position, ``n_tokens`` and token ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers that a data loader can map directly.
    """
    segments = _read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return segments.mapInArrow(_read_documents, _DOCUMENT_SCHEMA)


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token`` at each distinct in-range ``position``, decoding only those tokens."""
    spark = positions.sparkSession
    slots = F.sequence(
        F.expr(f"start div {_TOKENS_PER_SLOT}"),
        F.expr(f"(start + n_tokens - 1) div {_TOKENS_PER_SLOT}"),
    )
    distinct_positions = positions.select(F.col("position").cast("long")).distinct()
    return (
        distinct_positions.withColumn(
            "slot", F.expr(f"position div {_TOKENS_PER_SLOT}")
        )
        .join(
            _read_manifest(spark, folder).withColumn("slot", F.explode(slots)), "slot"
        )
        .filter("position >= start AND position < start + n_tokens")
        .sortWithinPartitions("position")
        .mapInArrow(_read_tokens, "position long, token long")
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    uri = Folder(spark, folder).uri()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
    return manifest.withColumn("path", F.concat(F.lit(f"{uri}/"), "name")).drop("name")


def _write_file(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    segment_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    name, file, start = new_file_name(".dac"), None, 0
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], segment_bytes)
    )
    with ExitStack() as stack:
        for docs in chunks:
            file = file or stack.enter_context(create_file(f"{folder}/{name}"))
            ids, offsets = encoder.value.encode(docs["text"])
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            entry = {
                "name": name,
                "offset": file.tell(),
                "start": start,
                "n_tokens": len(ids),
            }
            header = [_MAGIC, len(docs), docs["doc_id"].null_count]
            file.write(
                np.concatenate(
                    [header, docs["doc_id"].fill_null(0), offsets], dtype="<i8"
                )
            )
            file.write(encode_sequence(ids))
            start += len(ids)
            yield pa.RecordBatch.from_pylist([entry])


class _Segment:
    def __init__(self, file: pa.NativeFile, offset: int):
        self._file, self._offset = file, offset
        magic, self._size, self._without_id = self._words(0, _HEADER_WORDS).tolist()
        if magic != _MAGIC:
            raise ValueError(f"no segment of tokens begins at byte {offset}")
        codes_start = _HEADER_WORDS + 2 * self._size + 1
        self.tokens = CodedSequence(
            lambda start, count: self._words(codes_start + start, count)
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        index = self._words(_HEADER_WORDS, 2 * self._size + 1).view(np.int64)
        null_mask = np.arange(self._size) < self._without_id
        return pa.array(index[: self._size], mask=null_mask), index[self._size :]

    def _words(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(8 * count, self._offset + 8 * start), "<u8", count
        )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(entry["path"]) as file:
            segment = _Segment(file, entry["offset"])
            (doc_ids, offsets), token_ids = segment.documents(), segment.tokens.values()
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_blobs(token_ids, offsets),
            }
        )


def _read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids = []
        for (path, offset), rows in groupby(
            batch.to_pylist(), itemgetter("path", "offset")
        ):
            with open_file(path) as file:
                tokens = _Segment(file, offset).tokens
                token_ids += [tokens[row["position"] - row["start"]] for row in rows]
        yield pa.record_batch(
            {"position": batch["position"], "token": pa.array(token_ids, pa.int64())}
        )
