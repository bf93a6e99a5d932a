"""Training-set frequency of the n-gram at every position of a corpus.

The corpus is split into blocks of whole documents. Each block sends its distinct n-grams and their
local counts as requests to shards, which partition the hash range. A shard sums the counts and
responds to each block in request order. As a result, a hot key that makes up a third of the corpus
costs one entry per block, responses carry no keys, and the n-gram table is never collected in one
place. When the number of blocks exceeds a task's fan-in limit, relays pre-aggregate the requests
and forward the responses.

Blocks are larger than their responses, so they are not shuffled: the task that receives a block's
responses reads the block from its file. They are shuffled only if Arrow cannot open the storage.

N-grams are identified by 64-bit hashes. Numeric arrays are packed into binary columns.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from trialsync.llm.arrays import (
    combine_hashes,
    from_blobs,
    lengths_to_offsets,
    run_offsets,
    to_blobs,
    to_lists,
)
from trialsync.llm.texts import Words, slice_by_bytes, sanitize_utf8
from trialsync.session import create_isolated_session
from trialsync.storage.folder import Folder
from trialsync.storage.task_files import resolve_filesystem
from trialsync.storage.workspace import resolve_output_folder, stage

_BEGIN, _END = np.uint64(1), np.uint64(2)
_LARGE_COUNT = 255
# Maximum number of blocks or relays whose requests one task aggregates.
_FAN_IN = 1 << 16
_GROUPS_PER_TASK = 2
_BLOCK_SCHEMA = """
    n_tokens long, train_tokens long, train_docs long, words binary, tokens binary,
    docs array<struct<doc_id: long, train: boolean, n_tokens: long>>
"""
_REQUEST_SCHEMA = "shard int, block int, keys binary, small binary, large binary"
_RESPONSE_SCHEMA = "block int, shard int, small binary, large binary, distinct long"
# Every step is materialised, so its shuffle files can be cleaned up as soon as it finishes.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Write one row group per block so that blocks can be read individually.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.row.count.limit": "1",
}


@dataclass(frozen=True)
class Block:
    """Documents and their concatenated token hashes, with an end marker after each document."""

    docs: pa.StructArray
    hashes: np.ndarray

    @classmethod
    def load(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Load a block from a single row, either inline or from its ``file`` and ``row_group``."""
        if "tokens" not in row.column_names:
            filesystem, path = resolve_filesystem(row["file"][0].as_py())
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                row = file.read_row_group(
                    row["row_group"][0].as_py(), use_threads=False
                )
        words = from_blobs(row["words"], np.uint64)
        tokens = from_blobs(row["tokens"], np.int32)
        return cls(row["docs"][0].values, words[0].take(tokens[0]))

    @property
    def lengths(self) -> np.ndarray:
        """The token count of each document."""
        return np.asarray(self.docs.field("n_tokens"))

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each document."""
        return lengths_to_offsets(self.lengths)[:-1]

    @property
    def in_training(self) -> np.ndarray:
        """A mask of the positions that belong to training documents."""
        return np.repeat(np.asarray(self.docs.field("train")), self.lengths)

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each position, padding documents with start markers."""
        keys = self.hashes
        for _ in range(n - 1):
            contexts = np.roll(keys, 1)
            contexts[self.starts] = _BEGIN
            keys = combine_hashes(contexts, self.hashes)
        return keys


class CountedCorpus:
    """N-gram counts up to ``order`` for a corpus with ``doc_id``, ``text`` and ``train`` columns.

    ``train_tokens``, ``train_docs`` and ``vocabulary`` (distinct tokens) describe the training
    documents. A block holds about ``block_bytes`` of text, or one longer document.
    """

    def __init__(self, docs: DataFrame, order: int, block_bytes: int):
        folder = resolve_output_folder(docs.sparkSession, None)
        spark = create_isolated_session(docs.sparkSession, _STEP_SETTINGS)
        input_df = docs.select(F.col("doc_id").cast("long"), sanitize_utf8(), "train")
        blocks = input_df.mapInArrow(
            partial(_split_into_blocks, block_bytes), _BLOCK_SCHEMA
        )
        blocks = blocks.withColumn("block", F.monotonically_increasing_id())
        blocks.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(folder)
        stored_df = spark.read.schema(blocks.schema).parquet(folder)
        uri = Folder(spark, folder).uri()
        location_cols = {
            "file": F.concat(F.lit(f"{uri}/"), "_metadata.file_name"),
            "row_group": F.col("_metadata.row_index"),
        }
        self.order = order
        self._blocks = _assign_contiguous_ids(stored_df.withColumns(location_cols))
        self._movable = (
            self._blocks.select("block", *location_cols)
            if _can_open(uri)
            else self._blocks
        )

        sum_exprs = (F.sum(name) for name in ("n_tokens", "train_tokens", "train_docs"))
        totals = [
            total or 0 for total in stored_df.agg(F.count("*"), *sum_exprs).first()
        ]
        self._n_blocks, n_tokens, self.train_tokens, self.train_docs = totals
        n_shards = max(
            spark.sparkContext.defaultParallelism, 8 * n_tokens // block_bytes
        )
        response_dfs = []
        for n in range(1, order + 1):
            requests = self._blocks.mapInArrow(
                partial(_build_count_requests, n, n_shards), _REQUEST_SCHEMA
            )
            responses = _resolve_count_requests(requests, self._n_blocks, n_shards)
            response_dfs.append(stage(responses.withColumn("n", F.lit(n))))
        self.vocabulary = response_dfs[0].agg(F.sum("distinct")).first()[0] or 0
        self._answers = reduce(DataFrame.unionByName, response_dfs)

    def map_blocks(
        self, func: Callable[[Block, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func(block, counts)`` per block; ``counts[n - 1]`` holds the n-gram counts."""
        order = self.order

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.load(row)
            responses = responses.sort_by([("n", "ascending"), ("shard", "ascending")])
            totals = _unpack_counts(responses)
            counts = np.empty((order, len(block.hashes)), np.int64)
            for n in range(1, order + 1):
                keys, inverse = np.unique(block.ngrams(n), return_inverse=True)
                counts[n - 1], totals = totals[inverse], totals[len(keys) :]
            return func(block, counts)

        blocks, responses = (
            _group_round_robin(df, "block", self._n_blocks)
            for df in (self._movable, self._answers)
        )
        return blocks.cogroup(responses).applyInArrow(process_block, schema)


def _can_open(uri: str) -> bool:
    """Return whether Arrow supports the directory's file system and can access it."""
    try:
        filesystem, path = resolve_filesystem(uri)
        return filesystem.get_file_info(path).type == FileType.Directory
    except (OSError, ImportError, ValueError, pa.ArrowException):
        return False


def _assign_contiguous_ids(blocks: DataFrame) -> DataFrame:
    """Replace the sparse block ids from ``monotonically_increasing_id`` with contiguous ones."""
    indexed_df = blocks.selectExpr(
        "*", "block >> 33 AS task", "block % (1L << 33) AS place"
    )
    # The unpartitioned window sees only one row per task of the first step.
    task_offset = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    offsets_df = stage(
        indexed_df.groupBy("task").count().select("task", task_offset.alias("first"))
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), "task")
    return joined_df.withColumn("block", F.expr("int(first + place)")).select(
        *blocks.columns
    )


def _group_round_robin(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Assign groups to partitions round-robin by id, avoiding the skew of hash partitioning."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_groups / _GROUPS_PER_TASK), parallelism)
    return df.repartitionById(n_partitions, id_col).groupBy(id_col)


def _resolve_count_requests(
    questions: DataFrame, n_blocks: int, n_shards: int
) -> DataFrame:
    if n_blocks <= _FAN_IN:
        return _group_round_robin(questions, "shard", n_shards).applyInArrow(
            _serve_count_requests, _RESPONSE_SCHEMA
        )
    relay_requests = stage(
        questions.withColumn("relay", F.expr(f"int(block div {_FAN_IN})"))
    )
    relay_groups = relay_requests.groupBy("shard", "relay")
    merged_requests = relay_groups.applyInArrow(_merge_requests, _REQUEST_SCHEMA)
    totals = stage(
        _resolve_count_requests(
            merged_requests, math.ceil(n_blocks / _FAN_IN), n_shards
        )
    )
    return relay_groups.cogroup(totals.groupBy("shard", "block")).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in (
            batch[rows] for rows in slice_by_bytes(batch["text"], block_bytes)
        ):
            word_batches = [
                Words.split(docs["text"][rows]) for rows in slice_by_bytes(docs["text"])
            ]
            hashes = [
                np.insert(words.hashes(), words.bounds[1:], _END)
                for words in word_batches
            ]
            tokens = pa.array(np.concatenate(hashes)).dictionary_encode()
            lengths = np.concatenate([words.counts() + 1 for words in word_batches])
            is_train = np.asarray(docs["train"])
            doc_metadata = docs.select(["doc_id", "train"]).append_column(
                "n_tokens", pa.array(lengths)
            )
            yield pa.record_batch(
                {
                    "n_tokens": [len(tokens)],
                    "train_tokens": [lengths[is_train].sum()],
                    "train_docs": [is_train.sum()],
                    "words": to_blobs(
                        np.asarray(tokens.dictionary), [0, len(tokens.dictionary)]
                    ),
                    "tokens": to_blobs(np.asarray(tokens.indices), [0, len(tokens)]),
                    "docs": to_lists(doc_metadata.to_struct_array(), [0, len(docs)]),
                }
            )


def _build_count_requests(
    n: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        block = Block.load(row)
        ngrams = block.ngrams(n)
        keys, counts = np.unique(ngrams, return_counts=True)
        holdout_keys, holdout_counts = np.unique(
            ngrams[~block.in_training], return_counts=True
        )
        counts[np.searchsorted(keys, holdout_keys)] -= holdout_counts
        shards = ((keys >> 32) * n_shards >> 32).astype(np.int32)
        offsets = run_offsets(shards)
        yield pa.record_batch(
            {
                "shard": shards[offsets[:-1]],
                "block": pa.repeat(row["block"][0], len(offsets) - 1),
                "keys": to_blobs(keys, offsets),
                **_pack_counts(counts, offsets),
            }
        )


def _sum_counts_by_key(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their total counts, and each requested key's index into them."""
    keys, inverse = np.unique(
        from_blobs(questions["keys"], np.uint64)[0], return_inverse=True
    )
    return (
        keys,
        np.bincount(inverse, _unpack_counts(questions)).astype(np.int64),
        inverse,
    )


def _serve_count_requests(questions: pa.Table) -> pa.Table:
    _, totals, inverse = _sum_counts_by_key(questions)
    return _build_responses(questions, totals[inverse], np.count_nonzero(totals))


def _merge_requests(questions: pa.Table) -> pa.Table:
    """Merge the requests from all of a relay's blocks into a single request."""
    keys, totals, _ = _sum_counts_by_key(questions)
    offsets = [0, len(keys)]
    routing_cols = {"shard": questions["shard"][:1], "block": questions["relay"][:1]}
    return pa.table(
        {
            **routing_cols,
            "keys": to_blobs(keys, offsets),
            **_pack_counts(totals, offsets),
        }
    )


def _relay_responses(questions: pa.Table, answer: pa.Table) -> pa.Table:
    *_, inverse = _sum_counts_by_key(questions)
    return _build_responses(
        questions, _unpack_counts(answer)[inverse], answer["distinct"][0].as_py()
    )


def _build_responses(
    questions: pa.Table, counts: np.ndarray, n_distinct: int
) -> pa.Table:
    _, offsets = from_blobs(questions["small"])
    distinct_counts = np.zeros(len(questions), np.int64)
    distinct_counts[0] = n_distinct
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            **_pack_counts(counts, offsets),
            "distinct": distinct_counts,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack counts into one byte each, with an overflow column for the few that do not fit."""
    overflow_idx = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "small": to_blobs(np.minimum(counts, _LARGE_COUNT).astype(np.uint8), offsets),
        "large": to_blobs(counts[overflow_idx], np.searchsorted(overflow_idx, offsets)),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = from_blobs(table["small"])[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = from_blobs(table["large"], np.int64)[0]
    return counts
