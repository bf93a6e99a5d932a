"""Frequent phrase mining with the SON algorithm (Savasere, Omiecinski and Navathe, VLDB 1995).

A phrase that occurs s times across k shards occurs at least s / k times in one of them. The first
pass mines each shard exhaustively at that local support threshold and takes the union of the
locally frequent phrases as candidates. The second pass counts every candidate in every shard.

If shards held whole documents, k would grow with the corpus until the local support reached 1 and
every phrase became a candidate. Instead, phrases are first hash-partitioned into slices by their
leading words, and each slice is sharded by document. A larger corpus has more slices, while k, the
shard size and the number of candidates per shard stay constant. Nothing is broadcast.

A shard holds windows: lines containing a language tag and the words starting at one position. A
window contributes to the count of each of its prefixes of two or more words. Unigrams get separate
windows so that common words do not cause skew, and empty windows carry the total word count.
Phrases are compared as text.

A common bigram skews its slice, which then gets extra shards. If that would lower the local support
too far, the slice is split into sub-slices of k shards: each prefix of a window becomes a separate
window that is only counted in full, and is assigned to a sub-slice by a hash of all its words.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trialsync.llm.arrays import (
    combine_hashes,
    cuts,
    from_blobs,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    release_memory,
    run_offsets,
    to_blobs,
    to_lists,
)
from trialsync.llm.language_id import UNDETERMINED
from trialsync.llm.texts import Words, slice_by_bytes, sanitize_utf8

# Phrases never span these characters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_BLOCK_BYTES = 2 << 20
_WORDS_PER_STRETCH = 400_000
_WORDS_PER_JOIN = 1 << 17
_TEXT_BYTES_PER_WORD = 6
_SAMPLED_BYTES_PER_SHARD = 1 << 16
_SHARDS_PER_TASK = 2
# Cap the number of skewed slices that get extra shards, to bound driver memory.
_MOST_CROWDED = 10_000

_MESSAGE_SCHEMA = """
    shard long, first_shard long, shards long, whole boolean, windows binary, weights binary
"""


def frequent_phrases(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    shards: int = 4,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    Text is split into segments at ``SEGMENT_DELIMITERS`` and then into words at spaces and tabs,
    with A-Z lowercased. Returns ``lang``, ``words`` and the exact ``count``, including overlapping
    occurrences. The empty phrase holds the total word count of its language.

    A null language becomes ``und``, null and empty texts have no words, long texts are not
    truncated, duplicate rows are each counted, and empty input gives empty output. Other columns,
    ``shards`` (per slice) and ``shard_bytes`` (of text) only affect partitioning.
    """
    if min_count < 1 or max_words < 2 or shards < 1:
        raise ValueError(
            "min_count and shards must be positive, and max_words at least 2"
        )
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    # Hashing keeps sharding deterministic on task retries; the id spreads out duplicate texts.
    doc_hash = F.xxhash64(
        *(name for name in ("doc_id", "text") if name in docs.columns)
    )
    rows = docs.select(
        F.concat(F.lit("@"), F.url_encode(language)).alias("lang"),
        sanitize_utf8(),
        F.shiftrightunsigned(doc_hash, 1).alias("draw"),
    )
    layout = _choose_layout(rows, shards, shard_bytes).divide(min_count, max_words)
    messages = rows.mapInArrow(
        partial(_map_windows, partial(_partition_windows, layout), max_words),
        _MESSAGE_SCHEMA,
    )
    # Both passes reuse this shuffle.
    sharded = _group_by_shard(messages, layout)

    local_phrases = sharded.applyInArrow(
        lambda shard: _mine_local_phrases(shard, min_count),
        "first_shard long, shards long, phrase binary",
    )
    target_shard = F.explode(F.expr("sequence(first_shard, first_shard + shards - 1)"))
    candidates = local_phrases.distinct().select(target_shard.alias("shard"), "phrase")
    shard_counts = sharded.cogroup(_group_by_shard(candidates, layout)).applyInArrow(
        lambda shard, shard_candidates: _count(shard, shard_candidates, min_count),
        "phrase string, count long",
    )
    totals = shard_counts.groupBy("phrase").agg(F.sum("count").alias("count"))
    tokens = F.split("phrase", " ")
    return totals.filter(F.col("count") >= min_count).select(
        F.url_decode(F.substr(tokens[0], F.lit(2))).alias("lang"),
        F.slice(tokens, 2, max_words).alias("words"),
        "count",
    )


def compute_local_support(min_count: int, shards: int) -> int:
    """Return the per-shard support threshold for the given number of shards.

    With too many shards for ``min_count``, the union of their candidates could exceed the size of a
    shard. The threshold then falls back to 1, so that shards need not exchange candidates.
    """
    return math.ceil(min_count / shards) if shards**2 <= min_count else 1


@dataclass(frozen=True)
class _Layout:
    """Assigns consecutive shard ids to each slice.

    ``crowded`` lists the skewed slices in ascending order, and ``extra`` their additional shard
    counts. In ``divided`` slices, each run of ``shards`` shards is mined as a separate slice.
    """

    slices: int
    shards: int
    crowded: tuple[int, ...] = ()
    extra: tuple[int, ...] = ()
    divided: tuple[int, ...] = ()

    def divide(self, min_count: int, max_words: int) -> "_Layout":
        """Split the skewed slices in which every phrase would be a candidate."""
        extra_shard_counts, split_slices = [], []
        for slice_id, extra_shards in zip(self.crowded, self.extra):
            if compute_local_support(min_count, self.shards + extra_shards) == 1:
                n_subslices = math.ceil(
                    (self.shards + extra_shards) * (max_words - 1) / self.shards
                )
                extra_shards = (n_subslices - 1) * self.shards
                split_slices.append(slice_id)
            extra_shard_counts.append(extra_shards)
        return replace(
            self, extra=tuple(extra_shard_counts), divided=tuple(split_slices)
        )

    def tasks(self) -> int:
        return math.ceil(
            (self.slices * self.shards + sum(self.extra)) / _SHARDS_PER_TASK
        )

    def first_shard(self, slice_ids: np.ndarray) -> np.ndarray:
        return (
            slice_ids * self.shards
            + lengths_to_offsets(self.extra)[np.searchsorted(self.crowded, slice_ids)]
        )


def _group_by_shard(rows: DataFrame, layout: _Layout) -> GroupedData:
    """Group rows by shard, assigning shards to tasks round-robin. Hashing would skew task sizes."""
    keyed_rows = rows.withColumn("shard", F.col("shard").cast("int"))
    return keyed_rows.repartitionById(layout.tasks(), "shard").groupBy("shard")


def _choose_layout(rows: DataFrame, shards: int, shard_bytes: int) -> _Layout:
    """Choose the slice count from the text size, and add shards where a sample shows skew."""
    total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_slices = math.ceil(total_bytes / (shards * shard_bytes))
    layout = _Layout(
        max(min_slices, rows.sparkSession.sparkContext.defaultParallelism), shards
    )
    if min_slices <= 1:
        return layout

    fraction = min(1.0, _SAMPLED_BYTES_PER_SHARD / shard_bytes)
    extra_shards = (
        F.ceil(F.sum("load") * _TEXT_BYTES_PER_WORD / fraction / shard_bytes) - shards
    )
    skewed_slices = (
        rows.sample(fraction, seed=0)
        .mapInArrow(
            partial(_map_windows, partial(_loads, layout), 2), "slice long, load long"
        )
        .groupBy("slice")
        .agg(extra_shards.alias("extra"))
        .filter("extra > 0")
        .orderBy(F.desc("extra"))
        .take(_MOST_CROWDED)
    )
    extra_by_slice = dict(sorted(skewed_slices))
    return replace(
        layout, crowded=tuple(extra_by_slice), extra=tuple(extra_by_slice.values())
    )


@dataclass(frozen=True)
class _WordChunk:
    """Consecutive words from a block of documents, grouped by segment.

    Windows start at the first ``size`` words. The rest are lookahead to complete those windows.
    """

    block: pa.RecordBatch
    words: Words
    row_of_piece: np.ndarray
    size: int


def _iter_word_chunks(block: pa.RecordBatch, max_words: int) -> Iterator[_WordChunk]:
    data, offsets = from_blobs(block["text"])
    bounds = np.sort(
        np.concatenate([offsets, np.flatnonzero(_IS_SEGMENT_DELIMITER[data])])
    )
    words = Words.split(to_blobs(data, bounds), SEGMENT_DELIMITERS + b" \t")
    segment_rows = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    for start in range(0, len(words), _WORDS_PER_STRETCH):
        size = min(_WORDS_PER_STRETCH, len(words) - start)
        word_offsets = words.offsets[start : start + size + max_words]
        segment_bounds = np.clip(words.bounds - start, 0, len(word_offsets) - 1)
        chunk_words = Words(
            words.data[word_offsets[0] : word_offsets[-1]],
            word_offsets - word_offsets[0],
            segment_bounds,
        )
        yield _WordChunk(block, chunk_words, segment_rows, size)


class _Windows:
    """The windows of a word chunk, each with a row index, start position, size and weight."""

    def __init__(self, chunk: _WordChunk, max_words: int):
        block, words = chunk.block, chunk.words
        self.words = words
        self.langs = Words.split(block["lang"], keep_case=True)
        self.draws = np.asarray(block["draw"])

        positions, doc_indices = (
            np.arange(count, dtype=np.int32) for count in (chunk.size, len(block))
        )
        segments = lengths_to_row_indices(words.counts())[: chunk.size]
        rows = chunk.row_of_piece[segments]
        remaining_words = words.bounds[segments + 1] - positions
        multiword = np.flatnonzero(remaining_words > 1)
        self.rows = np.concatenate([doc_indices, rows, rows[multiword]], dtype=np.int32)
        self.starts = np.concatenate(
            [np.zeros_like(doc_indices), positions, multiword], dtype=np.int32
        )
        self.sizes = np.concatenate(
            [
                np.zeros_like(doc_indices),
                np.ones_like(positions),
                np.minimum(remaining_words[multiword], max_words),
            ],
            dtype=np.int32,
        )
        self.weights = np.ones(len(self.rows), np.uint32)
        self.weights[doc_indices] = np.bincount(rows, minlength=len(block))

        lang_hashes = self.langs.hashes()
        self._word_hashes = words.hashes()
        unigram_hashes = combine_hashes(lang_hashes[rows], self._word_hashes[positions])
        bigram_hashes = combine_hashes(
            unigram_hashes[multiword], self._word_hashes[multiword + 1]
        )
        self._leads = np.concatenate([lang_hashes, unigram_hashes, bigram_hashes])

    def slices(self, layout: _Layout) -> np.ndarray:
        return (self._leads % np.uint64(layout.slices)).view(np.int64)

    def unfold(self, mask: np.ndarray) -> None:
        """Add a window for each proper prefix (two or more words) of the selected windows."""
        expandable = np.flatnonzero(mask & (self.sizes > 2))
        prefix_counts = self.sizes[expandable] - 2
        source_indices = np.repeat(expandable, prefix_counts)
        self.sizes = np.concatenate(
            [self.sizes, concat_ranges(2, prefix_counts)], dtype=np.int32
        )
        self.rows, self.starts, self.weights, self._leads = (
            np.concatenate([values, values[source_indices]])
            for values in (self.rows, self.starts, self.weights, self._leads)
        )

    def hashes(self, mask: np.ndarray) -> np.ndarray:
        """Return a 32-bit hash of the language and all words of each selected window."""
        hashes = self._leads[mask]
        starts = self.starts[mask]
        sizes = self.sizes[mask]
        for position in range(2, sizes.max(initial=0)):
            has_word = sizes > position
            hashes[has_word] = combine_hashes(
                hashes[has_word], self._word_hashes[starts[has_word] + position]
            )
        return (hashes >> 32).view(np.int64)

    def lines(self) -> pa.DictionaryArray:
        """Serialize each window as text, in batches because unjoined words use far more memory."""
        tokens = pa.concat_arrays([self.words.cells(), self.langs.cells()])
        lines = []
        for batch in cuts(self.sizes + 1, _WORDS_PER_JOIN):
            sizes = self.sizes[batch] + 1
            offsets = lengths_to_offsets(sizes)
            token_indices = concat_ranges(self.starts[batch] - 1, sizes)
            token_indices[offsets[:-1]] = len(self.words) + self.rows[batch]
            lines.append(
                pc.binary_join(to_lists(tokens.take(token_indices), offsets), b" ")
            )
        return pa.concat_arrays(lines).dictionary_encode()


def _map_windows(
    work: Callable[[_Windows], pa.RecordBatch],
    max_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to the windows one chunk at a time, as they use more memory than their text."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _BLOCK_BYTES):
            for chunk in _iter_word_chunks(batch[rows], max_words):
                yield work(_Windows(chunk, max_words))
                release_memory()


def _loads(layout: _Layout, windows: _Windows) -> pa.RecordBatch:
    """Count multi-word windows per slice. Unigram windows are pre-aggregated and cause no skew."""
    slice_counts = np.unique(
        windows.slices(layout)[windows.sizes > 1], return_counts=True
    )
    return pa.record_batch(list(slice_counts), ["slice", "load"])


def _partition_windows(layout: _Layout, windows: _Windows) -> pa.RecordBatch:
    """Build one message per destination shard, summing the weights of identical windows."""
    windows.unfold(np.isin(windows.slices(layout), layout.divided))
    lines = windows.lines()
    slice_ids = windows.slices(layout)
    first_shard = layout.first_shard(slice_ids)
    shards = layout.first_shard(slice_ids + 1) - first_shard
    is_split = np.isin(slice_ids, layout.divided)
    first_shard[is_split] += (
        windows.hashes(is_split) % (shards[is_split] // layout.shards) * layout.shards
    )
    shards[is_split] = layout.shards
    shard_ids = first_shard + windows.draws[windows.rows] % shards

    keys = shard_ids << 31 | np.asarray(lines.indices)
    order = np.argsort(keys)
    run_starts = run_offsets(keys[order])[:-1]
    unique_indices = order[run_starts]
    bounds = run_offsets(shard_ids[unique_indices])
    first_indices = unique_indices[bounds[:-1]]
    shard_lines = to_lists(lines.take(unique_indices).dictionary_decode(), bounds)
    weights = np.add.reduceat(windows.weights[order], run_starts, dtype=np.uint32)
    return pa.record_batch(
        {
            "shard": shard_ids[first_indices],
            "first_shard": first_shard[first_indices],
            "shards": shards[first_indices],
            "whole": is_split[first_indices],
            "windows": pc.binary_join(shard_lines, b"\n"),
            "weights": to_blobs(weights, bounds),
        }
    )


def _grow_phrases(
    shard: pa.Table, predicate: Callable[[pa.Array, np.ndarray], np.ndarray]
) -> pa.Table:
    """Count a shard's phrases by increasing length, pruning those that fail ``predicate``."""
    data, _ = from_blobs(pc.binary_join_element_wise(shard["windows"], b"", b"\n"))
    weights, _ = from_blobs(shard["weights"], np.uint32)
    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last_sep = np.flatnonzero(data[separators] == ord("\n"))
    starts = np.concatenate([[0], separators[last_sep[:-1]] + 1])
    current_sep = np.minimum(np.concatenate([[0], last_sep[:-1] + 1]) + 2, last_sep)
    if shard["whole"][0].as_py():
        current_sep = last_sep
    levels = []
    while len(current_sep):
        phrases_and_gaps = to_blobs(
            data, np.column_stack([starts, separators[current_sep]]).ravel()
        )
        phrases = phrases_and_gaps.take(
            2 * np.arange(len(current_sep))
        ).dictionary_encode()
        phrase_ids = np.asarray(phrases.indices)
        counts = np.bincount(phrase_ids, weights).astype(np.int64)
        accepted = predicate(phrases.dictionary, counts)
        levels.append(
            pa.table({"phrase": phrases.dictionary, "count": counts}).filter(accepted)
        )
        can_extend = accepted[phrase_ids] & (current_sep < last_sep)
        starts, current_sep, last_sep, weights = (
            v[can_extend] for v in (starts, current_sep + 1, last_sep, weights)
        )
    return pa.concat_tables(levels)


def _mine_local_phrases(shard: pa.Table, min_count: int) -> pa.Table:
    """First pass: find locally frequent phrases, the candidates for every shard in the slice."""
    support = compute_local_support(min_count, shard["shards"][0].as_py())
    phrases = pa.array([], pa.binary())
    if support > 1:
        phrases = _grow_phrases(shard, lambda _, counts: counts >= support)["phrase"]
    release_memory()
    slice_columns = {
        name: pa.repeat(shard[name][0], len(phrases))
        for name in ("first_shard", "shards")
    }
    return pa.table({**slice_columns, "phrase": phrases})


def _count(shard: pa.Table, candidates: pa.Table, min_count: int) -> pa.Table:
    """Second pass: count the occurrences of each candidate in this shard."""
    schema = pa.schema({"phrase": pa.string(), "count": pa.int64()})
    if not len(shard):
        return schema.empty_table()
    count_all = compute_local_support(min_count, shard["shards"][0].as_py()) == 1
    candidate_phrases = candidates["phrase"].combine_chunks()
    phrase_counts = _grow_phrases(
        shard,
        lambda phrases, _: np.asarray(pc.is_in(phrases, candidate_phrases)) | count_all,
    )
    release_memory()
    return phrase_counts.cast(schema)
