"""Wu-Manber multi-pattern search for fixed-length word sequences.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994). This version matches words
instead of characters, and advances many cursors at once so that each step is vectorised.
"""

import numpy as np
import pyarrow.compute as pc

from trialsync.llm.arrays import (
    combine_hashes,
    distinct_pairs,
    from_blobs,
    concat_ranges,
    run_offsets,
    to_blobs,
)
from trialsync.llm.texts import Words

_WORDS_PER_CURSOR = 64


class WuManber:
    """Search tables for the patterns of ``length`` words that begin at ``starts`` in ``words``.

    Patterns are deduplicated. A pattern's origin is the set of its source texts, and identical sets
    share an origin id, so a prompt shared by many texts is one origin regardless of its length.
    """

    def __init__(self, words: Words, starts: np.ndarray, length: int):
        self.length = length
        self._words = words
        self._block = min(3, (length + 1) // 2)
        self._bits = max(16, (8 * len(starts)).bit_length())
        hashes = words.hashes()

        last_block = length - self._block
        self._shifts = np.full(
            1 << self._bits, last_block + 1, np.min_scalar_type(length)
        )
        for offset in range(last_block + 1):
            self._shifts[self._buckets(hashes, starts + offset)] = last_block - offset

        keys = self._bucket_keys(hashes, starts)
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        duplicates = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        duplicates = duplicates[
            self._equal(words, starts[duplicates], starts[duplicates - 1])
        ]
        distinct = np.delete(np.arange(len(keys)), duplicates)
        self._keys = keys[distinct]
        self._starts = starts[distinct]

        pattern_ids = np.searchsorted(distinct, np.arange(len(keys)), side="right") - 1
        pattern_ids, sources = distinct_pairs(pattern_ids, words.text_of(starts))
        origins = to_blobs(sources, run_offsets(pattern_ids)).dictionary_encode()
        self._origins = np.asarray(origins.indices)
        self._sources, self._source_offsets = from_blobs(origins.dictionary, np.int64)

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and origin id of every match within a single text."""
        starts = self._scan(hashes)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        keys = self._bucket_keys(hashes, starts)
        offsets = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - offsets
        starts = np.repeat(starts, counts)
        pattern_ids = concat_ranges(offsets, counts)
        is_match = self._equal(words, starts, self._starts[pattern_ids])
        return starts[is_match], self._origins[pattern_ids[is_match]]

    def sources(self, origin_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated source text indices of the origins, and the count per origin."""
        offsets = self._source_offsets[origin_ids]
        counts = self._source_offsets[origin_ids + 1] - offsets
        return self._sources[concat_ranges(offsets, counts)], counts

    def _scan(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate match positions that the shift table cannot rule out."""
        n_positions = len(hashes) - self.length + 1
        cursors = np.arange(0, n_positions, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._buckets(hashes, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _buckets(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return _hash_ngrams(hashes, block_starts, self._block) >> (64 - self._bits)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build sort keys from the last block's bucket (high bits) and a prefix hash (low bits)."""
        last_block = self.length - self._block
        buckets = self._buckets(hashes, starts + last_block)
        return (
            buckets << (64 - self._bits)
            | _hash_ngrams(hashes, starts, last_block) >> self._bits
        )

    def _equal(
        self, words: Words, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        actual = words.cells()
        expected = self._words.cells()
        all_equal = np.ones(len(starts), bool)
        for offset in range(self.length):
            matches = pc.equal(
                actual.take(starts + offset), expected.take(pattern_starts + offset)
            )
            all_equal &= np.asarray(matches)
        return all_equal


def _hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    result = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        result = combine_hashes(result, hashes[starts + offset])
    return result
