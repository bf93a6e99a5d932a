"""Hashed word shingle sets, and pairwise comparison of a bounded number of them within a task."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from trialsync.llm.arrays import (
    combine_hashes,
    from_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from trialsync.llm.texts import Words

# Probability that the sketch filter misses a pair exactly at the threshold. It drops fast above it.
_FALSE_NEGATIVE_RATE = 1e-8
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Sets:
    """Sets of 64-bit hashes, each sorted in ascending order."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Sets":
        """Build each text's set of ``width``-word shingles. A shorter text yields one shingle."""
        words = Words.split(texts)
        counts = words.counts()
        # Zero-pad every text so that a short one still fills a shingle.
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
        shingles = np.zeros(len(hashes) - width + 1, np.uint64)
        for shift in range(width):
            shingles = combine_hashes(shingles, hashes[shift : shift + len(shingles)])
        sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        values = shingles[
            concat_ranges(words.bounds[:-1] + width * np.arange(len(counts)), sizes)
        ]
        values = values.view(np.int64)
        offsets = lengths_to_offsets(sizes)
        for text_shingles in np.split(values, offsets[1:-1]):
            text_shingles.sort()
        distinct_idx = run_offsets(lengths_to_row_indices(sizes), values)[:-1]
        return cls(values[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Sets":
        """Load sets from an Arrow list array."""
        return cls(*from_lists(lists))

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def bottom(self, k: int) -> "Sets":
        """Return the bottom-k sketch of each set: its ``k`` smallest values."""
        sizes = np.minimum(self.sizes, k)
        return Sets(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            lengths_to_offsets(sizes),
        )

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return Sets(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Equal sets have equal checksums."""
        hashes = self.values.view(np.uint64)
        prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(hashes), np.cumsum(
            combine_hashes(hashes, np.uint64(1))
        )
        return np.diff(prefix_sums[self.offsets], axis=0)

    def overlaps(self) -> np.ndarray:
        """Compute the intersection size of each pair of sets ``i < j`` using an inverted index."""
        n_sets = len(self.sizes)
        order = np.argsort(self.values, kind="stable")
        postings = lengths_to_row_indices(self.sizes)[order]
        bounds = run_offsets(self.values[order])
        starts, lengths = bounds[:-1], np.diff(bounds)
        is_long = lengths > max(1, n_sets // 64)

        overlaps = np.zeros((n_sets, n_sets), np.int64)
        cursors = concat_ranges(starts[~is_long], lengths[~is_long] - 1)
        ends = np.repeat(bounds[1:][~is_long], lengths[~is_long] - 1)
        distance = 1
        while len(cursors):
            np.add.at(
                overlaps.ravel(),
                postings[cursors] * n_sets + postings[cursors + distance],
                1,
            )
            distance += 1
            cursors, ends = (
                cursors[cursors + distance < ends],
                ends[cursors + distance < ends],
            )

        # Long posting lists are cheaper to process as columns of an incidence matrix.
        starts = starts[is_long]
        lengths = lengths[is_long]
        for batch_start in range(0, len(starts), _COLUMNS_PER_PRODUCT):
            batch = slice(batch_start, batch_start + _COLUMNS_PER_PRODUCT)
            incidence = np.zeros((n_sets, len(starts[batch])), np.float32)
            incidence[
                postings[concat_ranges(starts[batch], lengths[batch])],
                lengths_to_row_indices(lengths[batch]),
            ] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return np.triu(overlaps, 1)


class Similarity:
    """Approximate (sketch-based) and exact tests of set pairs against a Jaccard threshold."""

    def __init__(self, threshold: float, sketch_size: int):
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.sketch_size = sketch_size
        # Minimum overlap for a pair to remain a candidate, indexed by union sketch size.
        self.least_shared = np.array(
            [
                _binomial_lower_bound(size, threshold)
                for size in range(2 * sketch_size + 1)
            ]
        )

    def plausible(self, sketches: Sets) -> np.ndarray:
        """Return a mask of the pairs of bottom-k sketches that could belong to similar sets.

        Two sketches contain every value of both sets up to the smaller of their maxima. Those
        values are a uniform sample of the union, so their overlap estimates the Jaccard similarity.
        """
        cutoffs = sketches.values[sketches.offsets[1:] - 1]
        cutoffs[sketches.sizes < self.sketch_size] = np.iinfo(np.int64).max
        sketch_arrays = np.split(sketches.values, sketches.offsets[1:-1])
        sample_sizes = np.array(
            [sketch.searchsorted(cutoffs, side="right") for sketch in sketch_arrays]
        )
        overlaps = sketches.overlaps()
        return overlaps >= self.least_shared[sample_sizes + sample_sizes.T - overlaps]

    def confirmed(self, sets: Sets) -> np.ndarray:
        """Return a mask of the pairs that pass both the sketch filter and the exact Jaccard test.

        Sets with no candidate pair after the sketch filter skip the exact comparison.
        """
        adjacency = self.plausible(sets.bottom(self.sketch_size))
        candidate_idx = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        candidates = sets.take(candidate_idx)
        overlaps = candidates.overlaps()
        union_sizes = candidates.sizes[:, None] + candidates.sizes - overlaps
        meets_threshold = (
            self.threshold.denominator * overlaps
            >= self.threshold.numerator * union_sizes
        )
        adjacency[np.ix_(candidate_idx, candidate_idx)] &= meets_threshold
        return adjacency


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest index in its connected component."""
    roots = np.arange(len(adjacency))
    low, high = np.nonzero(adjacency)
    while len(low):
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = np.sort([roots[low], roots[high]], axis=0)
        low, high = edges[:, edges[0] != edges[1]]
    return roots


def _binomial_lower_bound(trials: int, probability: float) -> int:
    """Return the largest success count that is reached with near certainty, and at least one."""
    cdf = accumulate(
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(trials)
    )
    return max(1, sum(tail <= _FALSE_NEGATIVE_RATE for tail in cdf))
