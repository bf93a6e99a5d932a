"""Find strings at edit distance one in sorted lists, using dynamic programming on shared prefixes.

Each query string is compared with the candidates after it. Row d of the edit distance matrix
depends only on the candidate's first d characters, so rows up to the longest common prefix (LCP) of
adjacent candidates are reused. For a maximum distance of one, only three cells per row matter. Once
all three exceed one, every candidate with that prefix is pruned. The scan is vectorised across all
queries and computes one row per step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trialsync.llm.arrays import from_blobs, lengths_to_row_indices, concat_ranges

_END_OF_LIST = -1


class SortedLists:
    """Lists of short, distinct strings in ascending order; list ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array, offsets: np.ndarray):
        self.lengths = np.asarray(pc.utf8_length(texts)).astype(np.int64)
        self.rows_computed = 0
        n_texts = len(texts)
        self._width = self.lengths.max(initial=0)
        # Column d + 1 holds character d. The padding never matches a character.
        self._letters = np.full((n_texts, self._width + 2), -1, np.int32)
        code_points = from_blobs(texts)[0].tobytes().decode().encode("utf-32-le")
        char_idx = lengths_to_row_indices(self.lengths), concat_ranges(1, self.lengths)
        self._letters[char_idx] = np.frombuffer(code_points, np.int32)

        self._lcp = np.zeros(n_texts + 1, np.int64)
        self._lcp[1:n_texts] = np.argmax(
            self._letters[1:, 1:] != self._letters[:-1, 1:], axis=1
        )
        self._lcp[offsets] = _END_OF_LIST
        # Skip table: for each string and prefix length, the next string without that prefix.
        self._skip = np.empty((n_texts, self._width + 1), np.int32)
        for depth in range(self._width + 1):
            boundaries = np.flatnonzero(self._lcp < depth)
            self._skip[:, depth] = np.repeat(boundaries[1:], np.diff(boundaries))

    def is_prefix(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return whether the earlier string of each pair is a prefix of the later one."""
        return self._skip[earlier, self.lengths[earlier]] > later

    def one_edit_apart(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index pairs at Levenshtein distance one within each list, each pair once."""
        # Initialise each string's rows for its own prefixes: the diagonal and its adjacent cells.
        dp_rows = np.tile(
            np.array([1, 0, 1], np.int8), (len(self.lengths), self._width + 1, 1)
        )
        query = np.arange(len(self.lengths))
        candidate, depth = query + 1, self._lcp[1:]
        while (is_active := depth != _END_OF_LIST).any():
            query, candidate, depth = (
                query[is_active],
                candidate[is_active],
                depth[is_active] + 1,
            )
            char = self._letters[candidate, depth]
            mismatches = [
                self._letters[query, depth + shift] != char for shift in (-1, 0, 1)
            ]
            low, middle, high = dp_rows[query, depth - 1].T
            low = np.minimum(low + mismatches[0], middle + 1)
            middle = np.minimum(middle + mismatches[1], np.minimum(low, high) + 1)
            high = np.minimum(high + mismatches[2], middle + 1)
            dp_rows[query, depth] = np.column_stack([low, middle, high])
            self.rows_computed += len(query)

            at_end, length_diff = (
                depth == self.lengths[candidate],
                self.lengths[query] - depth,
            )
            distance = np.select(
                [length_diff == shift for shift in (-1, 0, 1)], [low, middle, high], 2
            )
            is_match = at_end & (distance == 1)
            yield query[is_match], candidate[is_match]

            can_prune = np.minimum(np.minimum(low, middle), high) > 1
            candidate = np.where(
                can_prune, self._skip[candidate, depth], candidate + at_end
            )
            depth = np.where(can_prune | at_end, self._lcp[candidate], depth)
