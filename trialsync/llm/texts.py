"""Apply vectorised functions to a text column in bounded slices, and split texts into words."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync.llm.arrays import (
    combine_hashes,
    cuts,
    from_blobs,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    sliding_window_values,
    to_blobs,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
_ROW_BYTES = 512
_LETTERS = string.ascii_letters.encode()
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each. A longer text is never split."""
    return cuts(
        np.asarray(pc.binary_length(texts).fill_null(0)) + _ROW_BYTES, target_bytes
    )


def apply_to_text(
    func: Callable[..., dict],
    fields: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Build a struct of ``fields`` from the named arrays returned by ``func(texts, *extra_cols)``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_bytes(batch.field(0), slice_bytes):
                yield pa.record_batch(func(*batch[rows].flatten())).to_struct_array()
            release_memory()

    return F.arrow_udf(apply, f"struct<{fields}>")(
        F.struct(sanitize_utf8(), *extra_cols)
    )


def filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns that ``annotate`` derives from ``text``, returning the rows unmodified."""
    nested_df = docs.select(F.struct("*").alias("document"), "text")
    return annotate(nested_df).filter(condition).select("document.*")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in one flat buffer, with A-Z lowercased.

    Word ``w`` is ``data[offsets[w]:offsets[w + 1]]``, and text ``t`` has the words from
    ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        *,
        keep_case: bool = False,
    ) -> "Words":
        """Split texts on runs of the ASCII ``separators``. A null text has no words."""
        data, text_offsets = from_blobs(texts)
        content = data.tobytes() if keep_case else data.tobytes().lower()
        in_word = ~np.frombuffer(content.translate(_build_flag_table(separators)), bool)
        follows_word = np.concatenate([[False], in_word])
        follows_word[text_offsets] = False
        is_word_start = in_word & ~follows_word[:-1]
        return cls(
            data=np.frombuffer(content.translate(None, separators), np.uint8),
            offsets=np.flatnonzero(np.append(is_word_start[in_word], True)),
            bounds=np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
        )

    def cut_before(self, characters: bytes) -> "Words":
        """Split words further wherever one of ``characters`` follows an ASCII letter."""
        is_match = np.frombuffer(
            self.data.tobytes().translate(_build_flag_table(characters)), bool
        )
        positions = np.flatnonzero(is_match[1:]) + 1
        is_word_start = np.zeros(len(self.data) + 1, bool)
        is_word_start[positions] = np.frombuffer(_build_flag_table(_LETTERS), bool)[
            self.data[positions - 1]
        ]
        is_word_start[self.offsets] = True
        offsets = np.flatnonzero(is_word_start)
        return Words(
            self.data, offsets, np.searchsorted(offsets, self.offsets[self.bounds])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def cells(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        return to_blobs(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time."""
        lengths = np.diff(self.offsets)
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(0, n_chunks)
        remaining_bytes = np.repeat(lengths, n_chunks) - chunk_offsets
        chunks = sliding_window_values(self.data, np.uint64)[
            np.repeat(self.offsets[:-1], n_chunks) + chunk_offsets
        ]
        chunks &= _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        return np.add.reduceat(
            combine_hashes(remaining_bytes.view(np.uint64), chunks),
            lengths_to_offsets(n_chunks)[:-1],
        )


def _build_flag_table(characters: bytes) -> bytes:
    """Build a translation table that maps ``characters`` to 1 and all other bytes to 0."""
    return bytes(byte in characters for byte in range(256))
