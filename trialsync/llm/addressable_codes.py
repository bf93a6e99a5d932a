"""Directly addressable codes (DACs): variable-length integer encoding with random access.

See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of those that need one, and so on. A bitmap flags the chunks
that continue; a chunk's rank (the number of set bits before it) is its index on the next level.

A sequence is stored as little-endian 64-bit words::

    number of levels
    per level: chunk width in bits, number of chunks
    per level: the chunks, bit-packed in groups of 64
               the continuation bitmap             (not on the last level)
               the rank at every 512th chunk       (not on the last level)
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_WORDS_PER_RANK = 8
_BITS_PER_FLAG = 1 + 1 / _WORDS_PER_RANK


def encode_sequence(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit integers as 64-bit words, choosing chunk widths that minimise size."""
    widths = _choose_chunk_widths(values)
    header, body = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        body.append(_pack(values & ((1 << width) - 1), width))
        if level < len(widths):
            high_bits = values >> width
            has_next_chunk = high_bits > 0
            bitmap = np.packbits(
                np.pad(has_next_chunk, (0, -len(high_bits) % 64)), bitorder="little"
            )
            popcounts = np.bitwise_count(bitmap.view("<u8")).astype(np.uint64)
            body += [
                bitmap.view("<u8"),
                (np.cumsum(popcounts) - popcounts)[::_WORDS_PER_RANK],
            ]
            values = high_bits[has_next_chunk]
    return np.concatenate([np.array(header, "<u8"), *body])


class _Level(NamedTuple):
    """A level's chunk width and count, and the word offsets of its chunks, bitmap and ranks."""

    width: int
    size: int
    chunks: int
    marks: int
    ranks: int


class CodedSequence:
    """An encoded sequence accessed through ``read(offset, count)``, which returns a word range."""

    def __init__(self, read: Callable[[int, int], np.ndarray]):
        self._read = read
        level_headers = read(1, 2 * int(read(0, 1)[0])).reshape(-1, 2).tolist()
        self._levels = []
        chunks_offset = 1 + 2 * len(level_headers)
        for width, size in level_headers:
            num_groups = -(-size // 64)
            bitmap_offset = chunks_offset + num_groups * width
            self._levels.append(
                _Level(
                    width,
                    size,
                    chunks_offset,
                    bitmap_offset,
                    bitmap_offset + num_groups,
                )
            )
            chunks_offset = (
                bitmap_offset + num_groups + -(-num_groups // _WORDS_PER_RANK)
            )

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, index: int) -> int:
        """Decode the value at ``index``, reading at most eleven words per level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            chunk = self._bits(level.chunks, index * level.width, level.width)
            value = value | chunk << shift
            shift = shift + level.width
            if level is self._levels[-1]:
                break
            block, bit_offset = divmod(index, 64 * _WORDS_PER_RANK)
            bitmap = self._bits(level.marks, index - bit_offset, bit_offset + 1)
            if not bitmap >> bit_offset:
                break
            index = int(self._read(level.ranks + block, 1)[0]) + bitmap.bit_count() - 1
        return value

    def values(self) -> np.ndarray:
        """Decode the entire sequence."""
        high_bits = None
        for level in reversed(self._levels):
            words = self._read(level.chunks, level.marks - level.chunks)
            values = _unpack(words, level.width)[: level.size]
            if high_bits is not None:
                bitmap = self._read(level.marks, level.ranks - level.marks).view(
                    np.uint8
                )
                continued_indices = np.flatnonzero(
                    np.unpackbits(bitmap, bitorder="little").view(bool)
                )
                values[continued_indices] |= high_bits << level.width
            high_bits = values
        return high_bits

    def _bits(self, base_offset: int, start_bit: int, num_bits: int) -> int:
        word_index, bit_offset = divmod(start_bit, 64)
        words = self._read(base_offset + word_index, -(-(bit_offset + num_bits) // 64))
        return int.from_bytes(words.tobytes(), "little") >> bit_offset & (
            (1 << num_bits) - 1
        )


def _choose_chunk_widths(values: np.ndarray) -> list[int]:
    """Choose the chunk widths by dynamic programming over each level's starting bit."""
    num_bits = int(values.max(initial=1)).bit_length()
    chunk_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, num_bits)),
    ]
    best_by_start_bit = {}
    for start_bit in reversed(range(num_bits)):
        candidates = [
            (chunk_counts[start_bit] * (num_bits - start_bit), [num_bits - start_bit])
        ]
        for end_bit, (cost, widths) in best_by_start_bit.items():
            level_cost = chunk_counts[start_bit] * (
                end_bit - start_bit + _BITS_PER_FLAG
            )
            candidates.append((level_cost + cost, [end_bit - start_bit, *widths]))
        best_by_start_bit[start_bit] = min(candidates)
    return best_by_start_bit[0][1]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    groups = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64)
    words = np.zeros((width, len(groups)), "<u8")
    for chunk_index, column in enumerate(groups.T):
        word_index, shift = divmod(chunk_index * width, 64)
        column = column.astype(np.uint64)
        words[word_index] |= column << shift
        if shift + width > 64:
            words[word_index + 1] |= column >> (64 - shift)
    return words.T.ravel()


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(words.reshape(-1, width).T)
    columns = np.empty((64, words.shape[1]), np.uint32)
    for chunk_index in range(64):
        word_index, shift = divmod(chunk_index * width, 64)
        column = words[word_index] >> shift
        if shift + width > 64:
            column |= words[word_index + 1] << (64 - shift)
        columns[chunk_index] = column & ((1 << width) - 1)
    return columns.T.ravel()
