"""NumPy and Arrow helpers for use inside a Spark task.

Variable-length rows are stored flattened: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into order-sensitive 64-bit hashes."""
    mixed = left * _GOLDEN_GAMMA + right
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine_hashes_scalar(left: int, right: int) -> int:
    """Compute :func:`combine_hashes` for a single pair, avoiding array overhead."""
    mixed = (left * int(_GOLDEN_GAMMA) + right) % 2**64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed = (mixed ^ mixed >> shift) * int(multiplier) % 2**64
    return mixed ^ mixed >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs of integers in ``[0, 2 ** 31)`` and return them in ascending order."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def cuts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Batch consecutive rows into slices that exceed ``limit`` by at most their last row's size."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise(bounds))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into one binary value to avoid per-element serialization in Spark."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array, treating nulls as empty."""
    blobs = blobs.cast(pa.large_binary()).fill_null(b"")
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def sliding_window_values(data: np.ndarray, dtype) -> np.ndarray:
    """Return the little-endian value at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive tasks and would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class IntHashTable:
    """A vectorized hash table mapping non-negative 64-bit keys to integers."""

    MISSING = -1

    def __init__(self):
        self._allocate(bits=10)

    def __len__(self) -> int:
        return self._count

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if 3 * (self._count + len(keys)) > len(self._keys):
            occupied = self._keys != self.MISSING
            keys = np.concatenate([keys, self._keys[occupied]])
            values = np.concatenate([values, self._values[occupied]])
            self._allocate(bits=(3 * len(keys)).bit_length())
        self._count += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _allocate(self, bits: int) -> None:
        self._bits, self._count = bits, 0
        self._keys = np.full(1 << bits, self.MISSING, np.int64)
        self._values = np.full(1 << bits, self.MISSING, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        slots = (keys.view(np.uint64) * _GOLDEN_GAMMA >> (64 - self._bits)).view(
            np.int64
        )
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != self.MISSING))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) & (
                len(self._keys) - 1
            )
            slot_keys = self._keys[next_slots]
            collisions = collisions[
                (slot_keys != keys[collisions]) & (slot_keys != self.MISSING)
            ]
        return slots
