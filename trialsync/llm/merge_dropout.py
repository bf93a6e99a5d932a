"""SentencePiece byte-pair encoding (BPE) with deterministic BPE-dropout, and decoding.

The encoder keeps a priority queue of adjacent symbol pairs that form a piece and always merges the
highest-scoring pair, breaking ties by leftmost position. With dropout (Provilkov, Emelianenko and
Voita, ACL 2020), a candidate merge may be skipped instead. The decision is a hash of the text's
key, the position and the piece, so the output does not depend on partitioning or retries.
"""

import heapq
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from trialsync.llm.arrays import (
    IntHashTable,
    combine_hashes,
    combine_hashes_scalar,
    from_blobs,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_blobs,
    to_lists,
)

_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000
_DELETED = -1
# A queue entry sorts by score rank, then position, and stores the piece id in its low bits.
_PIECE_BITS, _PLACE_BITS = 24, 6
_PIECE_MASK = (1 << _PIECE_BITS) - 1
_NO_MERGE = np.iinfo(np.int64).max
_MAX_VECTORISED_LENGTH = 1 << _PLACE_BITS
_PROBE_TEXT = "  The quick\tbrown Ｆox jumps over 1,234 \U0001f9ad's  extraordinarily\n"


class _Dropout(NamedTuple):
    """The dropout rate for candidate merges and a hash key for each character."""

    rate: float
    keys: np.ndarray

    def skips(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        hashes = combine_hashes(self.keys[positions], pieces.view(np.uint64)) >> 1
        return hashes < int(self.rate * 2**63)

    def skips_one(self, position: int, piece: int) -> bool:
        return combine_hashes_scalar(self.keys.item(position), piece) >> 1 < int(
            self.rate * 2**63
        )


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, path: str | Path):
        model = SentencePieceProcessor(model_file=str(path))
        self._size = model.get_piece_size()
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in range(self._size)
            if not any(is_special(piece) for is_special in special_checks)
        }
        self._bytes = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._unknown = model.unk_id()

        piece_bytes = {piece: text.encode() for text, piece in vocab.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self._bytes.tolist())
        }
        piece_bytes[self._unknown] = model.decode([self._unknown]).encode()
        self._surfaces = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self._size)]
        )
        self._opens_word = np.zeros(self._size, bool)
        self._opens_word[[piece for text, piece in vocab.items() if text[0] == " "]] = (
            True
        )

        # Out-of-vocabulary characters get temporary ids above the vocabulary until byte fallback.
        self._symbols = np.arange(self._size, self._size + _CODE_POINTS, dtype=np.int32)
        char_pieces = {
            ord(text): piece for text, piece in vocab.items() if len(text) == 1
        }
        self._symbols[list(char_pieces)] = list(char_pieces.values())
        scores = [-model.get_score(piece) for piece in range(self._size)]
        self._merges = self._entries(
            vocab, np.unique_inverse(scores).inverse_indices.tolist()
        )
        self._merge_table = IntHashTable()
        self._merge_table.add(
            np.array(list(self._merges)), np.array(list(self._merges.values()))
        )

        probe = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0.0)
        if not model.is_byte(int(self._bytes[0])) or probe[0].as_py() != model.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} is not a lossless byte-pair model with byte fallback"
            )

    def encode(
        self, texts: pa.Array, keys: np.ndarray, dropout_rate: float
    ) -> pa.ListArray:
        """Encode each text as token ids. Null and empty texts produce an empty list."""
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in prefixed], np.int64)
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        symbols = self._symbols.take(code_points).astype(np.int64)
        dropout = _Dropout(
            dropout_rate, concat_ranges(keys.view(np.int64), lengths).view(np.uint64)
        )

        # Split between characters that are never adjacent in a piece; the runs merge independently.
        candidates = np.append(
            self._candidates(symbols[:-1], symbols[1:]), IntHashTable.MISSING
        )
        candidates[offsets[1:] - 1] = IntHashTable.MISSING
        ends = np.flatnonzero(candidates == IntHashTable.MISSING) + 1
        candidates &= _NO_MERGE
        run_lengths = np.diff(ends, prepend=0)
        for run_length in np.unique(run_lengths[run_lengths > 1]).tolist():
            starts = ends[run_lengths == run_length] - run_length
            if run_length <= _MAX_VECTORISED_LENGTH:
                self._merge_in_step(symbols, candidates, starts, run_length, dropout)
            else:
                for start in starts.tolist():
                    run = slice(start, start + run_length)
                    run_dropout = _Dropout(dropout_rate, dropout.keys[run])
                    symbols[run] = self._merge_by_heap(
                        symbols[run].tolist(), run_dropout
                    )
        remaining = np.flatnonzero(symbols != _DELETED)
        return self._with_byte_fallback(
            symbols[remaining], np.searchsorted(remaining, offsets)
        )

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        """Decode id lists to bytes, skipping control ids and treating invalid ids as unknown."""
        pieces = np.asarray(pc.list_flatten(ids).fill_null(self._unknown))
        pieces = np.where((pieces >= 0) & (pieces < self._size), pieces, self._unknown)
        data, piece_offsets = from_blobs(self._surfaces.take(pieces))
        offsets = piece_offsets[from_lists(ids)[1]]
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_pieces = pieces[np.searchsorted(piece_offsets, starts, side="right") - 1]
        prefix_spaces = starts[self._opens_word[first_pieces]]
        offsets = offsets - np.searchsorted(prefix_spaces, offsets)
        return to_blobs(np.delete(data, prefix_spaces), offsets)

    def _entries(self, vocab: dict[str, int], ranks: list[int]) -> dict[int, int]:
        """Map each mergeable symbol pair to its queue entry.

        Character pairs that are adjacent only inside a longer piece map to ``_NO_MERGE``.
        """
        entries = {}
        for text, piece in vocab.items():
            symbols = self._symbols[list(map(ord, text))].tolist()
            for split in range(1, len(text)):
                entries.setdefault(
                    symbols[split - 1] << _PIECE_BITS | symbols[split], _NO_MERGE
                )
                left = symbols[0] if split == 1 else vocab.get(text[:split])
                right = (
                    symbols[-1] if split == len(text) - 1 else vocab.get(text[split:])
                )
                if left is not None and right is not None:
                    entry = ranks[piece] << (_PLACE_BITS + _PIECE_BITS) | piece
                    entries[left << _PIECE_BITS | right] = entry
        return entries

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merge_table.get(left << _PIECE_BITS | right)

    def _merge_in_step(
        self,
        all_symbols: np.ndarray,
        candidates: np.ndarray,
        starts: np.ndarray,
        size: int,
        dropout: _Dropout,
    ) -> None:
        """Merge equal-length runs in place, processing one candidate per run in each iteration.

        The arrays have one row per offset within a run and one column per run. ``prev_idx`` and
        ``next_idx`` form a doubly linked list of the remaining symbols.
        """
        n_runs = len(starts)
        offsets = np.arange(size)[:, None]
        positions = (starts + offsets).ravel()
        symbols = all_symbols[positions]
        queues = candidates[positions].reshape(size, n_runs) | offsets << _PIECE_BITS
        entries = queues.ravel()
        prev_idx = np.arange(size * n_runs) - n_runs
        next_idx = np.arange(size * n_runs) + n_runs

        def update_candidates(left: np.ndarray, right: np.ndarray) -> None:
            merges = self._candidates(symbols[left], symbols[right]) & _NO_MERGE
            entries[left] = merges | left // n_runs << _PIECE_BITS

        while True:
            best = queues.min(axis=0)
            active_runs = np.flatnonzero(best != _NO_MERGE)
            if not len(active_runs):
                break
            best = best[active_runs]
            left = (
                best >> _PIECE_BITS & (_MAX_VECTORISED_LENGTH - 1)
            ) * n_runs + active_runs
            entries[left] = _NO_MERGE
            accepted = ~dropout.skips(positions[left], best & _PIECE_MASK)
            left = left[accepted]
            right = next_idx[left]
            symbols[left], symbols[right] = best[accepted] & _PIECE_MASK, _DELETED
            entries[right] = _NO_MERGE
            next_idx[left] = successors = next_idx[right]
            in_bounds = np.flatnonzero(successors < len(symbols))
            prev_idx[successors[in_bounds]] = left[in_bounds]
            update_candidates(left[in_bounds], successors[in_bounds])
            left = left[left >= n_runs]
            update_candidates(prev_idx[left], left)
        all_symbols[positions] = symbols

    def _merge_by_heap(self, symbols: list[int], dropout: _Dropout) -> list[int]:
        """Merge one long run using a heap, since a full scan per merge would be quadratic."""
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and (right := next_idx[left]) < len(symbols):
                entry = self._merges.get(
                    symbols[left] << _PIECE_BITS | symbols[right], _NO_MERGE
                )
                if entry != _NO_MERGE:
                    candidate = (
                        entry >> _PIECE_BITS,
                        left,
                        next_idx[right],
                        entry & _PIECE_MASK,
                    )
                    heapq.heappush(heap, candidate)

        for left in range(len(symbols)):
            push_candidate(left)
        while heap:
            _, left, end, piece = heapq.heappop(heap)
            right = next_idx[left]
            is_stale = (
                symbols[left] == _DELETED or right >= end or next_idx[right] != end
            )
            if not is_stale and not dropout.skips_one(left, piece):
                symbols[left], symbols[right] = piece, _DELETED
                next_idx[left], prev_idx[end] = end, left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        oov_indices = np.flatnonzero(symbols >= self._size)
        characters = pa.array(
            map(chr, (symbols[oov_indices] - self._size).tolist()), pa.string()
        )
        data, byte_offsets = from_blobs(characters)
        widths = np.ones(len(symbols), np.int64)
        widths[oov_indices] = np.diff(byte_offsets)
        ids = np.repeat(symbols.astype(np.int32), widths)
        id_offsets = lengths_to_offsets(widths)
        ids[concat_ranges(id_offsets[oov_indices], widths[oov_indices])] = self._bytes[
            data
        ]
        return to_lists(ids, id_offsets[offsets])
