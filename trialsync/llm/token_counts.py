"""Count tokens without materialising them, by running a compiled transducer over chunks of text.

All chunks of a slice are processed in parallel, each from all of its possible entry states. This
gives each chunk a transition map from entry state to exit state and token count. Composing these
maps is associative, so a parallel prefix scan yields the cumulative count after every chunk. See
Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines" (ASPLOS 2014).
"""

import re
import unicodedata
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

from trialsync.llm.arrays import IntHashTable, lengths_to_offsets
from trialsync.llm.bpe_transducer import START, CountingTransducer
from trialsync.llm.sharing import share
from trialsync.llm.texts import apply_to_text

_SLICE_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, *, chunk_size: int = 128
) -> DataFrame:
    """Add or replace the ``n_bytes`` and ``n_tokens`` columns, computed over the full ``text``.

    ``tokenizer_path`` is the JSON file of a BPE tokenizer with end-of-word markers; other kinds are
    rejected. The count matches the ``tokenizers`` library with no special tokens added, and a
    special token's string within a text counts as one. Null and empty texts have zero bytes and
    tokens. Duplicate rows get identical results, and empty input gives empty output.
    ``chunk_size``, in characters, affects only performance.
    """
    transducer = share(docs.sparkSession, CountingTransducer(tokenizer_path))
    count_func = partial(_count, transducer, chunk_size)
    counts = apply_to_text(count_func, "n_tokens:long", slice_bytes=_SLICE_BYTES)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": counts["n_tokens"]})


def _count(shared: Broadcast, chunk_size: int, texts: pa.Array) -> dict:
    transducer = shared.value
    transducer.trim()
    special_tokens = sorted(transducer.special_tokens, key=len, reverse=True)
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
    padded_texts, special_counts = [], []
    for text in texts.fill_null("").to_pylist():
        text, n_special = special_pattern.subn(" ", text)
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        # Pad with spaces to end the last word, reset to the start state, and fill the last chunk.
        padded_texts.append(text + " " * (chunk_size - len(text) % chunk_size))
        special_counts.append(n_special)
    characters = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    transition_maps = _build_transition_maps(
        transducer, characters.reshape(-1, chunk_size)
    )
    totals = _scan_token_counts(*transition_maps)[
        lengths_to_offsets([len(text) // chunk_size for text in padded_texts])
    ]
    return {"n_tokens": np.diff(totals) + special_counts}


def _build_transition_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Map each chunk and entry slot to the next chunk's entry slot and the emitted token count.

    Slot 0 is the start state. The others are the previous chunk's possible exit states. Since a
    word boundary resets the transducer, there is usually one, and a few within a very long word.
    """
    slot_lookup = IntHashTable()
    n_slots = np.ones(len(chunks) + 1, np.int64)
    chunk_idx = np.arange(len(chunks))
    states = np.full(len(chunk_idx), START)
    slots = np.zeros(len(chunk_idx), np.int64)
    slot_lookup.add(np.arange(len(chunks) + 1) << 32 | START, n_slots - 1)
    passes, cache = [], {}
    while len(chunk_idx):
        if len(passes) < 2:
            states, n_emitted = _run_transducer(transducer, chunks[chunk_idx], states)
        else:
            states, n_emitted = _run_transducer_cached(
                transducer, chunks[chunk_idx], states, cache
            )
        # Each chunk is processed at most once per pass, so these keys are unique.
        exit_keys = (chunk_idx + 1) << 32 | states
        is_new = slot_lookup.get(exit_keys) == IntHashTable.MISSING
        slot_lookup.add(exit_keys[is_new], n_slots[chunk_idx[is_new] + 1])
        n_slots[chunk_idx[is_new] + 1] += 1
        next_slots = slot_lookup.get(exit_keys)
        passes.append((chunk_idx, slots, next_slots, n_emitted))
        is_new &= chunk_idx + 1 < len(chunks)
        chunk_idx = chunk_idx[is_new] + 1
        states = states[is_new]
        slots = next_slots[is_new]
    transitions, counts = np.zeros((2, len(chunks), n_slots.max()), np.int64)
    for chunk_idx, slots, next_slots, n_emitted in passes:
        transitions[chunk_idx, slots], counts[chunk_idx, slots] = next_slots, n_emitted
    return transitions, counts


def _run_transducer(
    transducer: CountingTransducer, chunks: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Process all chunks in lockstep and return their exit states and emitted token counts."""
    n_emitted = np.zeros(len(chunks), np.int64)
    for characters in np.ascontiguousarray(chunks.T):
        states, n_tokens = transducer.step(states, characters)
        n_emitted += n_tokens
    return states, n_emitted


def _run_transducer_cached(
    transducer: CountingTransducer, chunks: np.ndarray, states: np.ndarray, cache: dict
) -> np.ndarray:
    """Memoise :func:`_run_transducer` for very long words, where chunks tend to repeat."""
    keys = list(zip(map(np.ndarray.tobytes, chunks), states.tolist()))
    if cache_misses := [index for index, key in enumerate(keys) if key not in cache]:
        results = zip(
            *_run_transducer(transducer, chunks[cache_misses], states[cache_misses])
        )
        cache.update(zip((keys[index] for index in cache_misses), results))
    return np.array([cache[key] for key in keys]).T


def _scan_token_counts(transitions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count at every chunk boundary, using a Hillis-Steele scan."""
    stride = 1
    while stride < len(counts):
        next_slots = transitions[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], next_slots, axis=1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], next_slots, axis=1
        )
        stride *= 2
    return np.concatenate([[0], counts[:, 0]])
