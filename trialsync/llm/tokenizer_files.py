"""Finding tokenizer files, and encoding texts with those of the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trialsync.llm.arrays import from_lists, lengths_to_offsets, to_lists
from trialsync.llm.texts import Words, slice_by_bytes

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# The settings of a word-level tokenizer, as its JSON file states them.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_REMEMBERED_BYTES = 32 << 20
_BYTES_PER_CALL = 1 << 20
# A word-level tokenizer makes each digit a token, so one can mark the ends of words in a row.
_SENTINEL = "0"


def tokenizer_path(name: str) -> Path:
    """A tokenizer file by its absolute path, or by its name in the folder ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ".")) / name


def is_word_level(definition: dict) -> bool:
    """Whether a tokenizer drops white space and encodes what lies between without context."""
    return (
        (definition.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORD_SPLITTERS
        and not definition["model"].get("dropout")
        and not any(
            token["normalized"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in definition["added_tokens"]
        )
    )


class TextEncoder:
    """The library's ids for whole texts, without added tokens, truncation or padding.

    A word-level tokenizer is asked once per distinct word, and the first words that a process
    meets, which are mostly the frequent ones, are remembered up to a fixed size. Broadcast the
    encoder, and a worker keeps them from task to task.
    """

    def __init__(self, path: str | Path):
        definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        added = "".join(token["content"] for token in settings["added_tokens"])
        self._by_word = is_word_level(settings) and _SENTINEL not in added
        self._punctuation = "".join(set(string.punctuation) - set(added)).encode()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the offsets of each. A null text is empty."""
        if not self._by_word:
            return from_lists(self._ask_library(texts.fill_null("")))
        words = Words.split(texts, keep_case=True).cut_before(self._punctuation)
        distinct = words.cells().view(pa.string()).dictionary_encode()
        ids, offsets = from_lists(
            self._encode_words(distinct.dictionary).take(distinct.indices)
        )
        return ids, offsets[words.bounds]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # It is cheaper to hash the few words at hand and probe with the many known ones.
        met = np.asarray(pc.index_in(self._words, words).fill_null(-1))
        places = np.full(len(words), -1)
        places[met[met >= 0]] = np.flatnonzero(met >= 0)
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        new_words = words.take(new)
        ids = pa.concat_arrays([self._ids, *self._ask_in_rows(new_words)])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(places)

    def _ask_in_rows(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode many words as one text, since a call per word costs more than the word."""
        for rows in slice_by_bytes(words, _BYTES_PER_CALL):
            row = f" {_SENTINEL} ".join([*np.asarray(words[rows]), ""])
            ids, _ = from_lists(self._ask_library(pa.array([row])))
            marks = np.asarray(pc.count_substring(words[rows], _SENTINEL)) + 1
            ends = np.flatnonzero(ids == ids[-1])[np.cumsum(marks) - 1]
            yield to_lists(
                np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
            )

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        ids = [
            encoding.ids
            for rows in slice_by_bytes(texts, _BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
        ]
        values = np.fromiter(chain.from_iterable(ids), np.uint32)
        return to_lists(values, lengths_to_offsets(list(map(len, ids))))
