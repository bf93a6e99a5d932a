"""A word-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

The transducer consumes characters, and each transition stores the number of tokens it emits.
It is the product of two automata:

- A scanner that lowercases input and finds word boundaries, matching the tokenizer's pattern.
- A merge automaton. A token sequence is the encoding of a word if and only if no merge applies
  across any pair of adjacent tokens (Berglund, Martens and van der Merwe, "Constructing a BPE
  tokenization DFA", 2024). A state is therefore a set of partially matched candidate tokens, and
  a token is emitted once it is complete under every candidate.

States and transitions are compiled on demand, as in a lazy regex engine: the full automaton
would have millions of states, and a corpus visits only a few of them.
"""

import json
from bisect import bisect_left
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from trialsync.llm.arrays import IntHashTable
from trialsync.llm.tokenizer_files import WORD_PATTERN, is_word_level

START = 0

# Byte-level vocabularies encode every byte as a printable character, so NUL is a safe sentinel.
_WORD_END = "\0"
_NO_MERGE_RANK = np.iinfo(np.int32).max - 1
_CONTRACTIONS = tuple(
    option for option in WORD_PATTERN.split("|") if option.startswith("'")
)
_CHARACTER_CLASSES = (("letter", r"\p{L}"), ("digit", r"\p{N}"), ("space", r"\s"))
_CHARACTER_BITS, _COUNT_BITS = 21, 24
_MAX_TRANSITIONS = 1_200_000


class _TokenCandidate(NamedTuple):
    """A partially matched token.

    ``prefix`` is the text matched so far, and ``owed`` counts the preceding tokens not yet emitted.
    ``fitting`` is a bitmask: bit ``i`` is set if token ``first + i`` starts with ``prefix`` and is
    valid here. If ``prefix`` is empty, ``first`` is the previous token, which determines the mask.
    """

    prefix: str
    first: int
    fitting: int
    owed: int


_WORD_START = (_TokenCandidate("", -1, 0, 0),)
_BETWEEN_WORDS_STATE = ("space", "", _WORD_START)


class MergeTable:
    """A sorted vocabulary with the merge rules that determine which tokens can be adjacent."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"]
        normalized = {
            token: token.removesuffix(suffix) + _WORD_END * token.endswith(suffix)
            for token in model["vocab"]
        }
        self.tokens = sorted(normalized.values())
        token_to_idx = {token: idx for idx, token in enumerate(self.tokens)}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            [token_to_idx[normalized[token]] for token in (a, b, a + b)]
            for a, b in pairs
        ]
        self._lefts, self._rights, merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self._ranks = np.full(len(self.tokens), -1)
        self._ranks[merged] = np.arange(len(merged))
        max_part_ranks = np.maximum(self._ranks[self._lefts], self._ranks[self._rights])
        if (
            len(np.unique(merged)) < len(merged)
            or (max_part_ranks >= self._ranks[merged]).any()
        ):
            raise ValueError(
                "each token must come from one merge, which follows its parts'"
            )
        self._heads = self._leading_parts()

    def followers(self, token_idx: int) -> int:
        """Return a bitmask of tokens that can follow this one unmerged; -1 means no token."""
        merge_ranks = np.full(len(self.tokens), _NO_MERGE_RANK + 1, np.int32)
        rank_limit = _NO_MERGE_RANK
        while token_idx >= 0:
            ranks = np.flatnonzero(self._lefts[:rank_limit] == token_idx)
            merge_ranks[self._rights[ranks]] = ranks
            rank_limit = self._ranks[token_idx]
            token_idx = self._rights[rank_limit] if rank_limit >= 0 else -1
        tokens, prefixes, consumed_at_rank = self._heads
        allowed = np.ones(len(self.tokens), bool)
        # Equal-rank merges apply left to right, so a tie also merges across the token boundary.
        allowed[tokens[merge_ranks.take(prefixes) <= consumed_at_rank]] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")

    def _leading_parts(self) -> list[np.ndarray]:
        """Return each token's leftmost subtokens and the ranks of the merges that consume them."""
        tokens = prefixes = np.arange(len(self.tokens))
        layers = [(tokens, prefixes, np.full(len(tokens), _NO_MERGE_RANK, np.int32))]
        while len(tokens):
            ranks = self._ranks[prefixes]
            tokens = tokens[ranks >= 0]
            ranks = ranks[ranks >= 0]
            prefixes = self._lefts[ranks]
            layers.append((tokens, prefixes, ranks.astype(np.int32)))
        return [np.concatenate(column) for column in zip(*layers)]


class CountingTransducer:
    """A token counter built from a tokenizer file. Input must be NFC with no special tokens."""

    def __init__(self, path: str | Path):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        model = definition["model"]
        is_plain_bpe = not model.get("continuing_subword_prefix") and not model.get(
            "ignore_merges"
        )
        if not (
            is_word_level(definition)
            and is_plain_bpe
            and model.get("end_of_word_suffix")
        ):
            raise ValueError(f"{path} is not a byte-pair tokenizer with word ends")
        self.special_tokens = [token["content"] for token in definition["added_tokens"]]
        self._merges = MergeTable(model)
        self._removers = {
            name: pre_tokenizers.Split(Regex(pattern), "removed")
            for name, pattern in _CHARACTER_CLASSES
        }
        self._reset()

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one character; return the next states and emitted token counts."""
        keys = states << _CHARACTER_BITS | code_points
        transitions = self._transitions.get(keys)
        if transitions.min() == IntHashTable.MISSING:
            cache_misses = np.flatnonzero(transitions == IntHashTable.MISSING)
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            self._transitions.add(new_keys, compiled)
            transitions[cache_misses] = compiled[inverse]
        return transitions >> _COUNT_BITS, transitions & ((1 << _COUNT_BITS) - 1)

    def trim(self) -> None:
        """Reset the caches if they exceed the size limit, invalidating all states but ``START``."""
        if (
            len(self._transitions) > _MAX_TRANSITIONS
            or 4 * len(self._states) > _MAX_TRANSITIONS
        ):
            self._reset()

    def _reset(self) -> None:
        self._transitions = IntHashTable()
        self._states, self._numbers = [_BETWEEN_WORDS_STATE], {
            _BETWEEN_WORDS_STATE: START
        }
        self._followers, self._characters = {}, {}

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CHARACTER_BITS)
        state, emitted = self._scan(
            self._states[state_id], self._describe(chr(code_point))[0]
        )
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id << _COUNT_BITS | emitted

    def _scan(self, state: tuple, lowercased: str) -> tuple[tuple, int]:
        """Consume lowercase characters. A state is (word class, buffered text, candidates)."""
        (word_class, buffer, candidates), emitted = state, 0
        queue = list(lowercased)
        while queue:
            character = queue.pop(0)
            _, char_class, encoded = self._describe(character)
            symbols = ""
            if buffer:
                buffer += character
                if buffer in _CONTRACTIONS:
                    symbols, buffer = buffer + _WORD_END, ""
                elif not any(
                    contraction.startswith(buffer) for contraction in _CONTRACTIONS
                ):
                    queue[:0] = buffer[1:]
                    symbols, word_class, buffer = "'", "other", ""
            elif char_class == word_class != "space":
                symbols = encoded
            else:
                symbols = _WORD_END * (word_class != "space")
                word_class = "space"
                if character == "'":
                    buffer = character
                elif char_class == "digit":
                    symbols += encoded + _WORD_END
                elif char_class != "space":
                    symbols = symbols + encoded
                    word_class = char_class
            for symbol in symbols:
                candidates, completed = self._advance(candidates, symbol)
                emitted += completed
        return (word_class, buffer, candidates), emitted

    def _advance(
        self, candidates: tuple[_TokenCandidate, ...], symbol: str
    ) -> tuple[tuple[_TokenCandidate, ...], int]:
        """Advance the candidates by one byte or the end-of-word marker."""
        tokens = self._merges.tokens
        upper_bound = chr(ord(symbol) + 1)
        active, completed = [], []
        for prefix, first, mask, pending in candidates:
            if not prefix:
                if first not in self._followers:
                    self._followers[first] = self._merges.followers(first)
                first, mask = 0, self._followers[first]
            last = first + mask.bit_length()
            low = bisect_left(tokens, prefix + symbol, first, last)
            high = bisect_left(tokens, prefix + upper_bound, low, last)
            mask = mask >> (low - first) & ((1 << (high - low)) - 1)
            if mask & 1 and len(tokens[low]) == len(prefix) + 1:
                completed.append(("", low, 0, pending + 1))
                mask -= 1
            if mask:
                active.append((prefix + symbol, low, mask, pending))
        if symbol == _WORD_END:
            if len(completed) != 1:
                raise ValueError(
                    "the merges do not give each word exactly one encoding"
                )
            return _WORD_START, completed[0][-1]
        emitted = min(candidate[-1] for candidate in active + completed)
        return (
            tuple(
                _TokenCandidate(*fields, pending - emitted)
                for *fields, pending in active + completed
            ),
            emitted,
        )

    def _describe(self, character: str) -> tuple[str, str, str]:
        """Return (lowercase form, class, byte encoding) using the ``tokenizers`` Unicode tables."""
        if character not in self._characters:
            char_classes = (
                char_class
                for char_class, remover in self._removers.items()
                if not remover.pre_tokenize_str(character)
            )
            byte_encoder = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._characters[character] = (
                normalizers.Lowercase().normalize_str(character),
                next(char_classes, "other"),
                byte_encoder.pre_tokenize_str(character)[0][0],
            )
        return self._characters[character]
