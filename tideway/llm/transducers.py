"""A byte-level BPE tokenizer, compiled into two deterministic transducers.

The pre-tokenizer transducer reads characters and marks where pieces start. The merge transducer reads
the marked bytes and emits token count deltas. Neither backtracks or materializes the token sequence.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import inf
from operator import itemgetter

import numpy as np

from tideway.llm.pieces import (
    CONTRACTIONS,
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    character_classes,
)
from tideway.llm.state_maps import INITIAL_STATE

# Sentinel for special tokens. This byte never occurs in UTF-8 and always forms its own piece, and thus one token.
SPECIAL_BYTE = b"\xff"
_SPECIAL_CHAR = SPECIAL_BYTE.decode(errors="surrogateescape")

# One representative per character class of the pre-tokenizer pattern, plus the characters it matches literally.
_SAMPLE_CHAR_BY_CLASS = {OTHER: ".", LETTER: "a", NUMBER: "0", SPACE: "\n"}
_LITERAL_CHARS = sorted({" ", "'", _SPECIAL_CHAR, *"".join(CONTRACTIONS)})
_CONTRACTION_SUFFIXES = [f"'{suffix}" for suffix in CONTRACTIONS]

_TABLE_BITS = 21
_REMEMBERED_TRANSITIONS = 600_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PreTokenizerTransducer:
    """Emits 1 if the previous character starts a piece, since the pattern needs one character of lookahead."""

    def __init__(self):
        classes = character_classes()
        alphabet = [
            _SAMPLE_CHAR_BY_CLASS[char_class]
            for char_class in sorted(_SAMPLE_CHAR_BY_CLASS)
        ] + _LITERAL_CHARS
        self._kinds = {
            char: (
                char
                if char in (" ", _SPECIAL_CHAR)
                else _SAMPLE_CHAR_BY_CLASS[classes[ord(char)]]
            )
            for char in alphabet
        }
        classes[list(map(ord, _LITERAL_CHARS))] = range(
            len(_SAMPLE_CHAR_BY_CLASS), len(alphabet)
        )
        self._symbols = classes
        self._width = len(alphabet)

        states = [(_SPECIAL_CHAR, True, "")]
        transitions = []
        for state in states:
            for target, starts_piece in (
                self._advance(*state, char) for char in alphabet
            ):
                if target not in states:
                    states.append(target)
                transitions.append((states.index(target), starts_piece))
        targets, start_flags = zip(*transitions)
        self._targets = np.array(targets)
        self._cuts = np.array(start_flags, np.uint8)

    def symbols(self, data: bytes) -> np.ndarray:
        """Map each character of UTF-8 text to its input symbol. The text may contain ``SPECIAL_BYTE``."""
        utf32 = data.decode(errors="surrogateescape").encode(
            "utf-32-le", "surrogatepass"
        )
        return self._symbols[np.frombuffer(utf32, "<u4")]

    def step_all(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = states * self._width + symbols
        return self._targets[indices], self._cuts[indices]

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        target, starts_piece = self.step_all(state, symbol)
        return int(target), int(starts_piece)

    def _advance(
        self, last: str, starts_piece: bool, contraction_prefix: str, char: str
    ) -> tuple[tuple, bool]:
        """Return the next state and the output for ``char``.

        A state holds the class of the ``last`` character, whether that character starts a piece, and the
        contraction prefix matched so far.
        """
        if contraction_prefix + char in _CONTRACTION_SUFFIXES:
            return (_SPECIAL_CHAR, False, ""), contraction_prefix == "'"
        char_class = self._kinds[char]
        continues_piece = char_class != _SPECIAL_CHAR and (
            last in (char_class, " ") or last.isspace() and char_class.isspace()
        )
        ends_whitespace = (
            last.isspace() and not char_class.isspace() and char_class != _SPECIAL_CHAR
        )
        candidates = [] if continues_piece else [contraction_prefix + char, char]
        contraction_prefix = next(
            (
                text
                for text in candidates
                if any(suffix.startswith(text) for suffix in _CONTRACTION_SUFFIXES)
            ),
            "",
        )
        return (
            char_class,
            not continues_piece,
            contraction_prefix,
        ), starts_piece or ends_whitespace


class MergeTransducer:
    """Emits the token count delta for each byte: 1, or at most 0 if the byte completes a longer token.

    A symbol is a byte value, plus 256 if it starts a piece. A token sequence is a valid encoding if and
    only if no merge would apply across a token boundary. A state therefore holds the last token of the
    current encoding and the pending tokens: partial matches that are allowed to follow their predecessor.

    The state space is finite but far larger than any corpus visits. The merges are therefore compiled into
    token adjacency rules, from which each transition is computed lazily on first use.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        merge_by_token = _origins(merges)
        # Sorting places each token directly before all tokens it is a prefix of. Token sets are stored as bitmasks.
        self._tokens = sorted(
            [*merge_by_token, *(bytes([byte]) for byte in range(256))]
        )
        token_ids = {token: index for index, token in enumerate(self._tokens)}
        self._first_with = [
            *(token_ids[bytes([byte])] for byte in range(256)),
            len(token_ids),
        ]
        self._right_halves = {
            token_ids[token]: (rank, token_ids[right])
            for token, (rank, _, right) in merge_by_token.items()
        }
        # Iterate in reverse rank order. ``descendants[t]`` masks the tokens whose leftmost part is still t at that rank.
        descendants = [1] * len(token_ids)
        self._bans = defaultdict(list)
        for token, (rank, left, right) in reversed(merge_by_token.items()):
            descendants[token_ids[left]] |= (
                descendants[token_ids[token]] << token_ids[token] - token_ids[left]
            )
            banned_mask = (
                descendants[token_ids[right]]
                << token_ids[right] - self._first_with[right[0]]
            )
            self._bans[token_ids[left], right[0]].append((rank, banned_mask))
        self._transitions: dict[int, int] | None = None

    def make_room(self, state: int = INITIAL_STATE) -> int:
        """Reset the transition cache if it is uninitialized or full, and return the current id of ``state``."""
        if (
            self._transitions is not None
            and len(self._transitions) <= _REMEMBERED_TRANSITIONS
        ):
            return state
        saved_state = self._states[state] if state != INITIAL_STATE else (None,)
        self._states, self._numbers, self._transitions = (
            [(None,)],
            {(None,): INITIAL_STATE},
            {},
        )
        self._table_keys, self._table = np.full(1 << _TABLE_BITS, -1), np.zeros(
            1 << _TABLE_BITS, np.int64
        )
        return self._number(saved_state)

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        packed = self._transition(
            symbol - 256 if symbol >= 256 else state << 8 | symbol
        )
        return packed & 0xFFFFFFFF, packed >> 32

    def step_all(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (states * (symbols < 256)) << 8 | symbols & 0xFF
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _TABLE_BITS).view(
            np.int64
        )
        packed = self._table[slots]
        if len(misses := np.flatnonzero(self._table_keys[slots] != keys)):
            packed[misses] = list(map(self._transition, keys[misses].tolist()))
            self._table_keys[slots[misses]], self._table[slots[misses]] = (
                keys[misses],
                packed[misses],
            )
        return packed & 0xFFFFFFFF, packed >> 32

    def _transition(self, key: int) -> int:
        """Return the packed (count delta, next state) for a packed (state, byte) key, caching the result."""
        packed = self._transitions.get(key)
        if packed is None:
            next_state, delta = self._advance(self._states[key >> 8], key & 0xFF)
            packed = self._transitions[key] = delta << 32 | self._number(next_state)
        return packed

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _advance(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """Return the next state and the token count delta. Each byte completes exactly one token.

        Pending tokens are grouped by start position. A group holds the number of bytes matched, its first
        token id, a bitmask of its tokens relative to that id, and the token count at its start position
        relative to the current count.
        """
        last_token, *groups = state
        candidates = [
            (1, self._first_with[byte], self._successors(last_token, byte), 0)
        ]
        for depth, first_id, mask, count_offset in groups:
            end = first_id + mask.bit_length()
            next_byte = itemgetter(depth)
            low = bisect_left(self._tokens, byte, first_id, end, key=next_byte)
            high = bisect_right(self._tokens, byte, low, end, key=next_byte)
            candidates.append(
                (
                    depth + 1,
                    low,
                    (mask >> low - first_id) & (1 << high - low) - 1,
                    count_offset,
                )
            )

        pending = []
        for depth, first_id, mask, count_offset in candidates:
            if mask & 1 and len(self._tokens[first_id]) == depth:
                last_token, delta, mask = first_id, count_offset + 1, mask - 1
            if mask:
                trailing_zeros = (mask & -mask).bit_length() - 1
                pending.append(
                    (
                        depth,
                        first_id + trailing_zeros,
                        mask >> trailing_zeros,
                        count_offset,
                    )
                )
        return (
            last_token,
            *(
                (depth, first_id, mask, count_offset - delta)
                for depth, first_id, mask, count_offset in pending
            ),
        ), delta

    def _successors(self, token_id: int | None, byte: int) -> int:
        """Return the bitmask of tokens that start with ``byte`` and may follow ``token_id``."""
        allowed_mask = (1 << self._first_with[byte + 1] - self._first_with[byte]) - 1
        rank_limit = inf
        while token_id is not None:
            for rank, banned_mask in self._bans.get((token_id, byte), ()):
                if rank < rank_limit:
                    allowed_mask &= ~banned_mask
            rank_limit, token_id = self._right_halves.get(token_id, (0, None))
        return allowed_mask


def _origins(
    merges: Sequence[tuple[bytes, bytes]],
) -> dict[bytes, tuple[int, bytes, bytes]]:
    """Map each reachable merged token to its (rank, left, right) merge, skipping merges that are always preempted."""
    merge_by_token, ranks = {}, {}

    def walk_spine(
        token: bytes, rank_limit: int, side: int
    ) -> Iterator[tuple[bytes, int]]:
        """Yield each token down one side of the merge tree, with the rank of the merge that consumes it."""
        yield token, rank_limit
        while merge := merge_by_token.get(token):
            token = merge[side]
            yield token, merge[0]

    for rank, (left, right) in enumerate(merges):
        if any(len(part) > 1 and part not in merge_by_token for part in (left, right)):
            continue
        prefixes = list(walk_spine(right, rank, 1))
        boundary_pairs = (
            (suffix, prefix, min(suffix_rank, prefix_rank + 1))
            for suffix, suffix_rank in walk_spine(left, rank, 2)
            for prefix, prefix_rank in prefixes
        )
        if all(
            ranks.get((suffix, prefix), inf) >= rank_limit
            for suffix, prefix, rank_limit in boundary_pairs
        ):
            merge_by_token[left + right], ranks[left, right] = (rank, left, right), rank
    return merge_by_token
