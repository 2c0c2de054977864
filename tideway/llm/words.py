"""Vectorized tokenization of text batches into arrays of word hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideway.llm.batches import (
    SLICE_SIZE,
    concat_with_offsets,
    repeat_indices,
    split_ranges_by_size,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# Latin-1, general and CJK punctuation in UTF-8: lead byte, range of the second byte, length.
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x80, 3),
    (0xE3, 0x80, 0x80, 3),
)
# Lead bytes of kana and ideographs, which are written without spaces.
_FIRST_UNSPACED, _LAST_UNSPACED = 0xE3, 0xE9


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Text ``i`` spans the words ``bounds[i]:bounds[i + 1]``. Lengths are in bytes."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word position. N-grams near the end of a text cross its boundary."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, n):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-shift] += self.hashes[shift:]
        return ngram_hashes

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def fit(self, positions: np.ndarray, n: int) -> np.ndarray:
        """Filter ``positions`` to those whose n-gram lies within a single text."""
        return positions[positions + n <= self.bounds[self.text_of(positions) + 1]]


def split(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    breaks: np.ndarray | None = None,
) -> Words:
    """Tokenize the byte runs selected by ``word_mask``, also splitting at text boundaries and ``breaks``."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    if breaks is not None:
        continues_word[breaks] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    hashes = np.empty(len(starts), np.uint64)
    for first, end in split_ranges_by_size(lengths, SLICE_SIZE):
        chunk = data[starts[first] : starts[end - 1] + lengths[end - 1]]
        hashes[first:end] = _hash_ranges(
            chunk, starts[first:end] - starts[first], lengths[first:end]
        )
    return Words(hashes, lengths, np.searchsorted(starts, offsets))


def fold(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Lowercase texts and replace punctuation with spaces. Return the concatenated UTF-8 bytes and offsets."""
    data, offsets = concat_with_offsets(
        pc.utf8_lower(texts.cast(pa.large_binary()).view(pa.large_string()))
    )
    data = data.copy()
    for lead_byte, low, high, length in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(data == lead_byte)
        positions = positions[
            (data[positions + 1] >= low) & (data[positions + 1] <= high)
        ]
        data[positions[:, None] + np.arange(length)] = 0x20
    return data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into words, ignoring case and punctuation. Each kana or ideograph is a separate word."""
    normalized, offsets = fold(texts)
    data = np.frombuffer(normalized, np.uint8)
    cjk_starts = np.flatnonzero((data >= _FIRST_UNSPACED) & (data <= _LAST_UNSPACED))
    return split(
        data, offsets, data != 0x20, np.concatenate([cjk_starts, cjk_starts + 3])
    )


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges by mixing each 8-byte block with its position and summing the results."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    range_idx, block_idx = repeat_indices((lengths + 7) >> 3)
    excess_bytes = np.maximum(8 * block_idx + 8 - lengths[range_idx], 0)
    values = (
        uint64_view[starts[range_idx] + 8 * block_idx]
        << (8 * excess_bytes).view(np.uint64)
    ) + (block_idx + 1).view(np.uint64) * _HASH_MULTIPLIER
    for _ in range(2):
        values ^= values >> 32
        values *= _HASH_MULTIPLIER
    return np.add.reduceat(values ^ (values >> 32), np.flatnonzero(block_idx == 0))
