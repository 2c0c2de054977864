"""Pre-tokenization for byte-level BPE. Merges never cross a pre-token boundary.

Splitting is vectorized over a whole batch and matches the standard byte-level regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tideway.llm.batches import concat_with_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)
_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}
# Suffixes that the regex keeps attached to a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# All letters, numbers and whitespace are in the first four Unicode planes.
_CLASSIFIED_CODE_POINTS = 0x40000


class PreTokenizer:
    """Isolates every occurrence of ``special_tokens``, then splits the remaining text by the byte-level regex."""

    def __init__(self, special_tokens: Iterable[bytes]):
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._classes = character_classes()

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all UTF-8 ``texts`` in order, and each text's offsets into that array."""
        data, offsets = concat_with_offsets(texts)
        raw = data.tobytes()
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        spans = [
            match.span()
            for span in pairwise(offsets.tolist())
            for match in self._special.finditer(raw, *span)
        ]
        special_spans = np.searchsorted(
            byte_offsets, np.reshape(spans, (-1, 2)).astype(np.int64)
        )

        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[np.searchsorted(byte_offsets, offsets)] = is_boundary[
            special_spans
        ] = True
        is_split = _find_pattern_splits(
            code_points, self._classes[code_points], is_boundary
        )
        for start, end in special_spans.tolist():
            is_split[start + 1 : end] = False
        splits = byte_offsets[is_split]
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(raw)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ), np.searchsorted(splits, offsets)


def _find_pattern_splits(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters the regex splits before. It never looks across a boundary in ``is_boundary``."""
    is_split = is_boundary.copy()
    is_space = classes == SPACE
    is_split[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_split[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        starts = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, 1):
            starts = starts[
                (code_points[starts + offset] == ord(letter))
                & ~is_boundary[starts + offset]
            ]
        is_split[starts + 1], is_split[starts + len(suffix) + 1] = False, True
    return is_split


def character_classes() -> np.ndarray:
    """Classify each code point using the tokenizers library, whose Unicode version differs from Python's."""
    characters = "".join(
        "?" if 0xD800 <= code <= 0xDFFF else chr(code)
        for code in range(_CLASSIFIED_CODE_POINTS)
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes
