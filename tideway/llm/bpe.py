"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning BPE would reproduce that pair in isolation. Of the tokens that end a prefix, exactly one is
therefore compatible with the last token of the preceding bytes. Storing that token for every prefix
takes time linear in the pre-token's length, and the encoding is recovered by backtracking.
"""

from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, filterfalse, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.batches import (
    with_computed_columns,
    concat_with_offsets,
    iter_slices,
    iter_text_chunks,
)
from tideway.llm.columns import to_utf8_bytes
from tideway.llm.pieces import PreTokenizer
from tideway.llm.suffix_automaton import SuffixAutomaton
from tideway.llm.vocabulary import read_vocabulary

_NO_MERGE_RANK = 1 << 30
_MAX_CACHE_SIZE = 500_000


class BytePairCodec:
    """Encodes and decodes batches of texts.

    ``vocabulary`` must contain all 256 single bytes, and ``merges`` must be ordered by rank.
    Each occurrence of a string in ``special_tokens`` is encoded as a single token.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ):
        id_to_bytes = {
            token: raw for raw, token in (*vocabulary.items(), *special_tokens.items())
        }
        # The last entry is an empty placeholder for all unknown ids.
        token_bytes = [
            id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 2)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._sizes = list(map(len, token_bytes))
        self._special = {
            raw: array("i", [token]).tobytes() for raw, token in special_tokens.items()
        }
        self._cutter = PreTokenizer(special_tokens)
        self._has_spaced_special = any(raw.split() != [raw] for raw in special_tokens)
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        # Maps each token that BPE can produce to (merge rank, left token, right token).
        self._origins = {vocabulary[bytes([byte])]: (-1, -1, -1) for byte in range(256)}
        known_tokens = set(self._origins)
        for (left, right), rank in self._ranks.items():
            if not known_tokens >= {left, right}:
                raise ValueError(
                    f"Merge {rank} uses a token that no earlier merge makes."
                )
            merged = vocabulary[id_to_bytes[left] + id_to_bytes[right]]
            known_tokens.add(merged)
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[merged] = (rank, left, right)
        self._automaton = SuffixAutomaton(
            {token: id_to_bytes[token] for token in self._origins}
        )
        self._compatible: dict[int, bool] = {}
        self._encoded: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a byte-level BPE file from the tokenizers library, ignoring its truncation and padding settings."""
        return cls(*read_vocabulary(path))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text.

        To save memory, long texts are encoded in chunks, unless chunking could split a special token.
        """
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        chunks = [
            [text] if self._has_spaced_special else list(iter_text_chunks(text))
            for text in raw_texts
        ]
        encoded = map(
            self._encode_slice,
            iter_slices(pa.array(chain.from_iterable(chunks), pa.large_binary())),
        )
        ids = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *map(len, chunks)])), ids.values
        )

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pre-token only once."""
        if max(len(self._encoded), len(self._compatible)) > _MAX_CACHE_SIZE:
            self._encoded.clear()
            self._compatible.clear()
        pretokens, text_offsets = self._cutter.cut(texts)
        pretokens = pretokens.dictionary_encode()
        distinct = pretokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._encoded.update(self._special)
        self._encoded.update(
            self._encode_pieces(filterfalse(self._encoded.__contains__, distinct))
        )
        packed_ids = pa.array(list(map(self._encoded.get, distinct)), pa.large_binary())
        ids, byte_offsets = concat_with_offsets(packed_ids.take(pretokens.indices))
        return pa.ListArray.from_arrays(
            byte_offsets[text_offsets] // 4, ids.view(np.int32)
        )

    def _encode_pieces(
        self, pretokens: Iterable[bytes]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Yield each pre-token with its packed ids, in sorted order so that results for shared prefixes are reused."""
        token_lengths = self._sizes
        pair_cache = self._compatible
        vocab_size = len(self._sizes)
        last_tokens, states, prev_pretoken = [-1], [], b""
        for pretoken in sorted(pretokens):
            prefix_length = _common_prefix_length(prev_pretoken, pretoken)
            del last_tokens[prefix_length + 1 :], states[prefix_length:]
            for candidates in self._automaton.endings(pretoken, states):
                for token in candidates:
                    prev_token = last_tokens[-token_lengths[token]]
                    if prev_token < 0:
                        break
                    is_compatible = pair_cache.get(
                        pair_key := prev_token * vocab_size + token
                    )
                    if is_compatible is None:
                        is_compatible = pair_cache[pair_key] = self._stay_apart(
                            prev_token, token, _NO_MERGE_RANK
                        )
                    if is_compatible:
                        break
                last_tokens.append(token)

            ids, end = array("i"), len(pretoken)
            while end:
                ids.append(last_tokens[end])
                end -= token_lengths[last_tokens[end]]
            ids.reverse()
            yield pretoken, ids.tobytes()
            prev_pretoken = pretoken

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge with a rank less than ``rank_limit`` would cross the boundary between the tokens.

        The merges that produced the tokens are undone in reverse order. At each step, the pair at the
        boundary must not have a merge that precedes the one just undone; the leftmost merge wins ties.
        """
        ranks, origins = self._ranks, self._origins
        while ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_suffix = origins[left]
            right_rank, right_prefix, _ = origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix."""
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


def encode(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without a shuffle.

    Null or empty text yields no tokens. An existing ``ids`` column is replaced; other columns and
    duplicate rows are preserved. Empty input produces empty output.
    """
    return with_computed_columns(
        documents,
        to_utf8_bytes("text"),
        "ids array<int>",
        lambda texts: [codec.encode(texts)],
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. An existing ``decoded`` column is replaced; other columns and duplicate rows are preserved.
    Empty input produces empty output.
    """
    token_bytes = codec.spellings
    return with_computed_columns(
        df,
        F.coalesce("ids", F.array()),
        "decoded string",
        lambda ids: [_decode_ids(token_bytes, ids)],
    )


def round_trip(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids, _decode_ids(codec.spellings, ids)]

    return with_computed_columns(
        documents,
        to_utf8_bytes("text"),
        "ids array<int>, decoded string",
        encode_and_decode,
    )


def _decode_ids(token_bytes: pa.Array, ids: pa.ListArray) -> list[str]:
    tokens = ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    data, byte_offsets = concat_with_offsets(
        token_bytes.take(
            np.where((tokens < 0) | (tokens > unknown_id), unknown_id, tokens)
        )
    )
    text_offsets = ids.offsets.to_numpy()
    byte_ranges = pairwise(byte_offsets[text_offsets - text_offsets[0]].tolist())
    return [
        data[start:end].tobytes().decode(errors="replace") for start, end in byte_ranges
    ]
