"""Exact token counts without tokenizing, for token budgets, data mixtures and length limits.

Texts are split into short chunks at arbitrary byte offsets. The transducers of a compiled tokenizer process
all chunks in parallel, and a prefix scan of their state maps gives the cumulative count at each boundary.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.batches import SLICE_SIZE, with_computed_columns
from tideway.llm.columns import null_to_empty, to_utf8_bytes
from tideway.llm.state_maps import (
    INITIAL_STATE,
    compute_outputs,
    prefix_scan,
    build_state_maps,
)
from tideway.llm.transducers import (
    SPECIAL_BYTE,
    MergeTransducer,
    PreTokenizerTransducer,
)
from tideway.llm.vocabulary import Vocabulary


class TokenCounter:
    """Computes token counts that match the tokenizers library. Each special token string counts as one token."""

    def __init__(self, vocabulary: Vocabulary, chunk_size: int = 64):
        self._chunk_size = chunk_size
        self._pieces = PreTokenizerTransducer()
        self._merges = MergeTransducer(vocabulary.merges)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text.

        Texts are padded to a chunk boundary with special tokens and concatenated. The counts exclude the padding.
        """
        masked_texts = [
            self._special.sub(SPECIAL_BYTE, text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        sizes = np.array(list(map(len, masked_texts)), np.int64)
        n_chunks = sizes // self._chunk_size + 1
        padded_sizes = n_chunks * self._chunk_size
        data = b"".join(
            text.ljust(size, SPECIAL_BYTE)
            for text, size in zip(masked_texts, padded_sizes.tolist())
        )
        totals = self._running_totals(self._with_piece_starts(data))
        return np.diff(totals[np.cumsum(n_chunks)], prepend=0) - (padded_sizes - sizes)

    def _with_piece_starts(self, data: bytes) -> np.ndarray:
        """Convert bytes to symbols, adding 256 to each byte that starts a pre-tokenizer piece."""
        char_symbols = self._pieces.symbols(data + SPECIAL_BYTE)
        state, start_flags = INITIAL_STATE, []
        for chunks in self._in_slices(
            np.pad(char_symbols, (0, -len(char_symbols) % self._chunk_size))
        ):
            states, _ = prefix_scan(
                build_state_maps(self._pieces, chunks, state), state
            )
            start_flags.append(
                compute_outputs(self._pieces, chunks, states[:-1]).ravel()
            )
            state = states[-1]
        symbols = np.frombuffer(data, np.uint8).astype(np.uint16)
        symbols[symbols & 0xC0 != 0x80] += np.concatenate(start_flags)[
            1 : len(char_symbols)
        ] * np.uint16(256)
        return symbols

    def _running_totals(self, symbols: np.ndarray) -> np.ndarray:
        """Return the cumulative token count at each chunk boundary, as if the input ended there."""
        state = INITIAL_STATE
        totals = [np.zeros(1, np.int64)]
        for chunks in self._in_slices(symbols):
            state = self._merges.make_room(state)
            states, counts = prefix_scan(
                build_state_maps(self._merges, chunks, state), state
            )
            totals.append(totals[-1][-1] + counts[1:])
            state = states[-1]
        return np.concatenate(totals)

    def _in_slices(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Split symbols into arrays with one chunk per row, to bound state map memory for very long texts."""
        slices = np.array_split(
            symbols.reshape(-1, self._chunk_size), max(len(symbols) // SLICE_SIZE, 1)
        )
        return [chunks for chunks in slices if len(chunks)]


def count_tokens(documents: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the full length of ``text`` in UTF-8 bytes and tokens, without a shuffle.

    Both are 0 for null or empty text. Very long texts, with or without spaces, are counted exactly in linear
    time. Existing columns with these names are overwritten; other columns and duplicate rows are preserved.
    Empty input returns an empty DataFrame.
    """
    # The counter is as large as the vocabulary. Broadcasting it also preserves its transition cache across tasks.
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(counter)
    with_counts = with_computed_columns(
        documents,
        to_utf8_bytes("text"),
        "n_tokens long",
        lambda texts: [broadcast_counter.value.count(texts)],
    )
    return with_counts.withColumn(
        "n_bytes", F.octet_length(null_to_empty("text")).cast("long")
    )
