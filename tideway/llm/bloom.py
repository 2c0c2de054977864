"""A Bloom filter for 64-bit hashes, built with Spark and probed with NumPy."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The top bits of a hash select a 64-bit word, and the six bits at each of these offsets select a bit within it.
_PROBE_SHIFTS = range(0, 36, 6)
# Limits the filter size to between 512 KiB and 32 MiB.
_LEAST_ADDRESS_BITS, _MOST_ADDRESS_BITS = 16, 22


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with no false negatives and a low false positive rate up to a few million hashes."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> Self:
        """Build a filter from a single-column DataFrame of hashes."""
        address_bits = min(
            max((2 * hashes.count()).bit_length(), _LEAST_ADDRESS_BITS),
            _MOST_ADDRESS_BITS,
        )
        bitmask = reduce(
            Column.bitwiseOR,
            (
                F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
                for shift in _PROBE_SHIFTS
            ),
        )
        address = F.shiftrightunsigned("hash", 64 - address_bits)
        nonzero_words = (
            hashes.toDF("hash").groupBy(address).agg(F.bit_or(bitmask)).toArrow()
        )
        words = np.zeros(1 << address_bits, np.int64)
        words[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
        return cls(words.view(np.uint64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be in the filter."""
        words = self.words[
            (hashes >> (65 - len(self.words).bit_length())).view(np.int64)
        ]
        candidates = np.flatnonzero(words)
        for shift in _PROBE_SHIFTS:
            candidates = candidates[
                (words[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
            ]
        return candidates
