"""A Bloom filter that is built and probed inside the JVM to drop rows before a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.patterns.staging import checkpoint

BITS_PER_KEY = 16
# 32 MiB. The false positive rate is 1 in 200 for up to 16 million keys, and 1 in 6 at 64 million.
MAX_WORDS = 1 << 22
_WORDS_PER_PAGE = 1 << 10
# All bits for a key are in one 64-bit word. Each bit position comes from the six hash bits at one of these offsets.
_PROBE_SHIFTS = (0, 6, 12, 18)


def might_contain(keys: DataFrame, on: Sequence[str], n_keys: int) -> Column:
    """Build a predicate on the ``on`` columns that matches every row of ``keys``, with few false positives.

    ``n_keys`` is the approximate key count. The filter is sent to tasks as a scalar subquery of at most
    ``MAX_WORDS`` words. If there are enough keys to saturate it, it is not built and every row passes.
    """
    if n_keys == 0 or n_keys > 64 * MAX_WORDS:
        return F.lit(n_keys > 0)
    n_words = min(n_keys * BITS_PER_KEY // 64 + 1, MAX_WORDS)
    key_hash = F.xxhash64(
        *(F.col(name).cast(keys.schema[name].dataType) for name in on)
    )
    word_idx = F.shiftrightunsigned(key_hash, 24) % n_words
    positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _PROBE_SHIFTS
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )

    zero_words = keys.sparkSession.range(n_words).select("id", F.lit(0))
    words = (
        keys.select(word_idx.alias("address"), bitmask.alias("bits"))
        .union(zero_words)
        .groupBy("address")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.floor(F.col("address") / _WORDS_PER_PAGE).alias("page"))
        .agg(
            F.sort_array(F.collect_list(F.struct("address", "bits")))["bits"].alias(
                "bits"
            )
        )
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("page", "bits")))["bits"]
            ).alias("words")
        )
    )
    word = F.get(checkpoint(words).scalar(), word_idx.cast("int"))
    return F.bitwise_not(word).bitwiseAND(bitmask) == 0
