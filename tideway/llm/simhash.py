"""Near-duplicate detection using SimHash and a join on deletion-variant signatures.

When split into ``max_distance // 2 + 1`` segments, two fingerprints within ``max_distance`` bits have
a segment that differs in at most one bit. Each segment value is indexed once per bit, with that bit
as a wildcard, and an equi-join on these variants finds the values at Hamming distance 1. Fingerprints
with equal or neighboring segment values are then verified as candidate pairs.

Exact duplicates share one fingerprint, and a variant belongs to at most two values, so the join has
no hot keys. Large buckets are verified in blocks, and each task emits only a spanning forest of the
edges it finds.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tideway.llm.batches import (
    SLICE_SIZE,
    with_computed_columns,
    repeat_indices,
    split_ranges_by_size,
    iter_text_chunks,
)
from tideway.llm.columns import document_key, unique_column_name, to_utf8_bytes
from tideway.llm.components import EDGE_SCHEMA, build_spanning_edges, with_component_ids
from tideway.patterns.skew import salted_join
from tideway.sources.output import stage

_SEED = 42
_BUCKET_KEY = ["segment", "value"]


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or overwrite ``fingerprint``, the 64-bit SimHash of the full ``text``.

    Text is ASCII-lowercased and tokenized on ASCII whitespace. A bit is 1 if it is set in the XXH64 of
    more than half of the shingles, including duplicates. A text with fewer than ``shingle_words`` words
    is treated as a single shingle. The fingerprint is 0 if the text is null or has no words.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()]
        ]

    return with_computed_columns(
        documents, to_utf8_bytes("text"), "fingerprint long", compute_fingerprints
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row; other columns are ignored.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, with no
    false negatives. ``component_id`` is the smallest id in the document's connected component, and is
    null only if all of its ids are null. Duplicate rows are preserved, and empty input produces an
    empty result. ``block_size`` only affects performance.
    """
    fingerprints = stage(
        with_fingerprints(documents, shingle_words).select("doc_id", "fingerprint")
    )
    return _with_components(fingerprints, max_distance, block_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 256,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`group_near_duplicates` group, with columns unchanged.

    The retained row has the group's smallest id, or a null id if all ids in the group are null. Empty
    input produces an empty result.
    """
    keyed = documents.select("doc_id", "text", document_key().alias("key"))
    fingerprints = stage(with_fingerprints(keyed, shingle_words).drop("text"))
    groups = _with_components(fingerprints, max_distance, block_size)
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "rank")
    retained_keys = stage(
        groups.filter("doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("key").alias(key_col))
        .select(key_col)
    )
    # Exact duplicate rows are dropped map-side. Casting to the identical key type lets the join reuse that shuffle.
    rows = documents.withColumn(
        key_col, document_key().cast(retained_keys.schema[key_col].dataType)
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy("text"))
    return (
        rows.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
        .join(retained_keys, key_col)
        .drop(key_col, rank_col)
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 256
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    The edges form the same connected components as linking every pair within ``max_distance`` bits.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63.")
    segments = np.array_split(np.left_shift(1, np.arange(64)), max_distance // 2 + 1)
    segment_values = (
        F.col("node").bitwiseAND(F.lit(int(bits.sum())).cast("long"))
        for bits in segments
    )
    bucket_members = fingerprints.select(
        "node", F.posexplode(F.array(*segment_values)).alias(*_BUCKET_KEY)
    )
    bucket_sizes = bucket_members.groupBy(_BUCKET_KEY).agg(F.count("*").alias("n_rows"))
    buckets = stage(
        bucket_sizes.withColumn("blocks", F.ceil(F.col("n_rows") / block_size))
    )

    joined = salted_join(
        bucket_members,
        buckets.filter("blocks > 1"),
        _BUCKET_KEY,
        "left",
        spread_by=["node"],
    )
    block_id = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).alias("block")
    blocks = stage(
        joined.groupBy(*_BUCKET_KEY, block_id).agg(
            F.collect_list("node").alias("nodes")
        )
    )

    same_bucket_pairs = buckets.filter("n_rows > 1").select(
        *_BUCKET_KEY, "blocks", "value", "blocks"
    )
    block_pairs = (
        _find_one_bit_pairs(buckets, segments)
        .union(same_bucket_pairs)
        .withColumn("block", _explode_range("blocks"))
        .withColumn("other_block", _explode_range("other_blocks"))
        .filter("value != other_value OR block <= other_block")
        .join(blocks, [*_BUCKET_KEY, "block"])
        .join(
            blocks.toDF("segment", "other_value", "other_block", "others"),
            ["segment", "other_value", "other_block"],
        )
    )
    return block_pairs.select("nodes", "others").mapInArrow(
        partial(_verify_candidates, max_distance), EDGE_SCHEMA
    )


def _with_components(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = stage(
        by_fingerprint.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    components = stage(
        with_component_ids(nodes, link_fingerprints(nodes, max_distance, block_size))
    )
    return salted_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        spread_by=["doc_id"],
    )


def _find_one_bit_pairs(buckets: DataFrame, segments: list[np.ndarray]) -> DataFrame:
    """Find pairs of segment values that share a variant, with the wildcard bit unset in one and set in the other."""
    bits = F.array(
        *(
            F.array(*(F.lit(bit).cast("long") for bit in segment.tolist()))
            for segment in segments
        )
    )
    variants = buckets.withColumn(
        "wildcard", F.explode(bits[F.col("segment")])
    ).selectExpr(
        "segment",
        "wildcard",
        "value & ~wildcard AS variant",
        "blocks",
        "value & wildcard != 0 AS is_set",
    )
    set_bit_variants = variants.filter("is_set").selectExpr(
        "wildcard", "variant", "blocks AS other_blocks"
    )
    return (
        variants.filter("NOT is_set")
        .join(set_bit_variants.hint("merge"), ["wildcard", "variant"])
        .selectExpr(
            "segment",
            "variant AS value",
            "blocks",
            "variant | wildcard AS other_value",
            "other_blocks",
        )
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.uint32)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2), "little", signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[tuple[bytes, ...]]]:
    """Yield the shingles ending in each text chunk. A non-blank text under ``size`` words is a single shingle."""
    words, n_words = [], 0
    for chunk in iter_text_chunks(text):
        chunk_words = chunk.lower().split()
        words, n_words = words[
            max(len(words) - size + 1, 0) :
        ] + chunk_words, n_words + len(chunk_words)
        yield zip(*(islice(words, offset, None) for offset in range(size)))
    if 0 < n_words < size:
        yield [tuple(words)]


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two fingerprint blocks in bounded slices, and yield spanning edges for the matches."""
    for batch in batches:
        left, right = (column.values.to_numpy() for column in batch.columns)
        left_offsets, right_offsets = (
            column.offsets.to_numpy().astype(np.int64) for column in batch.columns
        )
        right_sizes = np.diff(right_offsets)
        pair_counts = np.diff(left_offsets) * right_sizes
        for start, end in split_ranges_by_size(pair_counts, SLICE_SIZE):
            row, pair_idx = repeat_indices(pair_counts[start:end])
            row += start
            src = left[left_offsets[row] + pair_idx // right_sizes[row]]
            dst = right[right_offsets[row] + pair_idx % right_sizes[row]]
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            yield build_spanning_edges(src[is_match], dst[is_match])
