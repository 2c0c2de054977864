"""Detect benchmark items in training documents, including edited or paraphrased copies.

Rare n-grams of the items serve as seeds; see :mod:`tideway.llm.leak_seeds`. Corpus passages are
joined to items on these seeds, and each pair is scored by word-level Smith-Waterman alignment.

The corpus is scanned twice: to count the items' words, and to extract the passages around seeds. Both
passes prefilter with Bloom filters of bounded size, so only likely matches are shuffled. Case and
punctuation are ignored.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.llm.alignment import MATCH, align
from tideway.llm.batches import with_computed_columns
from tideway.llm.bloom import BloomFilter
from tideway.llm.columns import document_key, unique_column_name, to_utf8_bytes
from tideway.llm.leak_seeds import (
    LeakRules,
    pack_word_hashes,
    prepare_targets,
    seed_hashes,
)
from tideway.llm.words import tokenize_words
from tideway.patterns.lookup import Lookup
from tideway.sources.output import stage

_PASSAGE_WORDS = 256


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id, text``) found in it.

    ``score`` is the best alignment score normalized by item length (1 for a full verbatim copy), and
    ``aligned_words`` is the same score in words. ``first_word`` and ``last_word`` are its zero-based positions
    in the document; the earliest match wins ties. ``is_template`` flags a match on wording shared by many items.
    It is reported once for all ``n_items``, under their smallest id, unless it lies within a specific item's leak.

    Clean documents are omitted, so the output is empty if either input is. Null and empty texts match
    nothing, and long texts are not truncated. Null ids are reported as null, duplicate rows are reported once,
    and other columns are ignored.
    """
    detail_cols = [
        "score",
        "aligned_words",
        "first_word",
        "last_word",
        "is_template",
        "n_items",
    ]
    sort_key = F.struct(
        -F.col("score"), "first_word", "last_word", "is_template", "n_items"
    )
    grouped_leaks = _find_leaking_passages(documents, benchmark, rules).groupBy(
        "key.doc_id", "item_id"
    )
    return grouped_leaks.agg(
        F.min_by(F.struct(*detail_cols), sort_key).alias("best")
    ).select("doc_id", "item_id", "best.*")


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    keep_templates: bool = False,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, leaving the columns unchanged.

    If ``keep_templates`` is set, rows that only match template wording are kept.
    """
    key_col = unique_column_name(documents, "key")
    leaks = _find_leaking_passages(documents, benchmark, rules)
    leaks = leaks.filter("NOT is_template") if keep_templates else leaks
    contaminated_keys = stage(leaks.select(F.col("key").alias(key_col)).distinct())
    return (
        documents.withColumn(key_col, document_key())
        .join(contaminated_keys, key_col, "anti")
        .drop(key_col)
    )


def _find_leaking_passages(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    targets = prepare_targets(documents, benchmark, rules)
    seed_lookup = Lookup(
        targets.table.select("target", F.explode("seeds").alias("seed")), "seed"
    )
    seed_filter = BloomFilter.of(seed_lookup.table.select("seed"))

    schema = "passages array<struct<start long, words binary, seeds array<long>>>"
    extract = partial(
        _extract_passages,
        targets.vocabulary,
        seed_filter,
        targets.shapes,
        2 * targets.longest,
    )
    passages = with_computed_columns(
        documents.select(document_key().alias("key"), "text"),
        to_utf8_bytes("text"),
        schema,
        extract,
    )
    passages = passages.select("key", F.inline("passages"))
    passages = stage(passages.withColumn("passage", F.monotonically_increasing_id()))

    hits = passages.select("passage", F.explode("seeds").alias("seed"))
    pairs = stage(
        seed_lookup.join(hits, spread_by="passage")
        .select("passage", "target")
        .distinct()
    )
    pairs = Lookup(targets.table.drop("seeds"), "target").join(
        pairs, spread_by="passage"
    )
    pairs = pairs.join(passages.drop("seeds"), "passage")
    schema = f"{pairs.drop('words', 'item_words').schema.toDDL()}, points long, first_word long, last_word long"
    aligned_words = F.col("points") / MATCH
    leaks = pairs.mapInArrow(_align_pairs, schema).filter(
        aligned_words >= F.col("needed")
    )
    leaks = leaks.withColumns(
        {"score": aligned_words / F.col("size"), "aligned_words": aligned_words}
    )
    return Lookup(targets.owners, "target").join(
        stage(_drop_covered_template_matches(leaks)), spread_by="key"
    )


def _drop_covered_template_matches(leaks: DataFrame) -> DataFrame:
    """Drop template matches that lie within the leak of a specific item."""

    def contains_match(span: Column) -> Column:
        return (span["first_word"] <= F.col("first_word")) & (
            F.col("last_word") <= span["last_word"]
        )

    item_span = F.when(~F.col("is_template"), F.struct("first_word", "last_word"))
    leaks_with_spans = leaks.withColumn(
        "own_spans", F.collect_set(item_span).over(Window.partitionBy("passage"))
    )
    return leaks_with_spans.filter(
        ~(F.col("is_template") & F.exists("own_spans", contains_match))
    ).drop("own_spans")


def _extract_passages(
    vocabulary: BloomFilter,
    likely: BloomFilter,
    shapes: Sequence[Sequence[int]],
    margin: int,
    texts: pa.Array,
) -> list[list[list[tuple]]]:
    """Return each text's passages: the candidate seeds in one block of words, with ``margin`` words of context."""
    words = tokenize_words(texts)
    hits_by_block = defaultdict(list)
    n_words = len(words.hashes)
    in_vocabulary = np.zeros(n_words + max(map(max, shapes)), bool)
    in_vocabulary[vocabulary.find(words.hashes)] = True
    for shape in shapes:
        seed_starts = np.flatnonzero(
            reduce(
                np.logical_and,
                (in_vocabulary[offset : offset + n_words] for offset in shape),
            )
        )
        seed_starts = words.fit(
            seed_starts[likely.find(seed_hashes(words.hashes, seed_starts, shape))],
            shape[-1] + 1,
        )
        text_indices = words.text_of(seed_starts)
        seeds = seed_hashes(words.hashes, seed_starts, shape).view(np.int64)
        for text_index, position, seed in np.column_stack(
            [text_indices, seed_starts - words.bounds[text_indices], seeds]
        ).tolist():
            hits_by_block[text_index, position // _PASSAGE_WORDS].append(
                (position, seed)
            )

    passages = [[] for _ in range(len(texts))]
    for (text_index, _), hits in hits_by_block.items():
        positions, block_seeds = zip(*hits)
        start = max(min(positions) - margin, 0)
        passage_hashes = words.hashes[
            words.bounds[text_index] : words.bounds[text_index + 1]
        ][start : max(positions) + margin]
        passages[text_index].append(
            (start, pack_word_hashes(passage_hashes), sorted(set(block_seeds)))
        )
    return [passages]


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, first_word, last_word = align(
            _unpacked(batch["item_words"]), _unpacked(batch["words"])
        )
        passage_start = batch["start"].to_numpy()
        yield (
            batch.drop_columns(["words", "item_words"])
            .append_column("points", pa.array(scores))
            .append_column("first_word", pa.array(passage_start + first_word))
            .append_column("last_word", pa.array(passage_start + last_word))
        )


def _unpacked(packed_hashes: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(buffer, "<u4") for buffer in packed_hashes.to_pylist()]
