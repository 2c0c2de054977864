"""Build alignment targets from benchmark items, along with the seeds used to find candidate passages.

A seed is a four-word skip-gram. Its hash depends only on its words, not on the gaps between them, so
it still matches a copy in which an intervening word was substituted, inserted or deleted.

A seed must contain one of its item's rare words. The most frequent words in the corpus count as common, but
only until they alone would score half the leak threshold. This excludes stock phrases while keeping seeds
throughout an item, no matter how often or in how many variants it has leaked.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.alignment import GAP, MATCH, MISMATCH
from tideway.llm.batches import with_computed_columns, map_rows, iter_slices
from tideway.llm.bloom import BloomFilter
from tideway.llm.columns import to_utf8_bytes
from tideway.llm.words import tokenize_words
from tideway.patterns.lookup import Lookup
from tideway.sources.output import stage

# Word offsets within a seed: at most one word skipped per gap, or two bigrams separated by two skipped words.
SEED_SHAPES = tuple(
    tuple(accumulate(steps, initial=0))
    for steps in (*product((1, 2), repeat=3), (1, 3, 1))
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for how much of a benchmark item a document must contain to count as a leak.

    Alignments are scored in words: +1 per match, and -0.5 per substitution, insertion or deletion.
    The leak threshold is ``min_share`` of the item's length, but at least ``least_words`` (or all of a
    shorter item) and at most ``sure_words``. Items longer than ``part_words`` words are split into
    overlapping parts, each matched as a separate item.

    Text shared by more than ``template_items`` items is a template, matched and reported once for all of them.
    A word that occurs at most ``rare_count`` times in the corpus is rare in every item.
    """

    rare_count: int = 10
    template_items: int = 10
    min_share: float = 0.5
    least_words: int = 8
    sure_words: int = 13
    part_words: int = 128

    def needed(self, n_words: int) -> float:
        """Return the minimum alignment score that counts as a leak for an item of ``n_words`` words."""
        return float(
            min(
                n_words,
                self.sure_words,
                max(n_words * self.min_share, self.least_words),
            )
        )


@dataclass(frozen=True)
class Targets:
    """Search targets: ``table`` holds each distinct ``target``, and ``owners`` maps it to the items to report.

    Only words that pass the ``vocabulary`` filter can be part of a seed, and every seed has one of the ``shapes``.
    """

    table: DataFrame
    owners: DataFrame
    vocabulary: BloomFilter
    shapes: tuple[tuple[int, ...], ...]
    longest: int


def seed_hashes(
    words: np.ndarray, starts: np.ndarray, offsets: Sequence[int]
) -> np.ndarray:
    """Hash the words at the given ``offsets`` from each position in ``starts``."""
    seeds = words[starts]
    for offset in offsets[1:]:
        seeds = seeds * _HASH_MULTIPLIER + words[starts + offset]
    return seeds


def pack_word_hashes(words: np.ndarray) -> bytes:
    """Pack each word hash into four bytes, which is enough to distinguish the words of two short passages."""
    return words.astype("<u4").tobytes()


def prepare_targets(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> Targets:
    """Split benchmark items into targets and select their seeds. Scans the corpus once to count the items' words."""
    schema = "parts array<struct<words array<long>, grams array<long>>>"
    items = with_computed_columns(
        benchmark.select("item_id", "text"),
        to_utf8_bytes("text"),
        schema,
        partial(_split_items, rules),
    )
    parts = items.select(
        "item_id", F.xxhash64("item_id", "parts.words").alias("item"), F.inline("parts")
    )
    parts = stage(parts.withColumn("part", F.monotonically_increasing_id()))

    words = parts.select("part", F.explode(F.array_distinct("words")).alias("word"))
    vocabulary = BloomFilter.of(words.select("word"))
    counts = documents.select(to_utf8_bytes("text")).mapInArrow(
        partial(_count_words, vocabulary), "word long, n long"
    )
    frequent_words = (
        counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > rules.rare_count)
    )
    word_freqs = Lookup(frequent_words, "word").join(words, spread_by="part")
    ranked = word_freqs.groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("n", "word")), False).alias("ranked")
    )

    ngrams = parts.select("part", "item", F.explode("grams").alias("seed"))
    shared = (
        ngrams.groupBy("seed")
        .agg(F.count_distinct("item").alias("n"))
        .filter(F.col("n") > rules.template_items)
    )
    shared = Lookup(shared, "seed").join(ngrams, "semi", spread_by="part")
    shared = shared.groupBy("part").agg(F.collect_list("seed").alias("shared"))

    enriched = parts.join(ranked, "part", "left").join(shared, "part", "left")
    enriched = enriched.select("item_id", "item", "words", "ranked.word", "shared")
    schema = "is_template boolean, item_words binary, size int, needed double, seeds array<long>"
    targets = map_rows(
        enriched,
        partial(_targets, rules),
        f"{parts.select('item_id', 'item').schema.toDDL()}, {schema}",
    )
    targets = stage(
        targets.withColumn("target", F.xxhash64("is_template", "item_words"))
    )

    # Duplicate targets differ only in their source items. Keep the shortest: it has the lowest threshold, so most seeds.
    content = F.min(
        F.struct("size", "needed", "item_words", "seeds", "is_template")
    ).alias("content")
    distinct_targets = stage(
        targets.groupBy("target").agg(content).select("target", "content.*")
    )
    owners = targets.groupBy(
        "target", F.when(~F.col("is_template"), F.col("item_id")).alias("own_id")
    )
    owners = owners.agg(
        F.min("item_id").alias("item_id"), F.count_distinct("item").alias("n_items")
    ).drop("own_id")
    sizes = [size for (size,) in parts.select(F.size("words")).distinct().collect()]
    short_item_shapes = tuple(
        tuple(range(size)) for size in sorted(sizes) if size < len(SEED_SHAPES[0])
    )
    return Targets(
        distinct_targets,
        owners,
        vocabulary,
        SEED_SHAPES + short_item_shapes,
        max(sizes, default=0),
    )


def _extract_ngrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a part's n-gram hashes and a row of word positions for each. A part shorter than a seed is one n-gram."""
    shapes = SEED_SHAPES if len(words) >= len(SEED_SHAPES[0]) else [range(len(words))]
    starts = [np.arange(len(words) - shape[-1]) for shape in shapes]
    hashes = np.concatenate(
        [seed_hashes(words, idx, shape) for idx, shape in zip(starts, shapes)]
    )
    return hashes.view(np.int64), np.concatenate(
        [idx[:, None] + shape for idx, shape in zip(starts, shapes)]
    )


def _split_items(rules: LeakRules, texts: pa.Array) -> list[list[list[tuple]]]:
    """Split each item into overlapping parts, each with its word hashes and distinct n-gram hashes."""
    words, items = tokenize_words(texts), []
    for item_start, item_end in pairwise(words.bounds.tolist()):
        size = min(item_end - item_start, rules.part_words)
        starts = (
            [
                *range(item_start, item_end - size, rules.part_words // 2),
                item_end - size,
            ]
            if size
            else []
        )
        parts = (words.hashes[start : start + size] for start in starts)
        items.append(
            [
                (part.view(np.int64), np.unique(_extract_ngrams(part)[0]))
                for part in parts
            ]
        )
    return [items]


def _count_words(
    wanted: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (chunk for batch in batches for chunk in iter_slices(batch.column(0))):
        hashes = tokenize_words(texts).hashes
        words, counts = np.unique(hashes[wanted.find(hashes)], return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "n": counts})


def _targets(rules: LeakRules, parts: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each part with its non-template seeds, and its template text, if long enough, with the shared seeds."""
    for item_id, item, words, words_by_frequency, shared_seeds in parts:
        words, min_score = np.array(words, np.int64), rules.needed(len(words))
        ngrams, positions = _extract_ngrams(words.view(np.uint64))
        is_shared = np.isin(ngrams, np.array(shared_seeds or [], np.int64))
        for is_template in (False, True):
            # A template's variable slots are kept as placeholder words that never match.
            in_target = (
                np.isin(np.arange(len(words)), positions[is_shared])
                if is_template
                else np.ones(len(words), bool)
            )
            if in_target.sum() < min_score:
                continue
            is_rare = _flag_rare_words(
                words * in_target, words_by_frequency or [], min_score
            )
            seeds = np.unique(
                ngrams[(is_shared == is_template) & is_rare[positions].any(axis=1)]
            )
            yield item_id, item, is_template, pack_word_hashes(
                np.trim_zeros(words * in_target)
            ), len(words), min_score, seeds


def _flag_rare_words(
    words: np.ndarray, words_by_frequency: list[int], min_score: float
) -> np.ndarray:
    """Flag rare words. The most frequent are common while together they score at most one seed or ``min_score / 2``."""
    is_common = np.zeros(len(words), bool)
    max_score = min(max(len(SEED_SHAPES[0]), min_score / 2), len(words) - 1)
    for word in words_by_frequency:
        candidate_mask = is_common | (words == word)
        prefix_scores = np.where(candidate_mask, MATCH, max(MISMATCH, GAP)).cumsum()
        if (
            prefix_scores - np.minimum.accumulate(np.minimum(prefix_scores, 0))
        ).max() > max_score * MATCH:
            break
        is_common = candidate_mask
    return ~is_common
