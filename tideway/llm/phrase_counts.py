"""Exact phrase (n-gram) counts per language, computed in multiple passes over the corpus.

Texts are ASCII-lowercased and split into segments at ``.,;:!?`` and line breaks. Segments are
tokenized on spaces and tabs, and phrases never cross a segment boundary.

Each task pre-aggregates counts in a bounded buffer, so even the most frequent phrase is emitted only
once per flush. Most other phrases occur once, and a Spark row for each would be several times their
size. They are therefore hashed into a fixed number of shards (the ``share`` column) and packed into
one row per language and shard. After the shuffle, Spark unpacks and sums them, spilling as needed.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.batches import (
    SLICE_SIZE,
    with_computed_columns,
    concat_with_offsets,
    split_ranges_by_size,
)
from tideway.llm.bloom import BloomFilter
from tideway.llm.columns import to_utf8_bytes
from tideway.llm.words import split

_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(
        bytes.maketrans(
            b"\t" + _SEGMENT_DELIMITERS, b" " + b"\n" * len(_SEGMENT_DELIMITERS)
        )
    )
)
PHRASES_PER_BUFFER = 1 << 19
TEXT_BYTES_PER_PARTITION = 4 << 20
# Maximum number of tasks that can aggregate the phrases of a single language.
NUM_SHARDS = 1 << 12
_ROWS_PER_BATCH = 4096
_COUNT_KEY = ["lang", "share", "phrase"]
_PACKED_SCHEMA = "lang string, share int, phrases string, counts array<int>"


class _TokenizedSlice:
    """A tokenized slice of texts. ``room[i]`` is the number of words left in the segment, including word ``i``."""

    def __init__(self, texts: pa.Array, langs: pa.Array | None = None):
        data, offsets = concat_with_offsets(texts)
        self._data = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        is_delimiter = self._data == ord("\n")
        segment_offsets = np.union1d(offsets, np.flatnonzero(is_delimiter))
        self._inside = ~is_delimiter & (self._data != ord(" "))
        self.words = split(self._data, segment_offsets, self._inside)
        self.langs = langs
        bounds = self.words.bounds
        self.room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
        self.words_per_text = np.diff(bounds[np.searchsorted(segment_offsets, offsets)])

    def tally(self, starts: np.ndarray, size: int) -> pa.Table:
        """Count the phrases of ``size`` words that begin at ``starts``, grouped by language."""
        langs, words = self._coded
        shards = (
            (self.words.grams(size)[starts] >> 32) % NUM_SHARDS
            if size
            else np.zeros(len(starts))
        )
        keys = {"lang": langs.indices.take(starts), "share": shards.astype(np.int32)}
        keys |= {str(pos): words.indices.take(starts + pos) for pos in range(size)}
        counts = (
            pa.table(keys)
            .group_by(list(keys), use_threads=False)
            .aggregate([([], "count_all")])
        )
        decoded_words = (words.dictionary.take(counts[str(pos)]) for pos in range(size))
        phrases = (
            pc.binary_join_element_wise(*decoded_words, " ")
            if size
            else pa.repeat("", len(counts))
        )
        columns = (
            langs.dictionary.take(counts["lang"]),
            counts["share"],
            phrases,
            counts["count_all"],
        )
        return pa.table(list(columns), [*_COUNT_KEY, "a"])

    @cached_property
    def _coded(self) -> tuple[pa.DictionaryArray, pa.DictionaryArray]:
        offsets = np.append(0, np.cumsum(self.words.lengths)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data[self._inside])]
        text_indices = np.repeat(np.arange(len(self.langs)), self.words_per_text)
        word_strings = pa.Array.from_buffers(pa.string(), len(text_indices), buffers)
        return (
            self.langs.dictionary_encode().take(text_indices),
            word_strings.dictionary_encode(),
        )


# Yields the start indices and the length in words of the phrases to count in a slice.
_PhraseFinder = Callable[[_TokenizedSlice], Iterator[tuple[np.ndarray, int]]]


class PhraseCounter:
    """Finds phrases that occur at least ``min_count`` times within a language in ``texts`` (``lang``, ``text``).

    Results have the columns ``lang``, ``phrase``, ``a`` (the count) and ``size`` (the length in words).
    """

    def __init__(self, texts: DataFrame, min_count: int):
        self._texts = texts.select("lang", to_utf8_bytes("text"))
        self._min_count = min_count
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        self._n_partitions = min(
            max(n_bytes // TEXT_BYTES_PER_PARTITION, parallelism), 4 * NUM_SHARDS
        )

    def words_and_pairs(self) -> DataFrame:
        """Count unigrams and bigrams. The empty phrase holds the total word count for its language."""
        return self._count(_find_unigrams_and_bigrams)

    def extensions(self, phrases: DataFrame, sizes: range) -> DataFrame:
        """Count the one-word left and right extensions of ``phrases``, whose lengths are in ``sizes``.

        ``phrases`` is sent to the tasks as a Bloom filter of bounded size. False positives are the same
        in every task, so the result may include extra phrases, but all counts are exact.
        """
        hashed = with_computed_columns(
            phrases.select("phrase"),
            to_utf8_bytes("phrase"),
            "hash long",
            partial(_hash_phrases, sizes),
        )
        return self._count(
            partial(_find_extensions, BloomFilter.of(hashed.select("hash")), sizes)
        )

    def _count(self, find: _PhraseFinder) -> DataFrame:
        return (
            self._texts.mapInArrow(
                partial(_count_and_pack_phrases, find, PHRASES_PER_BUFFER),
                _PACKED_SCHEMA,
            )
            .repartition(self._n_partitions, "lang", "share")
            .select(
                "lang",
                "share",
                "counts",
                F.posexplode(F.split("phrases", "\n")).alias("pos", "phrase"),
            )
            .groupBy(*_COUNT_KEY)
            .agg(F.sum(F.get("counts", "pos")).alias("a"))
            .filter(F.col("a") >= self._min_count)
            .select(
                "lang",
                "phrase",
                "a",
                F.size(F.array_remove(F.split("phrase", " "), "")).alias("size"),
            )
        )


def _count_and_pack_phrases(
    find: _PhraseFinder, buffer_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer and pack partial counts, flushing at ``buffer_size`` phrases, or sooner if they average over 64 bytes."""
    buffer, n_phrases, n_bytes = [], 0, 0
    for counts in _count_phrases_per_slice(find, batches):
        buffer.append(counts)
        n_phrases = n_phrases + len(counts)
        n_bytes = n_bytes + counts.nbytes
        if max(n_phrases, n_bytes // 64) >= buffer_size:
            yield from _pack_counts(buffer)
            buffer, n_phrases, n_bytes = [], 0, 0
    if buffer:
        yield from _pack_counts(buffer)


def _count_phrases_per_slice(
    find: _PhraseFinder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for langs, texts in (batch.columns for batch in batches):
        for start, end in split_ranges_by_size(
            pc.binary_length(texts).to_numpy() + 1, SLICE_SIZE
        ):
            part = _TokenizedSlice(texts[start:end], langs[start:end])
            yield from (
                part.tally(starts, size) for starts, size in find(part) if len(starts)
            )


def _pack_counts(partial_counts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Sum ``partial_counts`` into one row per language and shard, with newline-delimited phrases and their counts."""
    sums = (
        pa.concat_tables(partial_counts)
        .group_by(_COUNT_KEY, use_threads=False)
        .aggregate([("a", "sum")])
    )
    (sums,) = sums.combine_chunks().to_batches()
    keys = (
        sums["lang"].dictionary_encode().indices.to_numpy().astype(np.int64)
        * NUM_SHARDS
        + sums["share"].to_numpy()
    )
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    to_group_lists = partial(
        pa.ListArray.from_arrays, np.append(group_starts, len(sums))
    )
    packed = pa.table(sums.select(["lang", "share"]).take(order[group_starts]))
    packed = packed.append_column(
        "phrases", pc.binary_join(to_group_lists(sums["phrase"].take(order)), "\n")
    )
    packed = packed.append_column(
        "counts", to_group_lists(sums["a_sum"].cast(pa.int32()).take(order))
    )
    yield from packed.to_batches(_ROWS_PER_BATCH)


def _find_unigrams_and_bigrams(
    part: _TokenizedSlice,
) -> Iterator[tuple[np.ndarray, int]]:
    return ((np.flatnonzero(part.room >= size), size) for size in range(3))


def _find_extensions(
    wanted: BloomFilter, sizes: range, part: _TokenizedSlice
) -> Iterator[tuple[np.ndarray, int]]:
    for size in sizes:
        is_match = np.zeros(len(part.room) + 1, bool)
        is_match[wanted.find(part.words.grams(size))] = True
        yield np.flatnonzero(
            (is_match[:-1] | is_match[1:]) & (part.room > size)
        ), size + 1


def _hash_phrases(sizes: range, phrases: pa.Array) -> list[np.ndarray]:
    part = _TokenizedSlice(phrases)
    starts = np.cumsum(part.words_per_text) - part.words_per_text
    ngram_hashes = [part.words.grams(size)[starts].view(np.int64) for size in sizes]
    return [np.select([part.words_per_text == size for size in sizes], ngram_hashes)]
