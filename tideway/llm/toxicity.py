"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. A document window that
compresses to fewer bytes with the toxic dictionary is more similar to toxic text. The features count
the windows that reach each of several thresholds in a document's worst passages, and logistic regression
calibrates them into a probability. Feature weights are non-negative, so surrounding abuse with clean
text cannot lower its score.

Abuse is typically a few words in otherwise ordinary prose, which motivates two design choices. Windows
are one word wide, because in wider windows the neighboring words dilute the few bytes saved on an insult.
The dictionaries are also trained contrastively, because training on each class independently would
fill both with the same common words.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress, pairwise, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.batches import with_computed_columns, iter_slices
from tideway.llm.columns import to_utf8_bytes
from tideway.llm.labelled import draw_sample, sigmoid
from tideway.llm.words import fold
from tideway.sources.output import stage

# Fraction of a window's compressed size saved by the toxic dictionary relative to the ordinary one.
THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6)

# Lengths of the sliding passages, measured in windows.
PASSAGE_LENGTHS = (32, 256)

_NUM_FOLDS = 4
# Long texts are more prone to false positives, so calibration also uses concatenations of this many ordinary texts.
_JOINED_TEXTS = (8, 64)
# Minimum log-likelihood ratio for a window to indicate toxic text: odds of about 8,000 to 1 against chance.
_MIN_EVIDENCE = 9.0
_STEM_BYTES = range(4, 9)
_WINDOW_CACHE_SIZE = 500_000
# zstandard stores input uncompressed unless compression saves several bytes. This padding guarantees that saving.
_PADDING = bytes(24)


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and calibrated weights for the maximum per-passage window counts at each threshold."""

    dictionaries: Dictionaries
    weights: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    ids_per_class: int = 2000,
    bytes_per_class: int = 16 << 20,
    dictionary_bytes: int = 128 << 10,
) -> ToxicityModel:
    """Train a model on up to ``ids_per_class`` full texts per class, totaling at most ``bytes_per_class``.

    ``labels`` contains ``doc_id`` and the 0/1 column named by ``label``. Duplicate ids count once, and
    null or conflicting labels are ignored. If either class has no examples, the model predicts a
    constant score, which is 0.5 when there are no examples at all.
    """
    sample = draw_sample(documents, labels, label, ids_per_class)
    texts = stage(
        sample.rows.groupBy("doc_id", "label").agg(
            F.min(to_utf8_bytes("text")).alias("text")
        )
    )
    sizes = texts.select(
        F.xxhash64("doc_id"), "doc_id", "label", F.length("text")
    ).collect()
    remaining_bytes = [bytes_per_class] * 2
    excluded_ids = []
    for _, doc_id, target, size in sorted(sizes):
        if size <= remaining_bytes[target]:
            remaining_bytes[target] -= size
        else:
            excluded_ids.append(doc_id)
    table = (
        texts.filter(~F.col("doc_id").isin(excluded_ids)).toArrow().sort_by("doc_id")
    )
    interned: dict[bytes, bytes] = {}
    examples = [
        [interned.setdefault(window, window) for window in windows]
        for batch in iter_slices(table["text"].combine_chunks())
        for windows in _extract_windows(batch)
    ]
    targets = table["label"].to_numpy()
    return _fit(examples, targets, sample.weights(targets), dictionary_bytes)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, to every row without a shuffle.

    The score depends only on the text, and is 0 if the text is null or has no words. An existing ``score``
    is overwritten; other columns and duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    scorer = _WindowScorer(model.dictionaries)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        levels = list(map(scorer.of, _extract_windows(texts)))
        return [
            sigmoid((_extract_features(levels) * model.weights).sum(axis=1))
            * [len(text_levels) > 0 for text_levels in levels]
        ]

    return with_computed_columns(
        documents, to_utf8_bytes("text"), "score double", score_batch
    )


class _WindowScorer(dict):
    """Maps each window to its level, the number of thresholds it reaches, using a bounded per-task cache."""

    def __init__(self, dictionaries: Dictionaries):
        super().__init__()
        self.dictionaries = dictionaries

    @cached_property
    def _compressors(self) -> tuple:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            window_log=20,
            hash_log=18,
            chain_log=18,
            search_log=6,
            min_match=4,
        )
        compressors = []
        for content in (self.dictionaries.toxic, self.dictionaries.ordinary):
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                ).compress
            )
        return *compressors, len(compressors[0](_PADDING))

    def __missing__(self, window: bytes) -> int:
        if len(self) >= _WINDOW_CACHE_SIZE:
            self.clear()
        compress_toxic, compress_ordinary, overhead = self._compressors
        padded = b" " + window + b" " + _PADDING
        toxic_size = len(compress_toxic(padded))
        ordinary_size = len(compress_ordinary(padded))
        level = self[window] = bisect_right(
            THRESHOLDS, (ordinary_size - toxic_size) / max(ordinary_size - overhead, 1)
        )
        return level

    def of(self, windows: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, windows), np.int8, len(windows))


def _max_passage_counts(levels: np.ndarray) -> list[int]:
    """For each threshold and passage length, return the maximum per-passage count of windows reaching the threshold."""
    counts = []
    for level in range(len(THRESHOLDS)):
        positions = np.flatnonzero(levels > level)
        counts += (
            (
                np.searchsorted(positions, positions + length)
                - np.arange(len(positions))
            ).max(initial=0)
            for length in PASSAGE_LENGTHS
        )
    return counts


def _extract_features(levels: Iterable[np.ndarray]) -> np.ndarray:
    """Build one feature row per text: an intercept, ``log1p(counts)`` and ``log(max(counts, 1))``.

    The last group ignores the first matching window, since a single match may be due to chance.
    """
    counts = np.reshape(
        list(map(_max_passage_counts, levels)),
        (-1, len(THRESHOLDS) * len(PASSAGE_LENGTHS)),
    )
    return np.column_stack(
        [np.ones(len(counts)), np.log1p(counts), np.log(np.maximum(counts, 1))]
    )


def _extract_windows(texts: pa.Array) -> Iterable[list[bytes]]:
    """Normalize each text and split it into an ordered list of one-word windows."""
    normalized, offsets = fold(texts)
    return (normalized[start:end].split() for start, end in pairwise(offsets.tolist()))


def _fit(
    examples: Sequence[list[bytes]],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    dictionary_bytes: int,
) -> ToxicityModel:
    """Calibrate the weights on out-of-fold scores, then train the final dictionaries on all examples."""
    deduplicated = _deduplicate_by_context(examples, labels)
    coefficients = np.zeros(_extract_features([]).shape[1])
    if len(np.unique(labels)) < 2:
        coefficients[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    else:
        # Stratify by label so that toxic examples are spread evenly across the folds.
        folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
        levels = np.empty(len(labels), object)
        for fold_id in range(_NUM_FOLDS):
            train_indices = np.flatnonzero(folds != fold_id)
            scorer = _WindowScorer(
                _train_dictionaries(
                    [deduplicated[i] for i in train_indices],
                    labels[train_indices],
                    dictionary_bytes,
                )
            )
            for holdout_index in np.flatnonzero(folds == fold_id):
                levels[holdout_index] = scorer.of(examples[holdout_index])
        negatives = levels[labels == 0]
        long_negatives = [
            np.concatenate(negatives[end - n : end])
            for n in _JOINED_TEXTS
            for end in range(n, len(negatives) + 1, n)
        ]
        pad_width = (0, len(long_negatives))
        features = _extract_features([*levels, *long_negatives])
        coefficients = _fit_nonnegative_logistic(
            features,
            np.pad(labels, pad_width),
            np.pad(sample_weights, pad_width, constant_values=1),
        )
    return ToxicityModel(
        _train_dictionaries(deduplicated, labels, dictionary_bytes), coefficients
    )


def _deduplicate_by_context(
    examples: Sequence[list[bytes]], labels: np.ndarray
) -> list[list[bytes]]:
    """Return each text's distinct windows, excluding those seen with the same label and neighbors in an earlier text.

    Otherwise every rare word in a heavily duplicated toxic text would be treated as toxic.
    """
    contexts = (
        zip(repeat(label), [b"", *windows], windows, [*windows[1:], b""])
        for windows, label in zip(examples, labels.tolist())
    )
    hashes = np.fromiter(map(hash, chain.from_iterable(contexts)), np.int64)
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(hashes, return_index=True)[1]] = True
    masks = np.split(
        is_first, np.cumsum([len(windows) for windows in examples], dtype=int)
    )
    return [
        list(set(compress(windows, mask.tolist())))
        for windows, mask in zip(examples, masks)
    ]


def _train_dictionaries(
    examples: Sequence[list[bytes]], labels: np.ndarray, max_bytes: int
) -> Dictionaries:
    """Build one dictionary from windows indicative of toxic text, and one from the most frequent remaining windows.

    Counts are also pooled by prefix, to classify windows that are too rare to be significant on their own.
    """
    ordinary_counter, toxic_counter = (
        Counter(chain.from_iterable(compress(examples, labels == label)))
        for label in (0, 1)
    )
    windows = list(toxic_counter.keys() | ordinary_counter.keys())
    n_ordinary, n_toxic = (
        np.fromiter(map(counter.get, windows, repeat(0)), float)
        for counter in (ordinary_counter, toxic_counter)
    )
    base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_ordinary.sum() + 2)
    llr, prefixes = _log_likelihood_ratio(n_toxic, n_ordinary, base_rate), np.array(
        windows, "S8"
    ).view(">u8")
    for length in _STEM_BYTES:
        _, stem_ids = np.unique(prefixes >> (64 - 8 * length), return_inverse=True)
        pooled_llr = _log_likelihood_ratio(
            np.bincount(stem_ids, n_toxic), np.bincount(stem_ids, n_ordinary), base_rate
        )
        llr = np.maximum(llr, pooled_llr[stem_ids] * (n_toxic > n_ordinary))
    toxic_scores = {
        windows[index]: llr[index] for index in np.flatnonzero(llr >= _MIN_EVIDENCE)
    }
    ordinary_scores = {
        window: count
        for window, count in ordinary_counter.items()
        if window not in toxic_scores
    }
    return Dictionaries(
        _build_dictionary_content(toxic_scores, max_bytes),
        _build_dictionary_content(ordinary_scores, max_bytes),
    )


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_ordinary: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each observed toxic rate against ``base_rate``.

    The result is 0 where the observed rate is closer to ``base_rate`` than to 1.
    """
    toxic_rate = (n_toxic / (n_toxic + n_ordinary)).clip(1e-9, 1 - 1e-9)
    llr = n_toxic * np.log(toxic_rate / base_rate) + n_ordinary * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return llr * (toxic_rate > (1 + base_rate) / 2)


def _build_dictionary_content(scores: dict[bytes, float], max_bytes: int) -> bytes:
    """Concatenate the top-scoring windows up to ``max_bytes``, with the best last, where matches are cheapest to encode."""
    ranked = sorted(scores, key=lambda window: (scores[window], window))
    return b" ".join([b" " * 8, *ranked, b""])[-max_bytes:]


def _fit_nonnegative_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression in which only the intercept may be negative.

    Drops the feature with the most negative coefficient and refits until the constraint holds.
    """
    is_active = np.ones(features.shape[1], bool)
    while True:
        coefficients = np.zeros(len(is_active))
        coefficients[is_active] = _fit_ridge_logistic(
            features[:, is_active], labels, sample_weights
        )
        if coefficients[1:].min() >= 0:
            return coefficients
        is_active[1 + coefficients[1:].argmin()] = False


def _fit_ridge_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2: float = 0.1,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (sample_weights * (labels - probs)) - l2 * coefficients
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + l2 * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients
