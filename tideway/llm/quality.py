"""Text quality scoring with an additive model over surface-level features.

The model is fitted on a bounded sample and consists of a few kilobytes of lookup tables. Scoring is
a single pass over the documents with no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.additive import AdditiveModel, BoostingConfig, fit_additive
from tideway.llm.batches import SLICE_SIZE, with_computed_columns, concat_with_offsets
from tideway.llm.columns import unique_column_name, to_utf8_bytes
from tideway.llm.labelled import draw_sample
from tideway.llm.words import Words, split

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_ends": b".!?",
    "pauses": b",;:",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}

# Feature matrix column names, in order. The ``features`` of a model's terms refer to these columns.
FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "words_per_line",
    "stutters",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    ids_per_class: int = 10_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the quality model on at most ``ids_per_class`` documents per class.

    ``labels`` has ``doc_id`` and the 0/1 column named by ``label``. Duplicate ids count once, and null
    or conflicting labels are ignored. Unless both classes are present, every text gets the same
    score, which is 0.5 if there are no training examples.
    """
    sample = draw_sample(documents, labels, label, ids_per_class)
    featurized = with_computed_columns(
        sample.rows,
        to_utf8_bytes("text"),
        "features array<double>",
        lambda texts: [list(extract_features(texts))],
    )
    table = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = table["label"].to_numpy()
    return fit_additive(features, targets, sample.weights(targets), boosting)


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full text is high quality.

    The score depends only on the text, and is 0 for null, empty or blank text. An existing ``score`` is
    overwritten; other columns and duplicate rows are preserved. Empty input produces an empty result.
    """
    return _with_score(documents, model, "score")


def filter_by_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``threshold``, with columns unchanged."""
    score_col = unique_column_name(documents, "score")
    return (
        _with_score(documents, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _with_score(
    documents: DataFrame, model: AdditiveModel, score_col: str
) -> DataFrame:
    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features = extract_features(texts)
        return [model.predict(features) * (features[:, FEATURES.index("words")] > 0)]

    return with_computed_columns(
        documents, to_utf8_bytes("text"), f"{score_col} double", score_batch
    )


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    data, offsets = concat_with_offsets(texts)
    words = split(data, offsets, data > 0x20)
    lines = split(data, offsets, data != 0x0A)
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    text_indices = np.repeat(np.arange(len(texts)), n_words)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(n_words, 1)

    repeats_previous = np.zeros(len(text_indices), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    top_word_ratio, duplicate_word_ratio = _repetition_ratios(words, 1)
    return np.column_stack(
        [
            _byte_class_ratios(data, offsets),
            n_words,
            mean_over_words(words.lengths),
            mean_over_words(words.lengths <= 3),
            mean_over_words(words.lengths >= 20),
            n_words / np.maximum(n_lines, 1),
            mean_over_words(repeats_previous),
            top_word_ratio,
            duplicate_word_ratio,
            _repetition_ratios(words, 2)[1],
            _repetition_ratios(words, 5)[1],
            _repetition_ratios(lines, 1)[1],
        ]
    )


def _byte_class_ratios(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's bytes in each byte class."""
    membership = np.zeros((256, len(_BYTE_CLASSES)))
    for column, values in enumerate(_BYTE_CLASSES.values()):
        membership[list(values), column] = 1
    sizes = np.diff(offsets)
    counts = np.zeros(len(sizes) << 8, np.int64)
    for start in range(0, len(data), SLICE_SIZE):
        row_offsets = np.repeat(
            np.arange(len(sizes)) << 8, np.diff(offsets.clip(start, start + SLICE_SIZE))
        )
        counts += np.bincount(
            row_offsets + data[start : start + SLICE_SIZE], minlength=len(counts)
        )
    return counts.reshape(-1, 256) @ membership / np.maximum(sizes, 1)[:, None]


def _repetition_ratios(tokens: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text fractions of ``n``-grams that equal the most frequent one, and that repeat an earlier one."""
    sizes = np.diff(tokens.bounds)
    n_grams = np.maximum(sizes - n + 1, 0)
    is_complete = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([n_grams, sizes - n_grams]).ravel(),
    )
    keys = tokens.grams(n)[is_complete] >> 21
    keys |= np.repeat(np.arange(len(sizes), dtype=np.uint64) << 43, n_grams)
    keys.sort()
    keys, n_repeats = np.unique(keys[1:][keys[1:] == keys[:-1]], return_counts=True)
    text_indices = (keys >> 43).view(np.int64)
    top_count = np.minimum(n_grams, 1)
    np.maximum.at(top_count, text_indices, n_repeats + 1)
    return top_count / np.maximum(n_grams, 1), np.bincount(
        text_indices, n_repeats, len(sizes)
    ) / np.maximum(n_grams, 1)
