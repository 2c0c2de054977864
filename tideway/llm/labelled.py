"""Select a bounded sample of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.sources.output import stage


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


@dataclass(frozen=True)
class LabelledSample:
    """Sampled ``rows`` of ``doc_id, text, label``, and the number of labelled ids per class before sampling."""

    rows: DataFrame
    class_sizes: np.ndarray

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights with mean 1 that restore the class proportions of the full labelled set."""
        weights = self.class_sizes[labels] / np.bincount(labels, minlength=2)[labels]
        return weights * len(labels) / max(weights.sum(), 1)


def draw_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, ids_per_class: int
) -> LabelledSample:
    """Draw a stratified sample of documents, with at most ``ids_per_class`` ids for each of the labels 0 and 1.

    Ids are selected by hash, so the sample does not depend on row order or partitioning.
    Other labels, null ids, ids without a document and ids with conflicting labels are excluded.
    """
    valid_labels = stage(
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .select("doc_id", "label")
    )
    conditions = [F.col("label") == value for value in (0, 1)]
    neg, pos = (
        valid_labels.filter(cond)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(ids_per_class)
        for cond in conditions
    )
    rows = documents.select("doc_id", "text").join(
        F.broadcast(neg.union(pos)), "doc_id"
    )
    return LabelledSample(
        rows, np.array(valid_labels.agg(*map(F.count_if, conditions)).first())
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
