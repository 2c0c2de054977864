"""Batched Smith-Waterman local alignment for pairs of short sequences."""

from collections.abc import Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_PAIRS_PER_BATCH = 128
# Each cell stores score * _SCORE_UNIT plus the start column of its alignment, which avoids a traceback.
_SCORE_UNIT = 1 << 32


def align(queries: Sequence[np.ndarray], targets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a ``(3, n)`` array of each pair's best score and that alignment's first and last target positions.

    Sequences must be non-empty and contain only non-negative values. Ties are broken by earliest end,
    then latest start. Positions are undefined when the score is zero.
    """
    results = np.zeros((3, len(queries)), np.int64)
    order = np.argsort([len(query) for query in queries], kind="stable")
    for start in range(0, len(order), _PAIRS_PER_BATCH):
        batch_indices = order[start : start + _PAIRS_PER_BATCH]
        padded = _pad([queries[i] for i in batch_indices], -1), _pad(
            [targets[i] for i in batch_indices], -2
        )
        results[:, batch_indices] = _align_padded(*padded)
    return results


def _pad(sequences: list[np.ndarray], pad_value: int) -> np.ndarray:
    lengths = np.array([len(sequence) for sequence in sequences])
    padded = np.full((len(sequences), lengths.max()), pad_value, np.int64)
    padded[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(sequences)
    return padded


def _align_padded(
    queries: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fill the scoring matrices row by row. With a linear gap penalty, horizontal gaps reduce to a running maximum."""
    initial_row = np.arange(targets.shape[1] + 1)
    gap_offsets = initial_row * GAP * _SCORE_UNIT
    row = np.tile(initial_row, (len(targets), 1))
    best = row.copy()
    for symbols in queries.T:
        diagonal = row[:, :-1] + np.where(
            targets == symbols[:, None], MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row = np.maximum(row + GAP * _SCORE_UNIT, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row - gap_offsets, axis=1) + gap_offsets
        np.maximum(best, row, out=best)
    ends = (best // _SCORE_UNIT).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), ends], _SCORE_UNIT)
    return scores, starts, ends - 1
