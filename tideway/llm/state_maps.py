"""Data-parallel execution of a deterministic transducer over chunked input.

A chunk's state map gives the exit state and total output for each candidate entry state. Map composition
is associative, so a parallel prefix scan computes the actual state and the cumulative output at every
chunk boundary (Hillis and Steele, "Data Parallel Algorithms", 1986).
"""

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np

INITIAL_STATE = 0


class Transducer(Protocol):
    """A deterministic transducer with integer states below 2**32 and one integer output per transition."""

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        """Return the next state and the output of the transition."""

    def step_all(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply :meth:`step` element-wise to arrays of states and symbols."""


class StateMaps(NamedTuple):
    """State maps of consecutive chunks, as parallel arrays with one element per (chunk, entry state) pair."""

    chunk: np.ndarray
    entry: np.ndarray
    exit: np.ndarray
    emitted: np.ndarray


def build_state_maps(
    transducer: Transducer, chunks: np.ndarray, start_state: int
) -> StateMaps:
    """Build a state map for each row of ``chunks``, entering the first row in ``start_state``.

    The state space is too large to enumerate. Each map covers the initial state and every exit
    state of the previous map, which guarantees that it includes the actual entry state.
    """
    chunk_ids = np.arange(len(chunks))
    columns = np.ascontiguousarray(chunks.T)

    def run_chunks(entry_states: np.ndarray) -> StateMaps:
        states = entry_states
        totals = np.zeros(len(entry_states), np.int64)
        for symbols in columns:
            states, emitted = transducer.step_all(states, symbols)
            totals += emitted
        return StateMaps(chunk_ids, entry_states, states, totals)

    first_pass = run_chunks(np.full(len(chunks), INITIAL_STATE))
    second_pass = run_chunks(np.append(start_state, first_pass.exit[:-1]))
    extra_rows = np.array(
        list(_expand_entry_states(transducer, chunks, first_pass, second_pass)),
        np.int64,
    ).reshape(-1, 4)
    return StateMaps(*np.hstack([first_pass, second_pass, extra_rows.T]))


def _expand_entry_states(
    transducer: Transducer,
    chunks: np.ndarray,
    first_pass: StateMaps,
    second_pass: StateMaps,
) -> Iterator[tuple]:
    """Yield state map rows for entry states that neither pass covered.

    Most chunks reach the same exit state from any entry state. Chunks inside a long run of one
    letter do not, so the maps that follow them need additional entry states.
    """
    visited = set()
    for divergent_id in np.flatnonzero(first_pass.exit != second_pass.exit).tolist():
        state = int(second_pass.exit[divergent_id])
        for chunk_id in range(divergent_id + 1, len(chunks)):
            if (
                state in (INITIAL_STATE, second_pass.entry[chunk_id])
                or (chunk_id, state) in visited
            ):
                break
            visited.add((chunk_id, state))
            entry_state, total = state, 0
            for symbol in chunks[chunk_id].tolist():
                state, emitted = transducer.step(state, symbol)
                total += emitted
            yield chunk_id, entry_state, state, total


def prefix_scan(maps: StateMaps, start_state: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and cumulative output before each chunk and after the last one.

    Uses pointer jumping: each pass composes every map with its successor, doubling both the number
    of chunks it spans and the number of resolved boundaries.
    """
    n_chunks = int(maps.chunk.max()) + 1
    sources = maps.chunk << 32 | maps.entry
    targets = (maps.chunk + 1) << 32 | maps.exit
    node_keys, node_ids = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    sources, targets = np.split(node_ids, 2)
    successors = np.arange(len(node_keys))
    emitted = np.zeros(len(node_keys), np.int64)
    successors[sources], emitted[sources] = targets, maps.emitted

    path = np.searchsorted(node_keys, [start_state])
    totals = np.zeros(1, np.int64)
    while len(path) <= n_chunks:
        path, totals = np.append(path, successors[path]), np.append(
            totals, totals + emitted[path]
        )
        successors, emitted = successors[successors], emitted + emitted[successors]
    return node_keys[path[: n_chunks + 1]] & 0xFFFFFFFF, totals[: n_chunks + 1]


def compute_outputs(
    transducer: Transducer, chunks: np.ndarray, entry_states: np.ndarray
) -> np.ndarray:
    """Return the output for every symbol, given the entry state of each chunk."""
    states, columns = entry_states, []
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step_all(states, symbols)
        columns.append(emitted)
    return np.column_stack(columns)
