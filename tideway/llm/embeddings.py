"""Near-duplicate detection for embeddings, using an exact similarity join based on the pigeonhole principle.

Unit vectors with a cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``. A rotation
spreads that distance over all coordinates, which are split into equal blocks. In at least one block, such a
pair is then within that block's share of the distance. Each block is range-joined on a grid, where a vector
probes only the cells within its search radius. Candidate pairs are deduplicated by assigning each to the
first block that finds it, and only candidates are verified against the original vectors.

Each label is split into tiles, and a task joins one pair of tiles. Shuffling vectors by cell would replicate
them more, because at typical thresholds the search radius covers a large fraction of all cells.
Identical vectors are joined once, and a task returns only counts and a spanning forest, never pairs.
Total work is quadratic in the size of a label, but the size of each task is bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.llm.components import build_spanning_edges, with_component_ids
from tideway.patterns.skew import salted_join
from tideway.sources.output import stage

# Quantize coordinates to integers so that all tasks agree exactly on which block finds a pair first.
_SCALE = 1 << 14
_PAIRS_PER_BATCH = 1 << 14
_EDGES_PER_BATCH = 1 << 20
_GROUP_KEY = ["label", "dims"]


@dataclass(frozen=True)
class SubspaceJoin:
    """Links vectors with a cosine similarity of at least ``threshold``. Other settings only affect performance.

    ``blocks`` must be a power of two. A task joins two tiles of about ``tile_rows`` vectors, using grids that
    are subdivided until each cell holds at most ``cell_rows`` vectors.
    """

    threshold: float = 0.93
    blocks: int = 8
    cell_rows: int = 64
    tile_rows: int = 8192
    seed: int = 0

    def __post_init__(self):
        if self.blocks.bit_count() != 1 or not -1 <= self.threshold <= 1:
            raise ValueError("blocks must be a power of two, and threshold a cosine.")

    def compare(self, tiles: pa.Table) -> pa.Table:
        """Join two tiles. Return each linked ``node``, its ``n_links`` and its component's smallest node, ``low``."""
        tiles = tiles.sort_by("node")
        nodes, row_counts, tile_ids = (
            tiles[name].to_numpy() for name in ("node", "n_rows", "tile")
        )
        build_idx, probe_idx = (
            np.flatnonzero(tile_ids == tiles[name][0].as_py())
            for name in ("first", "second")
        )
        vectors = _to_scaled_matrix(tiles["embedding"].combine_chunks())
        sq_norms = (vectors * vectors).sum(axis=1)
        n_links = np.zeros(len(nodes), np.int64)
        edges = [np.zeros((2, 0), np.int64)]
        n_buffered = 0
        for pairs in self.candidates(vectors, build_idx, probe_idx):
            cosines = np.einsum("ij,ij->i", *vectors[pairs]) / np.sqrt(
                sq_norms[pairs].prod(axis=0)
            )
            edges.append(matches := pairs[:, cosines >= self.threshold])
            np.add.at(n_links, matches.ravel(), row_counts[matches[::-1].ravel()])
            if (n_buffered := n_buffered + matches.shape[1]) > _EDGES_PER_BATCH:
                edges = [_build_spanning_forest(edges)]
                n_buffered = 0
        roots, (high, low) = nodes.copy(), _build_spanning_forest(edges)
        roots[high] = nodes[low]
        return pa.table({"node": nodes, "n_links": n_links, "low": roots}).filter(
            n_links > 0
        )

    def candidates(
        self, vectors: np.ndarray, build_idx: np.ndarray, probe_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each (build, probe) pair found by any block exactly once, in index batches of shape ``(2, n)``."""
        subspaces = self._subspaces(vectors)
        max_sq_dist = np.floor(self._budget(vectors.shape[1]))
        is_self_join = np.array_equal(build_idx, probe_idx)
        for block, points in enumerate(subspaces):
            for cell_pairs in _range_join(
                points, build_idx, probe_idx, self.cell_rows, max_sq_dist
            ):
                cell_pairs = (
                    cell_pairs[:, cell_pairs[0] < cell_pairs[1]]
                    if is_self_join
                    else cell_pairs
                )
                for start in range(0, cell_pairs.shape[1], _PAIRS_PER_BATCH):
                    pairs = cell_pairs[:, start : start + _PAIRS_PER_BATCH]
                    diffs = subspaces[:block, pairs[0]] - subspaces[:block, pairs[1]]
                    yield pairs[
                        :,
                        (np.einsum("bij,bij->bi", diffs, diffs) > max_sq_dist).all(
                            axis=0
                        ),
                    ]

    def _width(self, dims: int) -> int:
        return max(self.blocks, 1 << (dims - 1).bit_length())

    def _budget(self, dims: int) -> float:
        """Return the squared distance limit per block, allowing for the worst-case rounding error."""
        return (
            ((2 - 2 * self.threshold) ** 0.5 * _SCALE + dims**0.5 + 1) ** 2
            * self._width(dims)
            / self.blocks
        )

    def _subspaces(self, vectors: np.ndarray) -> np.ndarray:
        """Apply a randomized Hadamard transform and return coordinates indexed by block, vector and axis.

        The transform is not normalized, so each coordinate has a standard deviation of about ``_SCALE``.
        """
        n_vectors, dims = vectors.shape
        width = self._width(dims)
        signs = np.random.RandomState(self.seed).choice([-1, 1], dims)
        rotated = np.zeros((width, n_vectors))
        rotated[:dims] = np.rint(
            vectors
            * signs
            * (_SCALE / np.sqrt((vectors * vectors).sum(axis=1)))[:, None]
        ).T
        for level in range(width.bit_length() - 1):
            halves = rotated.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
        return rotated.reshape(self.blocks, -1, n_vectors).transpose(0, 2, 1).copy()


def group_similar_vectors(
    embeddings: DataFrame, join: SubspaceJoin = SubspaceJoin()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id, embedding, label``.

    Two rows are linked if they have the same non-null label and dimension, and their double-precision
    cosine similarity is at least the threshold. There are no false negatives. A vector that is null,
    empty or zero, or has a null or non-finite element, is never linked. ``n_links`` counts the other
    directly linked rows, including duplicates of the row itself. ``component_id`` is the smallest id
    in the connected component, and is null only if all its ids are null. Rows with that id are marked
    ``kept``. Other columns are ignored, and empty input produces empty output.
    """
    rows = embeddings.select(
        "vec_id", "label", "embedding", _is_comparable().alias("comparable")
    )
    # Join rows back to their nodes on a 128-bit hash to avoid shuffling the vectors again.
    digest = F.array(*(F.xxhash64(F.lit(seed), "embedding") for seed in range(2)))
    comparable = rows.filter("comparable").withColumn("digest", digest)
    by_vector = comparable.groupBy("label", "embedding", "digest")
    deduplicated = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    nodes = stage(
        deduplicated.withColumns(
            {"node": F.monotonically_increasing_id(), "dims": F.size("embedding")}
        )
    )

    tile_results = stage(_compare_tiles(nodes.drop("first_id", "digest"), join))
    edges = tile_results.filter("node != low").select(
        F.col("node").alias("high"), "low"
    )
    degrees = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_ids(nodes.select("node", "first_id"), edges).join(
        degrees, "node", "left"
    )
    node_stats = stage(
        nodes.select("node", "label", "digest", "n_rows").join(components, "node")
    )

    joined = salted_join(
        comparable, node_stats, ["label", "digest"], spread_by=["vec_id"]
    )
    return (
        joined.selectExpr(
            "vec_id", "coalesce(n_links, 0) + n_rows - 1 AS n_links", "component_id"
        )
        .union(rows.filter("NOT comparable").selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _is_comparable() -> Column:
    all_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    any_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.col("label").isNotNull() & F.coalesce(
        all_finite & any_nonzero, F.lit(False)
    )


def _compare_tiles(nodes: DataFrame, join: SubspaceJoin) -> DataFrame:
    """Split each label into tiles and compare each pair of tiles as a separate group."""
    group_sizes = stage(nodes.groupBy(_GROUP_KEY).agg(F.count("*").alias("n_rows")))
    tile_counts = group_sizes.select(
        *_GROUP_KEY, F.ceil(F.col("n_rows") / join.tile_rows).alias("tiles")
    )
    tile_pairs = (
        salted_join(
            nodes, tile_counts, _GROUP_KEY, spread_by=["node"], sizes=group_sizes
        )
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {
                "first": F.least("tile", "partner"),
                "second": F.greatest("tile", "partner"),
            }
        )
        .drop("tiles", "partner")
    )
    return tile_pairs.groupBy(*_GROUP_KEY, "first", "second").applyInArrow(
        lambda tiles: join.compare(tiles), "node long, n_links long, low long"
    )


def _build_spanning_forest(edges: list[np.ndarray]) -> np.ndarray:
    """Return a ``(2, n)`` array pairing each non-root index with its root, the smallest index in its component."""
    forest = build_spanning_edges(*np.hstack(edges))
    return np.array([forest["high"], forest["low"]], np.int64)


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so that squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _range_join(
    points: np.ndarray,
    build_idx: np.ndarray,
    probe_idx: np.ndarray,
    cell_rows: int,
    max_sq_dist: float,
) -> Iterator[np.ndarray]:
    """Yield the (build, probe) index pairs within a squared distance of ``max_sq_dist``, one batch per cell.

    Cells are formed as in a k-d tree, by splitting the build points at the median of each axis in turn. Each probe
    point tracks its per-axis distance to the cell and is pruned once the sum of squares exceeds ``max_sq_dist``.
    """
    stack = [
        (
            build_idx,
            probe_idx,
            np.zeros((len(probe_idx), points.shape[1])),
            np.zeros(len(probe_idx)),
            0,
        )
    ]
    while stack:
        members, probes, axis_dists, sq_dists, depth = stack.pop()
        if len(members) <= max(cell_rows, 1):
            left, right = points[members], points[probes]
            scores = 2 * left @ right.T - (right * right).sum(axis=1)
            rows, cols = np.divmod(
                np.flatnonzero(
                    scores >= (left * left).sum(axis=1)[:, None] - max_sq_dist
                ),
                len(probes),
            )
            yield np.array([members[rows], probes[cols]])
            continue
        axis = depth % points.shape[1]
        mid = len(members) // 2
        members = members[np.argpartition(points[members, axis], mid)]
        split_offsets = points[probes, axis] - points[members[mid], axis]
        for child_members, signed_dist in (
            (members[:mid], split_offsets),
            (members[mid:], -split_offsets),
        ):
            axis_dist = np.maximum(signed_dist, axis_dists[:, axis])
            child_sq_dists = sq_dists + axis_dist * axis_dist - axis_dists[:, axis] ** 2
            in_range = np.flatnonzero(child_sq_dists <= max_sq_dist)
            child_axis_dists = axis_dists[in_range]
            child_axis_dists[:, axis] = axis_dist[in_range]
            stack.append(
                (
                    child_members,
                    probes[in_range],
                    child_axis_dists,
                    child_sq_dists[in_range],
                    depth + 1,
                )
            )
