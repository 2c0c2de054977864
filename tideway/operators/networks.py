"""Graph algorithms over stations: connected components and datum control chains of arbitrary length."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions.text import null_if_empty
from tideway.operators.sections import station_neighbors
from tideway.patterns.lookup import Lookup
from tideway.patterns.staging import checkpoint

# Pointer-jumping joins between control chain checkpoints. Each round quadruples the number of hops covered.
_JUMPS_PER_CHECKPOINT = 3


def build_neighbor_edges(documents: DataFrame) -> DataFrame:
    """Return one edge per listed neighbor, excluding self-loops, with the ids ordered as ``low`` and ``high``."""
    neighbors = station_neighbors(documents).where(
        F.col("neighbor_id") != F.col("station_id")
    )
    id_columns = ("station_id", "neighbor_id")
    return neighbors.select(
        F.greatest(*id_columns).alias("high"), F.least(*id_columns).alias("low")
    )


def find_station_networks(documents: DataFrame) -> DataFrame:
    """Assign each documented station and listed neighbor to a connected component, labeled by its smallest id.

    Each batch of edges is first contracted within its partition. Ids tend to follow the coastline, so after
    sorting this does nearly all the work. The alternating large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), then converge on any graph in a
    number of iterations that grows with the logarithm of its size.
    """
    documents = checkpoint(documents.select("station_id", "nearby_stations"))
    sorted_edges = (
        build_neighbor_edges(documents)
        .repartitionByRange("low", "high")
        .sortWithinPartitions("low", "high")
    )
    edges = checkpoint(
        sorted_edges.mapInPandas(
            _contract_batches, "high string, low string"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))

    members = (
        edges.toDF("station_id", "network_id")
        .union(edges.select("low", "low"))
        .union(documents.select("station_id", "station_id"))
        .groupBy("station_id")
        .agg(F.min("network_id").alias("network_id"))
    )
    network_sizes = edges.groupBy(F.col("low").alias("network_id")).agg(
        (F.count("*") + 1).alias("network_size")
    )
    return (
        Lookup(network_sizes, "network_id")
        .join(members, "left", spread_by="station_id")
        .select(
            "station_id",
            "network_id",
            F.coalesce("network_size", F.lit(1)).alias("network_size"),
        )
    )


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on each batch, yielding edges that point directly to each local component's smallest id."""
    for edges in batches:
        codes, ids = pd.factorize(pd.concat([edges["high"], edges["low"]]), sort=True)
        endpoints = codes.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        has_parent = root != np.arange(len(ids))
        yield pd.DataFrame({"high": ids[has_parent], "low": ids[root[has_parent]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every station with an edge to a smaller id has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("high", "low")).alias("side", "station_id")
    )
    is_violation = (F.min("side") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("station_id")
        .agg(is_violation.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def _build_min_neighbor_lookup(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup(
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .toDF(join_key, "lowest"),
        join_key,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each station's larger neighbors to the smallest id among the station and its neighbors."""
    joined = _build_min_neighbor_lookup(edges, "low").join(
        edges, "left", spread_by="high"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each station and all its smaller neighbors to the smallest id among them."""
    joined = _build_min_neighbor_lookup(edges, "high").join(edges, spread_by="low")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def get_control_stations(documents: DataFrame) -> DataFrame:
    """Return each gauge with the ``control_id`` its datums were derived from (null for a primary gauge)."""
    control_id = F.nullif(null_if_empty("datums.ctrlStation"), F.col("station_id"))
    return documents.where(F.col("kind") == "water_level").select(
        "station_id", control_id.alias("control_id")
    )


def resolve_datum_control_chains(documents: DataFrame) -> DataFrame:
    """Classify each gauge's control chain as ``rooted`` at a primary gauge, ``broken``, or ending in a ``loop``.

    Uses pointer jumping: each unresolved chain is repeatedly extended by the chain of its current endpoint.
    If an iteration resolves no chains, none of the remaining ones lead to a resolved chain, so all end in cycles.
    """
    is_primary = F.isnull("control_id")
    initial_chain = F.struct(
        F.when(is_primary, "rooted").otherwise("loop").alias("outcome"),
        F.coalesce("control_id", "station_id").alias("end"),
        F.when(is_primary, 0).otherwise(1).cast("long").alias("hops"),
    )
    chain_lookup = Lookup(
        get_control_stations(documents).select(
            F.col("station_id").alias("end"), initial_chain.alias("rest")
        ),
        "end",
    )
    n_unresolved = _count_unresolved(chain_lookup)
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        chains = _unpack_chains(chain_lookup)
        for _ in range(_JUMPS_PER_CHECKPOINT):
            chains = _jump_pointers(chains, chain_lookup)
        chains = chains.select("station_id", F.struct("outcome", "end", "hops"))
        chain_lookup = Lookup(chains.toDF("end", "rest"), "end")
        n_unresolved, prev_n_unresolved = _count_unresolved(chain_lookup), n_unresolved

    is_rooted = F.col("outcome") == "rooted"
    return _unpack_chains(chain_lookup).select(
        "station_id",
        "outcome",
        F.when(is_rooted, F.col("end")).alias("root_id"),
        F.when(is_rooted, F.col("hops").cast("int")).alias("hops"),
    )


def _unpack_chains(chain_lookup: Lookup) -> DataFrame:
    return chain_lookup.table.select(F.col("end").alias("station_id"), "rest.*")


def _count_unresolved(chain_lookup: Lookup) -> int:
    """Count unresolved chains, which keep the outcome ``loop`` until they are found to terminate."""
    return chain_lookup.table.where(F.col("rest.outcome") == "loop").count()


def _jump_pointers(chains: DataFrame, chain_lookup: Lookup) -> DataFrame:
    """Extend each chain by its endpoint's chain in ``chain_lookup``. Resolved chains are unchanged."""
    return chain_lookup.join(chains, "left", spread_by="station_id").select(
        "station_id",
        F.coalesce("rest.outcome", F.lit("broken")).alias("outcome"),
        F.coalesce("rest.end", "end").alias("end"),
        (F.col("hops") + F.coalesce("rest.hops", F.lit(0))).alias("hops"),
    )
