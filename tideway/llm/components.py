"""Group near-duplicates into connected components of any size or diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.patterns.skew import salted_join
from tideway.sources.output import stage

EDGE_SCHEMA = "high long, low long"

EDGES_PER_TASK = 1 << 20


def build_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to at most one per node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[has_parent], "low": nodes[root[has_parent]]})


def with_component_ids(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    Also adds ``root``, the component's smallest ``node``, which identifies it even if ids are duplicated.
    ``nodes`` must be unique on ``node`` and should be staged. In ``edges``, ``high`` must exceed ``low``.
    """
    stars = _contract_to_stars(edges, links_per_task).toDF("node", "root")
    nodes_with_root = stage(
        nodes.join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    components = stage(
        nodes_with_root.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("n_rows")
        )
    )
    return salted_join(
        nodes_with_root,
        components.drop("n_rows"),
        ["root"],
        spread_by=["node"],
        sizes=components,
    )


def _contract_to_stars(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Connect every node directly to the smallest node in its component.

    Each pass repartitions the edges into tasks of about ``links_per_task`` and contracts them locally;
    larger partitions allow more contraction. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), then merge components across partitions.
    The number of passes is polylogarithmic in the size of the largest component.
    """
    while True:
        edges = stage(edges)
        repartitioned = edges.repartition(edges.count() // links_per_task + 1)
        edges = stage(
            repartitioned.mapInArrow(_contract_partition, EDGE_SCHEMA).distinct()
        )
        endpoints = edges.toDF("node", "lower").union(
            edges.select("low", F.lit(None).cast("long"))
        )
        node_stats = stage(
            endpoints.groupBy("node").agg(
                F.min("lower").alias("lowest"), F.count("*").alias("n_rows")
            )
        )
        if node_stats.filter("lowest IS NOT NULL AND n_rows > 1").isEmpty():
            return edges
        min_neighbors = node_stats.filter("lowest IS NOT NULL").withColumnRenamed(
            "node", "low"
        )
        joined_edges = salted_join(
            edges, min_neighbors, ["low"], "left", spread_by=["high"]
        )
        edges = _small_star(
            stage(joined_edges.select("high", F.coalesce("lowest", "low").alias("low")))
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    min_neighbors = stage(
        edges.groupBy("high").agg(
            F.min("low").alias("lowest"), F.count("*").alias("n_rows")
        )
    )
    rewired_edges = salted_join(
        edges, min_neighbors, ["high"], spread_by=["low"]
    ).filter("low != lowest")
    return (
        min_neighbors.select("high", "lowest")
        .union(rewired_edges.select("low", "lowest"))
        .toDF("high", "low")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield build_spanning_edges(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(all_batches).columns
            )
        )
