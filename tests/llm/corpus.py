"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el in or us".split()

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_result",
    "_score",
    "_rank",
    "_lines",
    "_dropped",
    "_salt",
    "n_rows",
    "node",
    "odd.name",
)


def prose(seed: object, words: int = 80) -> str:
    """Generate a text of pseudo-words that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each set to the string literal ``mine``."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_component_ids(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
