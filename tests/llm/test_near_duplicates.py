"""Tests for SimHash and embedding near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    prose,
    reference_component_ids,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tideway.llm import queries, simhash
from tideway.llm.batches import SLICE_SIZE
from tideway.llm.components import with_component_ids
from tideway.llm.embeddings import SubspaceJoin, group_similar_vectors


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = ((i, j) for i in range(len(fingerprints)) for j in range(i))
    return [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one  TWO",
        "a b c d",
        "É é\xa0x\x1cy\x0bz w",
        "a b " * 40_000,
        prose(1),
    ]
    actual = collect_sorted_tuples(
        simhash.with_fingerprints(documents(spark, texts)), "doc_id", "fingerprint"
    )
    assert [value % 2**64 for _, value in actual] == [
        reference_fingerprint(text) for text in texts
    ]
    assert actual[4][1] == spark.sql("SELECT xxhash64('one two')").first()[0]


def test_shingles_span_slice_boundaries_in_long_text(spark):
    shapes = [
        ("ab", SLICE_SIZE),
        ("abc", SLICE_SIZE),
        ("abcde", SLICE_SIZE),
        ("abcdefghijk", SLICE_SIZE // 4),
    ]
    texts = [
        " \n".join(letter * size for letter in letters) + " "
        for letters, size in shapes
    ]
    actual = collect_sorted_tuples(
        simhash.with_fingerprints(documents(spark, texts)), "doc_id", "fingerprint"
    )
    assert [value % 2**64 for _, value in actual] == [
        reference_fingerprint(text) for text in texts
    ]


def test_simhash_groups_match_brute_force(spark, small_data_dir):
    texts = collect_sorted_tuples(
        queries.read(spark, small_data_dir, "documents"), "doc_id", "text"
    )
    fingerprints = [reference_fingerprint(text) for _, text in texts]
    roots = reference_component_ids(
        len(fingerprints), brute_force_hamming_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert (
        collect_sorted_tuples(queries.simhash_groups(spark, small_data_dir)) == expected
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(3, 256), (3, 4), (1, 4), (4, 16)]
)
def test_connects_all_fingerprints_within_hamming_distance(spark, distance, block_size):
    rng = random.Random(distance)
    fingerprints = [0, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(700):
        bits = rng.sample(
            rng.choice([range(64), range(12), range(52, 64)]),
            rng.randint(1, distance + 2),
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints = sorted({value - 2**64 * (value >= 2**63) for value in fingerprints})
    nodes_df = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edge_rows = simhash.link_fingerprints(nodes_df, distance, block_size).collect()
    edges = [
        (fingerprints.index(high), fingerprints.index(low)) for high, low in edge_rows
    ]
    assert reference_component_ids(len(fingerprints), edges) == reference_component_ids(
        len(fingerprints), brute_force_hamming_pairs(fingerprints, distance)
    )


def test_resolves_long_chain_and_large_star_components_across_tasks(spark):
    nodes = random.Random(0).sample(range(1500), 1500)
    edges = [
        *zip(nodes[:80], nodes[1:81]),
        *((nodes[100], leaf) for leaf in nodes[101:1400]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    components_df = with_component_ids(
        spark.range(1500).selectExpr("id AS node", "id AS first_id"),
        edges_df,
        links_per_task=200,
    )
    assert collect_sorted_tuples(components_df, "node", "component_id") == list(
        enumerate(reference_component_ids(1500, edges))
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, prose(3)),
    (3, prose(3)),
    (3, prose(3).upper()),
    (3, prose(4)),
    (5, prose(4)),
]
EDGE_CASE_DOCUMENTS += [(None, prose(4)), (None, prose(6)), (None, prose(6))]


def test_groups_edge_case_documents(spark):
    groups_df = simhash.group_near_duplicates(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_DOCUMENTS), "fingerprint", "component_id"
        )
    )
    expected = [
        (1, 1),
        (2, 1),
        *[(3, 3)] * 4,
        (5, 3),
        (None, 3),
        (None, None),
        (None, None),
    ]
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    input_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "fingerprint", "root"
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(1, None), *sorted([(3, prose(3)), (3, prose(4))]), (None, prose(6))]
    assert (
        collect_sorted_tuples(deduplicated_df.select("doc_id", F.lower("text")))
        == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).count() == 0
    empty_df = spark.createDataFrame(
        [], "vec_id long, embedding array<float>, label int"
    )
    assert group_similar_vectors(empty_df).count() == 0


@pytest.mark.parametrize(
    ("dims", "join"),
    [
        (64, SubspaceJoin()),
        (32, SubspaceJoin(tile_rows=100)),
        (24, SubspaceJoin(cell_rows=20, tile_rows=60)),
        (5, SubspaceJoin(0.99, blocks=4, cell_rows=10)),
    ],
)
def test_vector_groups_match_brute_force(spark, dims, join):
    rng = np.random.default_rng(dims)
    noise = rng.uniform(0.5, 1.5, (700, 1)) * np.sqrt(1 / join.threshold - 1)
    vectors = rng.normal(size=(12, dims))[
        rng.integers(0, 12, 700) * rng.integers(0, 2, 700)
    ]
    vectors = (
        (vectors + noise * rng.normal(size=vectors.shape))
        * rng.uniform(0.1, 9, (700, 1))
    ).astype("f4")
    vectors[650:] = vectors[0]
    labels = rng.integers(0, 2, 700)
    unit_vectors = vectors / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= join.threshold)
        & (labels[:, None] == labels)
        & ~np.eye(700, dtype=bool)
    )
    roots = reference_component_ids(700, np.argwhere(adjacency).tolist())
    assert 20 < len(set(roots)) < 600

    rows = list(zip(range(700), vectors.tolist(), labels.tolist()))
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]
    assert collect_sorted_tuples(group_similar_vectors(vectors_df, join)) == expected


def test_blocking_yields_few_candidate_pairs_without_duplicates():
    vectors = np.random.default_rng(0).normal(size=(2000, 64))
    vectors[1000:1100] = vectors[:100] + 0.01
    pairs = np.hstack(
        list(SubspaceJoin().candidates(vectors, np.arange(2000), np.arange(2000)))
    ).T.tolist()
    assert len(pairs) == len(set(map(tuple, pairs))) < 0.003 * 2000 * 1999 / 2
    assert all([i, 1000 + i] in pairs for i in range(100))


def test_invalid_and_incomparable_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, "a") for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], "a"),
        (23, [1.0, 0.0], "b"),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 0.0], "a"),
        (30, [1.0, -0.0], "a"),
        (31, [1e300, 1e299], "a"),
        (None, [1e-300, 0.0], "a"),
    ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    )
    input_df = with_conflicting_columns(vectors_df, "kept", "dims")
    expected = [
        *singletons,
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert collect_sorted_tuples(group_similar_vectors(input_df)) == expected
