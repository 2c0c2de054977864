"""Tests for benchmark leak detection, with alignment checked against a reference Smith-Waterman implementation."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tideway.llm import queries
from tideway.llm.alignment import GAP, MATCH, MISMATCH, align
from tideway.llm.decontamination import LeakRules, drop_leaks, find_leaks
from tideway.llm.words import tokenize_words

ALIGNMENT_COLUMNS = (
    "doc_id",
    "item_id",
    "score",
    "aligned_words",
    "first_word",
    "last_word",
)


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def replace_every_nth_word(text: str, n: int) -> str:
    return " ".join(
        "changed" if pos % n == n - 1 else word for pos, word in enumerate(text.split())
    )


def make_variant(words: list[str], variant_id: int, positions) -> str:
    """Return the text with the words at the given positions replaced by synthetic words unique to this variant."""
    return " ".join(
        f"new{variant_id}x{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    )


def reference_alignment_score(query, target) -> int:
    scores = np.zeros((len(query) + 1, len(target) + 1), int)
    for i, j in np.ndindex(len(query), len(target)):
        diagonal = scores[i, j] + (MATCH if query[i] == target[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


def test_alignment_matches_reference():
    rng = np.random.default_rng(0)
    query_seqs, target_seqs = (
        [rng.integers(0, 4, rng.integers(1, length_limit)) for _ in range(300)]
        for length_limit in (12, 30)
    )
    for query, target, (score, first, last) in zip(
        query_seqs, target_seqs, align(query_seqs, target_seqs).T
    ):
        assert score == reference_alignment_score(query, target)
        assert score == 0 or score == reference_alignment_score(
            query, target[first : last + 1]
        )


def test_tokenization_ignores_case_and_punctuation_and_respects_text_boundaries():
    texts = [
        "“Écoute”—internationalisation!",
        "écoute internationalisation",
        "",
        "a漢字b",
        "internationalisatiom",
    ]
    words = tokenize_words(pa.array(texts))
    assert words.bounds.tolist() == [0, 2, 4, 4, 8, 9]
    assert (
        words.hashes[:2].tolist() == words.hashes[2:4].tolist()
        and len(set(words.hashes.tolist())) == 7
    )


def test_flags_verbatim_and_edited_copies_but_not_clean_texts(spark):
    item = prose("item", 40)
    long_item = prose("long item", 1000)
    words = item.split()
    texts = [
        f"{prose(0, 300_000)}\n“{item.upper()}!” {prose(1)}",
        f"{prose(2, 250)} {replace_every_nth_word(item, 4)}",
        " ".join([*words[:10], "two more", *words[10:20], *words[23:]]),
        " ".join(long_item.split()[500:530]),
        f"{prose(3)} {' '.join(words[:6])} {prose(4)}",
        " ".join(reversed(words)),
        *(prose(seed) for seed in range(10, 60)),
    ]
    assert collect_sorted_tuples(
        find_leaks(documents(spark, texts), benchmark(spark, [item, long_item])),
        *ALIGNMENT_COLUMNS,
    ) == [
        (0, 0, 1.0, 40, 300_000, 300_039),
        (1, 0, 25.5 / 40, 30 - 4.5, 250, 288),
        (2, 0, 34.5 / 40, 37 - 2.5, 0, 38),
        (3, 1, 30 / 128, 30, 0, 29),
    ]


def test_distinguishes_template_matches_from_single_item_leaks(spark, salted_joins):
    template = prose("template", 14)
    items_df = benchmark(
        spark, [f"{template} {prose(('item', i), 30)}" for i in range(12)]
    )
    leaked_text = f"{template} {prose(('item', 3), 30)}"
    docs_df = documents(
        spark,
        [
            f"{prose(0)} {template}",
            leaked_text,
            *[replace_every_nth_word(leaked_text, 5)] * 700,
        ],
    )
    leaks = collect_sorted_tuples(
        find_leaks(docs_df, items_df), "doc_id", "item_id", "is_template", "n_items"
    )
    assert leaks == [
        (0, 0, True, 12),
        *((doc_id, 3, False, 1) for doc_id in range(1, 702)),
    ]
    assert collect_sorted_tuples(
        drop_leaks(docs_df, items_df, keep_templates=True), "doc_id"
    ) == [(0,)]


def test_reports_shared_passage_regardless_of_item_count(spark):
    passages = {n_items: prose(("shared", n_items), 30) for n_items in (10, 11, 1000)}
    items = [
        " ".join(
            [
                *(f"a{n_items}x{i}x{pos}" for pos in range(70)),
                passage,
                f"b{n_items}x{i} " * 20,
            ]
        )
        for n_items, passage in passages.items()
        for i in range(n_items)
    ]
    texts = [*passages.values(), replace_every_nth_word(passages[1000], 3)]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "n_items") == [
        *((0, item_id, 1) for item_id in range(10)),
        *[(1, 10, 11), (2, 21, 1000), (3, 21, 1000)],
    ]


def test_detects_every_copy_of_heavily_edited_leak(spark):
    item = prose("item", 40)
    texts = [
        f"{prose(seed, 5)} {replace_every_nth_word(item, 4)} {prose(-seed, 5)}"
        for seed in range(500)
    ]
    assert find_leaks(documents(spark, texts), benchmark(spark, [item])).count() == 500


def test_retains_seeds_of_item_with_many_leaked_variants(spark):
    words = prose("item", 40).split()
    texts = [
        " ".join(
            f"new{i}x{pos}" if (pos + i) % 5 == 0 else word
            for pos, word in enumerate(words)
        )
        for i in range(3000)
    ]
    assert (
        find_leaks(documents(spark, texts), benchmark(spark, [" ".join(words)])).count()
        == 3000
    )


@pytest.mark.parametrize(
    "every, measure", [(4, 25.5), (3, 21)], ids=["many runs", "one run"]
)
def test_detects_all_variants_that_preserve_only_trigrams(spark, every, measure):
    item = prose("item", 40)
    texts = [make_variant(item.split(), i, range(3, 40, every)) for i in range(20)]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, [item]))
    assert collect_sorted_tuples(leaks_df, *ALIGNMENT_COLUMNS) == [
        (doc_id, 0, measure / 40, measure, 0, 38) for doc_id in range(20)
    ]


def test_drops_all_variants_of_short_quote(spark, salted_joins):
    item = prose("item", 100)
    quotes = [
        make_variant(item.split()[30:55], i, range(i % 5, 25, 5)) for i in range(3000)
    ]
    clean_df = drop_leaks(
        documents(spark, [prose(0), *quotes]), benchmark(spark, [item])
    )
    assert collect_sorted_tuples(clean_df, "doc_id") == [(0,)]


def test_leaks_in_random_variants_match_reference_alignment(spark):
    words = prose("item", 30).split()
    rng = np.random.default_rng(0)
    texts = [
        make_variant(words, i, rng.choice(30, 11, replace=False)) for i in range(600)
    ]
    scores = [reference_alignment_score(words, text.split()) / MATCH for text in texts]
    expected = [
        (doc_id, score)
        for doc_id, score in enumerate(scores)
        if score >= LeakRules().sure_words
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, [" ".join(words)]))
    assert collect_sorted_tuples(leaks_df, "doc_id", "aligned_words") == expected


def test_detects_very_short_items_in_many_contexts(spark):
    items = ["alone", "two words", prose("item", 3), prose("longer", 5)]
    texts = [f"a{doc_id} {items[doc_id % 4]} b{doc_id} two" for doc_id in range(200)]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (doc_id, doc_id % 4) for doc_id in range(200)
    ]


def test_recall_against_brute_force_alignment(spark, large_data_dir):
    rng = random.Random(0)
    edits = {
        "every second changed": lambda pos, word: [word if pos % 2 else "x"],
        "every third changed": lambda pos, word: [word if pos % 3 else "x"],
        "pairs changed": lambda pos, word: [word if pos % 4 < 2 else "x"],
        "every third left out": lambda pos, word: [word] * (pos % 3 > 0),
        "one added after each": lambda pos, word: [word, "x"],
        "45% changed": lambda pos, word: ["x" if rng.random() < 0.45 else word],
        "mixed": lambda pos, word: rng.choice(
            [[word]] * 5 + [[], ["x"], ["x", word], ["x", "y", word]]
        ),
        "short quote": lambda pos, word: [word] * (4 <= pos < 18),
    }
    items = [
        text
        for _, text in collect_sorted_tuples(
            queries.read(spark, large_data_dir, "benchmark"), "item_id", "text"
        )[:40]
    ]
    cases = [(kind, item.split()) for kind in edits for item in items]
    texts = [
        " ".join(
            new_word
            for pos, word in enumerate(words)
            for new_word in edits[kind](pos, word)
        )
        for kind, words in cases
    ]

    def hash_words(batch: list[str]) -> list[np.ndarray]:
        words = tokenize_words(pa.array(batch))
        return np.split(words.hashes.astype("u4"), words.bounds[1:-1])

    pairs = list(np.ndindex(len(texts), len(items)))
    doc_hashes = hash_words(texts)
    item_hashes = hash_words(items)
    scores = align(
        [item_hashes[item_id] for _, item_id in pairs],
        [doc_hashes[doc_id] for doc_id, _ in pairs],
    )[0]
    expected = {
        pair
        for pair, score in zip(pairs, scores)
        if score / MATCH >= LeakRules().needed(len(item_hashes[pair[1]]))
    }
    actual = set(
        collect_sorted_tuples(
            find_leaks(documents(spark, texts), benchmark(spark, items)),
            "doc_id",
            "item_id",
        )
    )
    expected_counts, actual_counts = (
        Counter(cases[doc_id][0] for doc_id, _ in leaks) for leaks in (expected, actual)
    )
    assert actual <= expected and all(
        actual_counts[kind] >= 0.95 * expected_counts[kind] > 0 for kind in edits
    )


def test_common_phrase_is_not_used_as_seed(spark):
    item = f"{prose('start', 20)} one of the most {prose('end', 20)}"
    texts = [
        " ".join(item.split()[:4]),
        *(f"a{i} one of the most b{i}" for i in range(1000)),
    ]
    # With sure_words=4, every passage that matches a four-word seed is reported.
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, [item]), LeakRules(sure_words=4)
    )
    assert collect_sorted_tuples(leaks_df, "doc_id") == [(0,)]


ITEM = prose("item", 20)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    *[(3, f"{ITEM} {ITEM}")] * 2,
    (3, "clean twin"),
    (None, ITEM),
    (None, "x"),
]
EDGE_CASE_ITEMS = [(1, ITEM), (1, ITEM), (None, ITEM), (2, None), (3, ""), (4, " ?! ")]


def test_reports_each_leak_once_for_edge_case_rows(spark):
    items_df = with_conflicting_columns(benchmark(spark, EDGE_CASE_ITEMS), "parts")
    leaks_df = find_leaks(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS), "item_id"),
        items_df,
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "first_word") == [
        (3, 1, 0),
        (3, None, 0),
        (None, 1, 0),
        (None, None, 0),
    ]


def test_drops_only_contaminated_rows(spark):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS), "score")
    clean_df = drop_leaks(input_df, benchmark(spark, EDGE_CASE_ITEMS))
    assert clean_df.columns == input_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "clean twin"),
        (None, "x"),
    ]


@pytest.mark.parametrize(("texts", "items"), [([ITEM], []), ([], [ITEM])])
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert find_leaks(documents(spark, texts), benchmark(spark, items)).count() == 0


def test_detects_all_verbatim_leaks_in_dataset(spark, data_dir):
    texts = collect_sorted_tuples(
        queries.read(spark, data_dir, "documents"), "doc_id", "text"
    )
    items = collect_sorted_tuples(
        queries.read(spark, data_dir, "benchmark"), "item_id", "text"
    )
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    actual = set(
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id"
        )
    )
    assert verbatim and verbatim <= actual and len(actual) <= 1.5 * len(verbatim)
