"""Tests for the filter audit, checked against applying every filter permutation to every document."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import prose, collect_sorted_tuples, with_conflicting_columns
from tideway.llm.filter_audit import (
    audit_filters,
    build_posting_lists,
    evaluate_standard_filters,
    with_labels,
)
from tideway.llm.postings import difference, union

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
id_sets = st.sets(st.integers(0, 60))


@given(st.lists(id_sets, max_size=5), id_sets)
def test_posting_list_merges_match_set_operations(sets, other_ids):
    all_ids = set().union(*sets)
    assert union(map(sorted, sets)) == sorted(all_ids)
    assert difference(sorted(other_ids), sorted(all_ids)) == sorted(other_ids - all_ids)


def test_merge_with_short_list_skips_most_of_long_list():
    class AccessCountingList(list):
        looks = 0

        def __getitem__(self, index):
            self.looks += 1
            return super().__getitem__(index)

    long_list = AccessCountingList(range(0, 200_000, 2))
    assert difference([5, 100_000, 150_001], long_list) == [5, 150_001]
    assert len(union([[5, 100_000], long_list])) == len(long_list) + 1
    assert long_list.looks < 200


def reference_filter_audit(rows: list[tuple], good_ids: set[int]) -> list[tuple]:
    rows = [(doc_id, text or "", source or "") for doc_id, text, source in rows]

    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failure_flags = {
            "A": len(words) < 200,
            "B": 2 * len(set(words)) < len(words),
            "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": any(
                None not in (doc_id, other_id)
                and other_id < doc_id
                and other_text == text
                for other_id, other_text, _ in rows
            ),
        }
        return {name for name, failed in failure_flags.items() if failed}

    results, shapley = [], Counter()
    for source in {source for _, _, source in rows}:
        source_docs = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, text, doc_source in rows
            if doc_source == source
        ]
        for order in permutations("ABCDE"):
            remaining = source_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failures in remaining if name in failures]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if name not in failures
                ]
                redundant = sum(name in failures for _, failures in source_docs) - len(
                    removed
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    sum(failures == {name} for _, failures in source_docs),
                )
                results.append(
                    (
                        source,
                        "".join(order),
                        step,
                        *counts,
                        sum(doc_id in good_ids for doc_id in removed),
                        name,
                    )
                )
                shapley[source, name] += len(removed)
    return sorted((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in results)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("ids_per_range", [7, 1000])
def test_audit_matches_reference(spark, ids_per_range):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "a\x0ba\x0cb\rb",
        "a a a\xa0b a",
        "A" + "é" * 49,
        "A" + "é" * 48,
        prose(0, 50_000),
    ]
    for seed in range(60):
        text = " ".join(
            [prose(seed, rng.choice([60, 199, 200, 300]))] * rng.choice([1, 1, 3])
        )
        texts.append(
            rng.choice([text, text, text.title()]) + rng.choice(["", "", "|", "&"])
        )
    rows = [
        (7 * n - 99, rng.choice(texts), rng.choice(["hot", "hot", "cold", "", None]))
        for n in range(200)
    ]
    rows += [
        *rows[:5],
        (None, texts[20], "hot"),
        (None, texts[20], "hot"),
        (2**62, prose("clean", 250), "spotless"),
    ]
    good_ids = {doc_id for doc_id, _, _ in rows[:200:3]}
    label_rows = [
        *((doc_id, 1) for doc_id in good_ids),
        (-99, 0),
        (-99, 1),
        (-92, None),
        (None, 1),
        (5, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")

    input_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "part",
        "fails",
        "digest",
        "words",
        "A",
    )
    failures_df = with_labels(
        evaluate_standard_filters(input_df),
        with_conflicting_columns(labels_df, "part"),
        {"good": F.col("quality") == 1},
    )
    assert collect_sorted_tuples(
        audit_filters(build_posting_lists(failures_df, ids_per_range))
    ) == reference_filter_audit(rows, good_ids)


def test_custom_filters_produce_sorted_posting_lists_in_bounded_ranges(spark):
    failures_expr = "struct(id % 2 = 0 AS even, nullif(id > 6, false) AS late) AS fails"
    postings_df = build_posting_lists(
        spark.range(10).selectExpr(
            "1 AS part", "string(9 - id) AS doc_id", failures_expr
        ),
        6,
    )
    assert collect_sorted_tuples(
        postings_df, "doc_ids", "fails.even", "fails.late"
    ) == [
        (list("012345"), [1, 3, 5], [0, 1, 2]),
        (list("6789"), [1, 3], []),
    ]
    assert collect_sorted_tuples(
        audit_filters(postings_df, ">"),
        "filter_order",
        "filter",
        "kept",
        "removed",
        "shapley",
    ) == [
        ("even>late", "even", 5, 5, 9),
        ("even>late", "late", 3, 2, 5),
        ("late>even", "even", 3, 4, 9),
        ("late>even", "late", 7, 3, 5),
    ]


def test_empty_input_returns_empty_audit(spark):
    assert (
        audit_filters(
            build_posting_lists(
                evaluate_standard_filters(spark.createDataFrame([], DOCUMENTS_SCHEMA))
            )
        ).collect()
        == []
    )
