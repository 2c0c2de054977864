"""Tests that token counts match the tokenizers library and the prefix scan matches sequential execution."""

import os
import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tideway.llm import queries, token_counts, transducers
from tideway.llm.state_maps import compute_outputs, prefix_scan, build_state_maps
from tideway.llm.token_counts import TokenCounter, count_tokens
from tideway.llm.vocabulary import Vocabulary

FRAGMENTS = [
    *"'strevlmda1.é😀 \n\t\x85\xa0\0",
    *(
        "re",
        "ll",
        "  ",
        "日本",
        "<|endoftext|>",
        "<|",
        "-" * 70,
        "a" * 101,
        "ab" * 77,
        "0" * 40,
    ),
]


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(queries.load_vocabulary())


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    return lambda texts: [
        len(encoding.ids)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


class ModuloTransducer:
    """Transducer that emits its running input sum modulo 5, so its state always depends on the entry state."""

    def step(self, state, symbol):
        return (state + symbol) % 5, (state + symbol) % 5

    step_all = step


@pytest.mark.parametrize("n_chunks", [1, 2, 7, 8, 65])
def test_prefix_scan_matches_sequential_execution(n_chunks):
    chunks = np.random.default_rng(n_chunks).integers(0, 9, (n_chunks, 3))
    states = np.array(list(accumulate(chunks.ravel().tolist(), initial=2))) % 5
    entry_states, totals = prefix_scan(
        build_state_maps(ModuloTransducer(), chunks, 2), 2
    )
    assert entry_states.tolist() == states[::3].tolist()
    assert totals.tolist() == (states.cumsum() - 2)[::3].tolist()
    assert (
        compute_outputs(ModuloTransducer(), chunks, entry_states[:-1]).ravel().tolist()
        == states[1:].tolist()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_tokenizers_library(counter, library_counts, texts):
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_counts_are_unaffected_by_chunk_size_slicing_and_full_caches(
    library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "SLICE_SIZE", 500)
    monkeypatch.setattr(transducers, "_REMEMBERED_TRANSITIONS", 50)
    monkeypatch.setattr(transducers, "_TABLE_BITS", 4)
    texts = [
        prose(1, 400),
        " " + "a" * 2001,
        "we'll " * 200,
        "日本語" * 300,
        prose(2, 400).replace(" ", ""),
    ]
    assert TokenCounter(queries.load_vocabulary(), 3).count(
        pa.array(texts)
    ).tolist() == library_counts(texts)


@pytest.mark.parametrize("seed", range(4))
def test_counts_match_reference_bpe_with_random_and_unreachable_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 40:
        pair = rng.choice(tokens[:12]), rng.choice(tokens)
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))

    def reference_token_count(text: str) -> int:
        parts = [letter.encode() for letter in text]
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(parts))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return len(parts)

    texts = [
        b"".join(rng.choices(tokens, k=rng.randint(1, 8))).decode() for _ in range(300)
    ]
    counts = TokenCounter(Vocabulary({}, merges, {}), chunk_size=4).count(
        pa.array(texts)
    )
    assert counts.tolist() == list(map(reference_token_count, texts))


def test_handles_edge_case_rows(spark, counter, library_counts):
    long_texts = [prose(3, 400_000), "x" + "abc" * 100_000]
    rows = [
        (None, "né"),
        (1, None),
        (2, ""),
        (3, "a<|endoftext|>"),
        (3, "a<|endoftext|>"),
        *enumerate(long_texts, 4),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens", "N_BYTES"), counter
    )
    prose_count, repetitive_count, accented_count = library_counts([*long_texts, "né"])
    assert collect_sorted_tuples(counts_df, "doc_id", "n_bytes", "n_tokens") == [
        *[(1, 0, 0), (2, 0, 0), (3, 14, 2), (3, 14, 2)],
        *[
            (4, len(long_texts[0]), prose_count),
            (5, 300_001, repetitive_count),
            (None, 3, accented_count),
        ],
    ]
    assert (
        set(CONFLICTING_COLUMNS) < set(counts_df.columns)
        and len(counts_df.columns) == len(CONFLICTING_COLUMNS) + 4
    )
    assert count_tokens(documents(spark, []), counter).collect() == []


def test_query_matches_tokenizers_library_without_shuffle(
    spark, data_dir, library_counts
):
    ids, texts = zip(
        *collect_sorted_tuples(
            queries.read(spark, data_dir, "documents").fillna(""), "doc_id", "text"
        )
    )
    report_df = queries.token_lengths(spark, data_dir)
    expected = zip(ids, texts, library_counts(list(texts)))
    assert collect_sorted_tuples(report_df) == [
        (doc_id, len(text.encode()), n, n > 1024) for doc_id, text, n in expected
    ]
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()
