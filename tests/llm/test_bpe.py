"""Test BPE against the tokenizers library and a naive pairwise merge implementation."""

import itertools
import os
import random
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    sha256,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tideway.llm import batches, bpe, queries
from tideway.llm.suffix_automaton import SuffixAutomaton

FRAGMENTS = [
    *" \n\t'sSdltrev1٣é漢🙂.\x00\x1c\x85\xa0\u3000\u0558",
    "  ",
    "'ll",
    "'re",
    " the",
]
FRAGMENTS += ["<|endoftext|>", "<|end", "oftext|>"]


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return queries.load_codec()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def encode_texts(codec: bpe.BytePairCodec, texts: list[str]) -> list[list[int]]:
    return codec.encode(pa.array(texts, pa.string())).to_pylist()


def expected_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(codec, library, texts):
    assert encode_texts(codec, texts) == expected_ids(library, texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=10).map("".join), max_size=3
    ),
    st.integers(1, 9),
)
def test_slice_size_does_not_affect_token_ids(codec, library, texts, slice_size):
    with mock.patch.object(batches, "SLICE_SIZE", slice_size):
        assert encode_texts(codec, texts) == expected_ids(library, texts)


def test_special_token_containing_space_is_not_split():
    codec = bpe.BytePairCodec(
        {bytes([byte]): byte for byte in range(256)}, [], {b"<the end>": 256}
    )
    with mock.patch.object(batches, "SLICE_SIZE", 1):
        assert encode_texts(codec, ["a <the end>"]) == [[*b"a ", 256]]


def test_unicode_tokenization_matches_reference_tokenizer(codec, library):
    code_points = [
        code_point
        for code_point in range(0, 0x110000, 23)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(
            f"a{chr(code_point)}'s 1{chr(code_point)}  " for code_point in code_points
        )
    ]
    assert encode_texts(codec, texts) == expected_ids(library, texts)


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            [bytes([byte]) for byte in range(256)] + tokens[2:]
        )
    }

    def naive_encode(text: str) -> list[int]:
        parts = [character.encode() for character in text]
        while candidates := [
            (merges.index(pair), i)
            for i, pair in enumerate(zip(parts, parts[1:]))
            if pair in merges
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [vocabulary[part] for part in parts]

    texts = ["".join(letters) for letters in itertools.product("ab", repeat=10)]
    assert encode_texts(bpe.BytePairCodec(vocabulary, merges, {}), texts) == [
        naive_encode(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.sets(st.text("abc", min_size=2, max_size=5)), st.text("abc"))
def test_automaton_finds_all_words_ending_at_each_position(multichar_words, text):
    words = sorted(multichar_words | set("abc"), key=len, reverse=True)
    automaton = SuffixAutomaton(
        {word_id: word.encode() for word_id, word in enumerate(words)}
    )
    expected = [
        tuple(n for n, word in enumerate(words) if text[: end + 1].endswith(word))
        for end in range(len(text))
    ]
    assert list(automaton.endings(text.encode(), [])) == expected


def test_edge_case_rows_round_trip(spark, codec, library):
    rows = [
        (0, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "a" * 200_001),
        (4, prose(4, 250_000)),
        (None, " 🙂"),
    ]
    decoded_df = bpe.decode(
        bpe.encode(
            with_conflicting_columns(documents(spark, rows), "ids", "decoded"), codec
        ),
        codec,
    )
    assert decoded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "ids",
        "decoded",
    ]
    reference_ids = expected_ids(library, [text for _, text in rows])
    expected = [
        (doc_id, text or "", token_ids)
        for (doc_id, text), token_ids in zip(rows, reference_ids)
    ]
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded", "ids") == expected
    assert bpe.decode(bpe.encode(documents(spark, []), codec), codec).count() == 0


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(0)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(30)]
        for _ in range(200)
    ]
    ids_df = spark.createDataFrame(
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "doc_id long, ids array<long>",
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert collect_sorted_tuples(
        bpe.decode(ids_df, codec), "doc_id", "decoded"
    ) == list(enumerate(expected))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        queries.load_codec(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_report_hashes_match_reference_tokenizer(spark, data_dir, library):
    rows = collect_sorted_tuples(
        queries.read(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(
            rows, expected_ids(library, [text for _, text in rows])
        )
    ]
    assert collect_sorted_tuples(queries.token_round_trip(spark, data_dir)) == expected
