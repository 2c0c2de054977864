"""Test collocation search against a brute-force implementation that counts and scores every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import count_shuffled_rows
from tests.llm.corpus import prose, collect_sorted_tuples, with_conflicting_columns
from tideway.llm import collocations, phrase_counts
from tideway.llm.collocations import CollocationRules, find_collocations
from tideway.llm.phrase_counts import PhraseCounter

SCHEMA = "lang string, text string"


def count_all_phrases(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(segment.split())
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    return counts


def brute_force_collocations(rows: list[tuple], rules: CollocationRules) -> list[tuple]:
    results = []
    for lang, counts in count_all_phrases(rows, rules.max_words).items():
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= rules.min_count
        }
        subphrase_pairs = (
            (p, p[start:end])
            for p in candidates
            for end in range(len(p) + 1)
            for start in range(end)
        )
        covered = {
            subphrase
            for phrase, subphrase in subphrase_pairs
            if subphrase != phrase
            and 100 * counts[phrase] >= rules.covered_percent * counts[subphrase]
        }
        scored = []
        for p in candidates - covered:
            score, k = min(
                (2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (-score, -counts[p], b" ".join(p), counts[p[:k]], counts[p[k:]])
            )
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for rank, (score, count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[: rules.top], 1
        ):
            results.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -count,
                    left_count,
                    right_count,
                    total_words,
                    -score,
                )
            )
    return sorted(results)


def generate_corpus(seed: int) -> list[tuple]:
    """Generate texts of common words, fixed phrases and words that usually follow a common word, with varied separators."""
    rng = random.Random(seed)
    phrases = [
        *"the the The of É é z a\xa0b".split(" "),
        "the only one",
        "ha ha ha ha ha",
        "of old",
    ]
    phrases += [prose((seed, i), rng.randint(1, 6)) for i in range(25)]
    separators = [" "] * 25 + ["\t", "  ", ".", ", ", "\r\n", "\x0b", "?!"]
    texts = (
        "".join(rng.choice(phrases) + rng.choice(separators) for _ in range(40))
        for _ in range(120)
    )
    return [(rng.choice(["en", "en", "und", None, ""]), text) for text in texts]


@pytest.mark.parametrize(
    "rules",
    [
        CollocationRules(top=12, min_count=3, widening=3),
        CollocationRules(top=10_000, min_count=4, max_words=5, covered_percent=50),
        CollocationRules(top=5, min_count=2, max_words=2),
    ],
)
def test_collocations_match_brute_force(spark, rules):
    rows = generate_corpus(rules.top)
    rows += [
        *rows[:9],
        ("en", None),
        ("en", ""),
        ("mute", " . "),
        ("rare", "said once"),
    ]
    input_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "phrase", "a", "size", "rank"
    )
    assert collect_sorted_tuples(
        find_collocations(input_df, rules)
    ) == brute_force_collocations(rows, rules)


@pytest.mark.usefixtures("salted_joins")
def test_breaks_ties_at_top_k_cutoff_and_counts_overlaps_in_long_text(spark):
    phrases = [
        f"{char}{n} b{char}{n} c{char}{n}"
        for n in range(20)
        for char in ("é", "z", "￮", "😀")
    ]
    rows = [("en", ".".join(phrases * 3)), ("la", "la " * 800_000)]
    rules = CollocationRules(top=50, min_count=3, widening=1)
    assert collect_sorted_tuples(
        find_collocations(spark.createDataFrame(rows, SCHEMA), rules)
    ) == brute_force_collocations(rows, rules)


def test_bounds_prune_most_long_phrases_before_counting(spark, monkeypatch):
    rng, extended_phrases = random.Random(0), set()
    noise = " ".join(rng.choices("abcdefghij", k=30_000))
    rows = [("en", noise), *(("en", f"new{n} york{n}. " * 9) for n in range(6))]
    original_extensions = PhraseCounter.extensions

    def spy_extensions(counter, phrases, sizes):
        extended_phrases.update(row.phrase for row in phrases.collect())
        return original_extensions(counter, phrases, sizes)

    monkeypatch.setattr(PhraseCounter, "extensions", spy_extensions)
    rules = CollocationRules(top=5, min_count=3, widening=2)
    assert collect_sorted_tuples(
        find_collocations(spark.createDataFrame(rows, SCHEMA), rules)
    ) == brute_force_collocations(rows, rules)
    assert (
        len(extended_phrases) < 15
        and sum(count >= 3 for count in count_all_phrases(rows, 3)["en"].values())
        > 1000
    )


def test_counts_are_exact_across_slices_buffers_and_partitions(spark, monkeypatch):
    session = spark.newSession()
    rows = [(lang or "und", text) for lang, text in generate_corpus(1)]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    monkeypatch.setattr(phrase_counts, "TEXT_BYTES_PER_PARTITION", 4000)
    monkeypatch.setattr(phrase_counts, "PHRASES_PER_BUFFER", 500)
    expected = [
        (lang, b" ".join(phrase).decode(), count, len(phrase))
        for lang, counts in count_all_phrases(rows, 2).items()
        for phrase, count in counts.items()
        if count >= 2
    ]
    counts_df = PhraseCounter(
        session.createDataFrame(rows, SCHEMA), min_count=2
    ).words_and_pairs()
    assert collect_sorted_tuples(counts_df.filter("size > 0")) == sorted(expected)


def test_rare_phrases_are_batched_into_few_shuffle_records(spark):
    text = " ".join(f"w{i}" for i in range(100_000)) + ". w1 w2"
    counts_df = PhraseCounter(
        spark.createDataFrame([("en", text)], SCHEMA), min_count=2
    ).words_and_pairs()
    assert count_shuffled_rows(counts_df) <= phrase_counts.NUM_SHARDS
    assert collect_sorted_tuples(counts_df.select("phrase", "a")) == [
        ("", 100_002),
        ("w1", 2),
        ("w1 w2", 2),
        ("w2", 2),
    ]


def test_dice_score_is_exact_beyond_64_bits(spark):
    count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**63 - 3
    counts_df = spark.createDataFrame(
        [(count, left_count, right_count)], "a long, l long, r long"
    )
    assert counts_df.select(collocations._dice_score(F.col("l"), F.col("r"))).first()[
        0
    ] == 2_000_000 * count // (left_count + right_count)


def test_empty_input_returns_no_collocations(spark):
    result_df = find_collocations(spark.createDataFrame([], SCHEMA))
    assert result_df.collect() == [] and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]
