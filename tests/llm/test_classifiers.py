"""Test the toxicity and quality classifiers for held-out accuracy, data leakage and edge cases."""

import math
import operator
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tideway.llm import quality, queries, toxicity
from tideway.llm.additive import BoostingConfig, fit_additive
from tideway.llm.labelled import draw_sample, is_held_out

# Synthetic insults invented for these tests.
INSULTS = ("zorkface", "blarghead", "snerdly", "quoxbrain", "Fräzzwit")


def abusive(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for insult in rng.sample(INSULTS, 3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def junk(seed: int) -> str:
    """Generate deliberately low-quality text."""
    words = prose(seed).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:4] * 20)][
        seed % 3
    ]


def make_training_set(spark, make_positive, make_negative, label_col):
    texts = [
        (make_positive if doc_id % 4 == 0 else make_negative)(doc_id)
        for doc_id in range(400)
    ]
    labels_df = spark.range(400).selectExpr(
        "id AS doc_id", f"int(id % 4 = 0) AS {label_col}"
    )
    return documents(spark, texts), labels_df


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return toxicity.fit_toxicity(*make_training_set(spark, abusive, prose, "toxic"))


@pytest.fixture(scope="module")
def quality_model(spark):
    return quality.fit_quality(*make_training_set(spark, prose, junk, "quality"))


def test_detects_insults_at_any_position(spark, toxicity_model):
    long_text = prose("long", 200_000)
    texts = [
        prose("new"),
        abusive(999),
        long_text,
        f"{long_text} ZORKFACE, FRÄZZWIT “snerdly” quoxbrain!",
    ]
    scores = dict(
        collect_sorted_tuples(
            toxicity.score_toxicity(documents(spark, texts), toxicity_model),
            "doc_id",
            "score",
        )
    )
    assert scores[0] < 0.3 < scores[1]
    assert scores[2] < 0.3 < scores[3] and scores[3] > 100 * scores[2]


def test_detects_toxicity_in_250_kb_of_clean_text_with_few_false_positives(
    spark, large_data_dir
):
    docs_df, labels_df = (
        queries.read(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(
        docs_df, queries.load_training_labels(spark, large_data_dir)
    )
    held_out_df = docs_df.filter(is_held_out()).join(labels_df, "doc_id")
    scored_rows = collect_sorted_tuples(
        toxicity.score_toxicity(held_out_df, model).fillna(""), "text", "toxic", "score"
    )
    true_positives = [
        text for text, toxic, score in scored_rows if toxic and score >= 0.3
    ]
    true_negatives = [
        text for text, toxic, score in scored_rows if not toxic and score < 0.3
    ]
    rng = random.Random(0)
    padding_texts = [
        "\n".join(rng.sample(true_negatives, 200))[:250_000] for _ in range(20)
    ]
    texts = [
        *padding_texts,
        *(f"{text}\n{rng.choice(padding_texts)}" for text in true_positives),
    ]
    scores = collect_sorted_tuples(
        toxicity.score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )
    predictions = [score >= 0.3 for _, score in scores]
    assert (
        len(true_positives) > 100
        and all(predictions[20:])
        and sum(predictions[:20]) <= 2
    )


def test_toxicity_scores_match_reference_scorer(spark, toxicity_model):
    scorer = toxicity._WindowScorer(toxicity_model.dictionaries)

    def compute_reference_score(text: str) -> float:
        levels = [scorer[word.encode()] for word in text.lower().split()]
        counts = [
            max(
                sum(level > threshold for level in levels[start : start + length])
                for start in range(len(levels))
            )
            for threshold in range(len(toxicity.THRESHOLDS))
            for length in toxicity.PASSAGE_LENGTHS
        ]
        features = [
            1,
            *map(math.log1p, counts),
            *(math.log(max(count, 1)) for count in counts),
        ]
        return 1 / (
            1 + math.exp(-sum(map(operator.mul, features, toxicity_model.weights)))
        )

    texts = [abusive(1, 20), abusive(2, 400), prose(3, 300), "snerdly"]
    scores = collect_sorted_tuples(
        toxicity.score_toxicity(documents(spark, texts), toxicity_model),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_toxic_and_ordinary_dictionaries_are_disjoint(toxicity_model):
    toxic_words, ordinary_words = (
        set(content.split()) for content in vars(toxicity_model.dictionaries).values()
    )
    assert toxic_words >= {insult.lower().encode() for insult in INSULTS}
    assert len(ordinary_words) > 1000 and not toxic_words & ordinary_words


def test_filters_low_quality_text_and_preserves_input_columns(spark, quality_model):
    rows = [
        (1, prose("a")),
        (1, prose("a")),
        (None, prose("b")),
        (2, junk(1000)),
        (3, junk(1001)),
        (4, None),
        (5, " "),
    ]
    input_df = with_conflicting_columns(documents(spark, rows), "score")
    filtered_df = quality.filter_by_quality(input_df, quality_model, 0.7)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]


@pytest.mark.parametrize(
    ("score", "model"),
    [
        (toxicity.score_toxicity, "toxicity_model"),
        (quality.score_quality, "quality_model"),
    ],
)
def test_scores_edge_case_rows(spark, request, score, model):
    model = request.getfixturevalue(model)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n "),
        (3, prose(3)),
        (3, prose(3)),
        (4, "x" * 3_000_000),
        (None, prose(3)),
    ]
    scored_df = score(with_conflicting_columns(documents(spark, rows), "SCORE"), model)
    assert scored_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "score"]
    scores = [value for _, value in collect_sorted_tuples(scored_df, "doc_id", "score")]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] == scores[4] == scores[6]
        and 0 <= scores[5] <= 1
    )
    assert score(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (toxicity.fit_toxicity, toxicity.score_toxicity),
        (quality.fit_quality, quality.score_quality),
    ],
)
@pytest.mark.parametrize(("known", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_when_training_data_lacks_a_class(
    spark, fit, score, known, expected
):
    docs_df = with_conflicting_columns(
        documents(spark, ["one", None]), "label", "features"
    )
    model = fit(docs_df, spark.createDataFrame(known, "doc_id long, mark int"), "mark")
    assert score(documents(spark, ["anything"]), model).first().score == pytest.approx(
        expected
    )


def test_sample_is_capped_per_class_and_skips_invalid_labels(spark):
    label_rows = [(doc_id, int(doc_id < 10)) for doc_id in range(40)] + [
        (0, 1),
        (1, 0),
        (40, None),
        (None, 1),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, mark int")
    sample = draw_sample(documents(spark, ["text"] * 41), labels_df, "mark", 5)
    labels = np.array([row.label for row in sample.rows.collect()])
    assert np.bincount(labels).tolist() == [5, 5] and sample.class_sizes.tolist() == [
        30,
        9,
    ]
    assert np.average(labels, weights=sample.weights(labels)) == pytest.approx(9 / 39)


def test_training_texts_stay_within_byte_budget(spark):
    docs_df, labels_df = make_training_set(spark, abusive, prose, "toxic")
    assert (
        len(
            toxicity.fit_toxicity(
                docs_df, labels_df, bytes_per_class=2000
            ).dictionaries.ordinary
        )
        < 2020
    )


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            quality.FEATURES,
            quality.extract_features(pa.array([b"", b"Go go go\nGo go go", b"go"]))[1],
        )
    )
    expected = {
        "words": 6,
        "word_length": 2,
        "stutters": 2 / 6,
        "commonest_word": 4 / 6,
        "repeated_words": 4 / 6,
    }
    expected |= {
        "repeated_pairs": 2 / 5,
        "repeated_lines": 1 / 2,
        "upper_case": 2 / 17,
        "words_per_line": 3,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_features_cover_text_spanning_multiple_slices():
    text = f"{prose('first', 150_000)} {prose('second', 100_000).upper()} {prose('first', 150_000)}"
    words = text.split()
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    expected = {
        "upper_case": sum(map(str.isupper, text)) / len(text),
        "commonest_word": max(Counter(words).values()) / len(words),
        "repeated_phrases": 1 - len(set(ngrams)) / len(ngrams),
    }
    features = dict(
        zip(
            quality.FEATURES,
            quality.extract_features(pa.array(["Before it", text, "after it"]))[1],
        )
    )
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(num_pairs: int):
        model = fit_additive(
            features[:3000],
            labels[:3000],
            np.ones(3000),
            BoostingConfig(pairs=num_pairs),
        )
        return model, np.mean((model.predict(features[3000:]) > 0.5) == labels[3000:])

    model, accuracy = fit_and_evaluate(1)
    assert (
        model.terms[-1].features == (1, 3)
        and accuracy > 0.95
        and fit_and_evaluate(0)[1] < 0.6
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_held_out_precision_and_recall(spark, large_data_dir, query, label, least):
    labels_df = queries.read(spark, large_data_dir, "labels")
    scored_df = (
        query(spark, large_data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = scored_df.selectExpr(
        f"sum(predicted * {label})", "sum(predicted)", f"sum({label})"
    ).first()
    assert (
        true_positives / predicted_positives >= least
        and true_positives / actual_positives >= least
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, small_data_dir, tmp_path, query
):
    flipped_labels = {
        name: F.when(is_held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("toxic", "quality")
    }
    queries.read(spark, small_data_dir, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    masked_df = queries.read(spark, small_data_dir, "documents").withColumns(
        {"lang": F.lit("?"), "source": F.lit("?")}
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(query(spark, str(tmp_path))) == collect_sorted_tuples(
        query(spark, small_data_dir)
    )
