"""Tests for toxicity scoring. The abusive texts and words starting with "grux" are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caremart.llm import toxicity
from caremart.llm.boosting import BoostedTrees, Isotonic
from caremart.llm.toxic_features import FEATURES, Lexicon, features
from caremart.operators.frames import create_dataframe
from tests.compare import rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def example(number):
    rng = Random(number)
    words = generate_prose(rng.randrange(20, 200), number).split()
    toxic_words = (
        ["idiot", "stup1d", "LOSER"]
        if number % 8
        else [f"grux{suffix}" for suffix in "abcdefghijklmnop"]
    )
    for word in rng.choices(toxic_words, k=3 * (number % 4 == 0)):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words), int(number % 4 == 0)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(400)))
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None]), "toxic", "fold"
    )
    labels = [*enumerate(labels), (0, 0), (1, None), (None, 1), (400, 0), (999, 1)]
    return toxicity.train(
        docs_df.union(docs_df), create_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_boosted_trees_learn_xor_interaction():
    inputs = np.random.default_rng(0).random((3000, 4))
    labels = ((inputs[:, 0] > 0.3) ^ (inputs[:, 1] > 0.6)).astype(float)
    trees = BoostedTrees.fit(inputs[:2000], labels[:2000])
    assert np.mean((trees.margins(inputs[2000:]) > 0) == labels[2000:]) > 0.96


@given(st.lists(st.integers(0, 1), min_size=1, max_size=15))
def test_isotonic_calibration_matches_least_squares_monotone_fit(labels):
    indices = np.arange(len(labels))
    expected = [
        max(
            min(np.mean(labels[low : high + 1]) for high in indices[n:])
            for low in indices[: n + 1]
        )
        for n in indices
    ]
    assert Isotonic.fit(indices, np.array(labels))(indices) == pytest.approx(expected)


def test_features_capture_lexicon_matches_targeting_capitals_and_obfuscation():
    texts = ["hello you", "idiot", "You are an 1d1ot!!", "STOP f**k sooo b a d", ""]
    feature_matrix = features(texts, Lexicon.of_word_lists(), Lexicon.of({}))
    greeting, insult, targeted, obfuscated, empty = (
        dict(zip(FEATURES, row)) for row in feature_matrix
    )
    assert (greeting["second_person_density"], greeting["abusive_words"]) == (0.5, 0)
    assert (insult["insult_density"], insult["aimed_words"]) == (1, 0)
    assert (
        targeted["aimed_words"] == 1
        and targeted["look_alike_rate"] > 0
        and targeted["exclamation_rate"] > 0
    )
    assert all(
        obfuscated[name] > 0
        for name in (
            "capital_share",
            "masked_rate",
            "stretched_rate",
            "spelled_out_rate",
        )
    )
    assert not any(empty.values())


def test_model_is_accurate_and_calibrated_on_unseen_texts(spark, model):
    texts, labels = zip(*map(example, range(1000, 1400)))
    scored_pdf = toxicity.score(documents(spark, texts), model).toPandas()
    assert np.mean(scored_pdf.predicted == labels) >= 0.99
    assert scored_pdf.score.mean() == pytest.approx(np.mean(labels), abs=0.02)


def test_scores_depend_only_on_text_for_edge_case_long_and_duplicate_rows(spark, model):
    toxic_text = example(4)[0]
    texts = [
        *EDGE_CASE_TEXTS,
        toxic_text,
        toxic_text,
        f"{generate_prose(100_000)} gruxa idiot gruxz",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "score", "predicted")
    scores = [row.score for row in toxicity.score(docs_df, model).collect()]
    assert scores == [model.scores([text or ""])[0] for text in texts]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        rows_of(toxicity.drop_toxic(docs_df, model))
        == rows_of(docs_df)[: len(EDGE_CASE_TEXTS)]
    )
    assert toxicity.score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "no toxic label"]
)
def test_scores_are_zero_without_positive_training_labels(spark, labels):
    model = toxicity.train(
        documents(spark, ["idiot", None]),
        create_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert list(model.scores(["you idiot", ""])) == [0, 0]
