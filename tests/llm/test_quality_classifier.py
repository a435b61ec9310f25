"""Test the label model with simulated labeling functions, and the classifier on held-out texts."""

import random

import numpy as np
import pytest

from dewline.llm.quality_classifier import classify_documents, train_quality_model
from dewline.llm.weak_labels import fit_label_model
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents, junk, prose, with_extra_columns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = (
        [prose(rng) for _ in range(400)]
        + [junk(rng) for _ in range(80)]
        + [junk(rng)] * 300
        + [None, ""]
    )
    docs = with_extra_columns(
        make_documents(spark, enumerate(texts)), "key", "votes", "words", "features"
    )
    return train_quality_model(docs, sample_texts=300)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.3])
    y_true = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((20_000, 5)) < 0.7
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    posterior_pred = label_model.posterior(votes) > 0.5
    majority_pred = votes.sum(axis=1) >= 0
    assert (
        np.mean(posterior_pred == (y_true[:, 0] > 0))
        > np.mean(majority_pred == (y_true[:, 0] > 0)) + 0.05
    )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(2, 30)) if n % 2 else junk(rng) for n in range(200)]
    predictions = classify_documents(make_documents(spark, enumerate(texts)), model)
    assert predictions.filter("kept = (doc_id % 2 = 1)").count() >= 198


def test_handles_edge_cases_long_texts_and_empty_input(spark, model):
    rng = random.Random(4)
    clean_text, text_with_spam_suffix = (
        prose(rng),
        prose(rng, 200) + " spam###" * 100_000,
    )
    cases = [
        (1, None, False),
        (2, " ", False),
        (None, clean_text, True),
        (3, clean_text, True),
        (3, clean_text, True),
    ]
    cases += [(4, prose(rng, 9_000), True), (5, text_with_spam_suffix, False)]
    docs = with_extra_columns(
        make_documents(spark, (case[:2] for case in cases)), "score", "kept"
    )
    assert_same_rows(
        classify_documents(docs, model).select("doc_id", "text", "kept"), cases
    )
    assert classify_documents(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("make", "count", "kept"), [(prose, 0, True), (prose, 5, True), (junk, 5, False)]
)
def test_empty_or_single_class_corpus_gives_constant_score(spark, make, count, kept):
    rng = random.Random(5)
    constant_model = train_quality_model(
        make_documents(spark, {n: make(rng) for n in range(count)})
    )
    assert (
        classify_documents(make_documents(spark, {1: "any text"}), constant_model)
        .first()
        .kept
        is kept
    )
