"""Low-quality test documents are generated by corrupting synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.llm.network import fit_calibrated_network, fit_temperature, sigmoid
from cohortcast.llm.quality_classifier import QualityClassifier
from cohortcast.llm.random_indexing import DIMENSIONS, WordVectors
from cohortcast.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_conflicting_columns,
    make_words,
)

LABEL_SCHEMA = "doc_id long, label int"


def example(number):
    """Return a (text, label) pair. Every third example is low quality (label 0)."""
    words = make_words(number, 40 + number % 90)
    corrupted_texts = [
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(word + "###" for word in words),
        " ".join(word for word in words[:12] for _ in range(8)),
    ]
    return (" ".join(words), 1) if number % 3 else (corrupted_texts[number // 3 % 4], 0)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(300)))
    label_rows = [*enumerate(labels[:200]), (None, 1), (250, None), (9_999, 0), (1, 1)]
    docs = with_conflicting_columns(make_documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    return QualityClassifier.fit(docs, create_local_df(spark, label_rows, LABEL_SCHEMA))


def test_classifies_unseen_texts_accurately(model):
    texts, labels = zip(*map(example, range(200, 500)))
    assert (
        (model.probabilities(pa.array(texts)) >= 0.3) == np.array(labels)
    ).mean() >= 0.99


def test_scores_long_text_without_truncation(model):
    assert (
        model.probabilities(pa.array([make_text(1, 3_000) + " | junk" * 30_000]))[0]
        < 0.3
    )


def test_scores_every_row_using_only_its_text(spark, model, unruly_ids):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS).union(unruly_ids[0])
    )
    rows = model.score(docs).collect()
    assert len(rows) == docs.count() and list(rows[0].asDict()) == docs.columns
    for row in rows:
        assert 0 <= row.score <= 1 and row.score == pytest.approx(
            model.probabilities(pa.array([row.text or ""]))[0]
        )


def test_words_with_same_context_have_similar_vectors(spark):
    docs = make_documents(
        spark,
        ["red cat purrs", "red kitten purrs", "old ship sinks", "old boat sinks"] * 20,
    )
    cat, kitten, ship = WordVectors.learn(docs).pool(
        pa.array(["cat", "kitten", "ship"])
    )[:, :DIMENSIONS]
    assert np.linalg.norm(cat - kitten) < np.linalg.norm(cat - ship)


def test_falls_back_to_smoothed_prior_without_both_classes(spark, no_documents):
    docs = make_documents(spark, ["a", "b", None])
    labels = create_local_df(spark, [(0, 1), (1, 1), (2, 1)], LABEL_SCHEMA)
    single_class_model = QualityClassifier.fit(docs, labels, max_training_rows=2)
    assert single_class_model.probabilities(pa.array(["c", ""])) == pytest.approx(
        [0.75, 0.75]
    )
    untrained = QualityClassifier.fit(no_documents, labels)
    assert (
        untrained.probabilities(pa.array(["c"])) == [0.5]
        and untrained.score(no_documents).collect() == []
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1_500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_calibrated_network(points[:1_000], labels[:1_000])
    assert (
        (network.probabilities(points[1_000:]) > 0.5) == labels[1_000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)
