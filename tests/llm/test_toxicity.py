"""The toxic and obfuscated texts in this module are synthetic test data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.llm.deobfuscation import build_lattice
from cohortcast.llm.toxicity import (
    TermCounts,
    ToxicityModel,
    fit_weights,
    deobfuscate_texts,
)
from cohortcast.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_conflicting_columns,
    make_words,
)

INSULTS = ["idiot", "stupid", "loser", "moron", "trash"]
LABEL_SCHEMA = "doc_id long, label int"
OBFUSCATIONS = {
    "plain": str,
    "leet": lambda word: word.translate(str.maketrans("ioesa", "103$@")),
    "spaced": " ".join,
    "dotted": lambda word: ".".join(word.upper()),
    "stretched": lambda word: "".join(
        letter * 4 if letter in "aeiou" else letter for letter in word
    ),
    "mixed": lambda word: "-".join(word.replace("o", "0").replace("i", "1")),
}


def example(number, disguise=str):
    """Return a (text, label) pair. Every fifth example is toxic and contains three insults."""
    rng = random.Random(number)
    words = make_words(number, 30 + number % 100)
    for insult in rng.choices(INSULTS, k=0 if number % 5 else 3):
        words.insert(rng.randrange(len(words)), disguise(insult))
    return " ".join(words), int(number % 5 == 0)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(400)))
    label_rows = [*enumerate(labels), (None, 1), (401, None), (9_999, 0), (5, 1)]
    docs = with_conflicting_columns(make_documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    return ToxicityModel.fit(docs, create_local_df(spark, label_rows, LABEL_SCHEMA))


@pytest.mark.parametrize("disguise", OBFUSCATIONS.values(), ids=OBFUSCATIONS)
def test_detects_insults_with_obfuscations_unseen_in_training(model, disguise):
    assert [model.deobfuscator.restore(disguise(word)) for word in INSULTS] == INSULTS
    texts, labels = zip(*(example(number, disguise) for number in range(400, 700)))
    assert (
        (model.probabilities(pa.array(texts)) >= 0.5) == np.array(labels)
    ).mean() >= 0.99


@pytest.mark.parametrize(
    "text", [make_text(1, 200), "bade 2024, 3.14 kilo!", "muna. pe, ri!"]
)
def test_unobfuscated_text_is_unchanged(model, text):
    assert model.deobfuscator.restore(text) == text


@pytest.mark.parametrize("stretch", ["1d10t", "l 0 s 3", "m00r.0n", "b1!$$", "ñu111"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    decoder = model.deobfuscator
    paths = [zip(*path) for path in itertools.product(*build_lattice(stretch))]
    min_cost = min(
        sum(costs) + decoder.text_cost("".join(outputs)) for outputs, costs in paths
    )
    assert decoder.decode(stretch)[0] == pytest.approx(min_cost)


def test_detects_insults_at_end_of_long_text(model):
    clean_text = make_text("long", 40_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([clean_text, clean_text + " idiot, stup1d l0ser moron"])
    )
    assert clean_score < 0.5 <= toxic_score


def test_term_that_only_co_occurs_in_training_is_predictive_alone():
    # Terms 0 to 4 each occur in eight toxic examples; term 5 only co-occurs with term 0.
    rows = np.append(np.arange(40), [0, 5])
    terms = np.append(np.arange(40) % 5, [5, 5])
    labels = (np.arange(300) < 40).astype(int)
    weights, bias = fit_weights(
        TermCounts(rows, terms, np.full(42, 2.0)), labels, np.full(6, 2.5)
    )
    assert bias < 0 < bias + 2 * weights[5]


def test_term_scoring_uses_relative_frequency_and_is_robust_to_outlier_document(spark):
    toxic = [f"{make_text(number, 20)} trash" for number in range(12)] + [
        "trash " + "la " * 1_500,
        "la trash",
    ]
    clean = [
        f"{make_text(number, 3_000)} {'la ' * 30} take the trash out"
        for number in range(20, 50)
    ]
    labels = [
        (number, int(number < len(toxic))) for number in range(len(toxic + clean))
    ]
    model = ToxicityModel.fit(
        make_documents(spark, toxic + clean),
        create_local_df(spark, labels, LABEL_SCHEMA),
    )
    assert "la " not in model.terms.to_pylist()
    toxic_score, clean_score = model.probabilities(
        pa.array([f"{make_text(60, 20)} trash", f"{make_text(61, 3_000)} trash"])
    )
    assert clean_score < 0.5 <= toxic_score


def test_scores_every_row_using_only_its_text(spark, model, unruly_ids):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS).union(unruly_ids[0])
    )
    rows = model.score(docs).collect()
    assert len(rows) == docs.count() and list(rows[0].asDict()) == docs.columns
    for row in rows:
        assert 0 <= row.score < 0.5 and row.score == pytest.approx(
            model.probabilities(pa.array([row.text or ""]))[0]
        )
    restored_df = deobfuscate_texts(
        make_documents(spark, [None, "You 1D10T!"]), model.deobfuscator
    ).orderBy("doc_id")
    assert [row.restored for row in restored_df.collect()] == ["", "you idiot!"]


def test_falls_back_to_smoothed_prior_without_both_classes(spark, no_documents):
    labels = create_local_df(spark, [(0, 1), (1, 1)], LABEL_SCHEMA)
    single_class_model = ToxicityModel.fit(
        make_documents(spark, ["idiot one", "idiot two"]), labels
    )
    assert single_class_model.probabilities(pa.array(["idiot", ""])) == pytest.approx(
        [0.75, 0.75]
    )
    untrained = ToxicityModel.fit(no_documents, labels)
    assert (
        untrained.probabilities(pa.array(["1d10t"])) == [0.5]
        and untrained.score(no_documents).collect() == []
    )
