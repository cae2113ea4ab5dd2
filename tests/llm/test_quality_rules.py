import random

import numpy as np
import pytest

from cohortcast.llm.quality_rules import apply_quality_rules, fit_beta_prior
from cohortcast.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    collect_by_id,
    make_documents,
    make_text,
    with_conflicting_columns,
)

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#  \n\r", k=rng.randint(0, 200))) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    words = [f"w{i}" for i in range(52)]
    texts += [
        " ".join(words[:n_unique] + words[:n_repeated])
        for n_unique, n_repeated in ((49, 0), (50, 0), (39, 13), (38, 13))
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    result_df = apply_quality_rules(docs).select("doc_id", *STATISTICS, "base_failed")
    reference_stats = map(brute_force.text_statistics, texts)
    expected = [
        (*stats, stats[0] < 50 or 100 * stats[4] > 50 * stats[0])
        for stats in reference_stats
    ]
    assert collect_by_id(result_df) == dict(enumerate(expected))
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]


@pytest.mark.parametrize("broadcast_keys", [2, 1_000])
def test_rejects_high_failure_rate_host_only_with_enough_documents(
    spark, broadcast_keys
):
    host_counts = {f"site{i}": (3 + i % 3, 26) for i in range(12)}
    host_counts |= {"spam": (55, 5), "new": (2, 1), None: (1, 9)}
    valid_text = make_text("good", 80)
    rows = [
        (None, text, host)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in ["short"] * n_failed + [valid_text] * n_passed
    ]
    rows.append((1, valid_text.replace(" ", " | "), "site0"))
    results = apply_quality_rules(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), broadcast_keys=broadcast_keys
    ).collect()
    assert len(results) == len(rows) and {
        row.source for row in results if not row.host_accepted
    } == {"spam"}
    assert all(
        row.kept == (row.n_words == 80 and row.source != "spam") for row in results
    )
    failure_rates = {row.source: row.host_failure_rate for row in results}
    assert (
        failure_rates["site1"]
        < failure_rates["new"]
        < 2 / 3
        < failure_rates["spam"]
        < 55 / 60
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = create_local_df(
        spark,
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "n_docs long, n_failed long",
    )
    assert fit_beta_prior(hosts_df, 200) == pytest.approx((2, 8), rel=0.1)
    assert fit_beta_prior(
        hosts_df.selectExpr("10 AS n_docs", "0 AS n_failed"), 200
    ) == (0, 200)


def test_empty_input_returns_no_rows(no_documents):
    assert apply_quality_rules(no_documents).collect() == []
