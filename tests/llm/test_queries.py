"""Validate the built-in queries on the sample corpus against reference SQL, plain Python or held-out labels."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest

from cohortcast.llm import queries, queries_sql
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, run_corpus_sql, load_texts
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, expected_ids

SQL_BY_QUERY = {
    queries.similar_document_groups: queries_sql.SIMILAR_DOCUMENT_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.texts_without_boilerplate: queries_sql.TEXTS_WITHOUT_BOILERPLATE,
}


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_folder, query):
    result_df, (columns, rows) = query(spark, medium_folder), run_corpus_sql(
        medium_folder, SQL_BY_QUERY[query]
    )
    assert result_df.columns == columns
    assert_rows(result_df, rows)


def test_rule_verdicts(spark, medium_folder):
    result_df = queries.rule_verdicts(spark, medium_folder)
    columns, rows = run_corpus_sql(medium_folder, queries_sql.TEXT_STATISTICS)
    assert_rows(result_df.select(columns), rows)
    assert result_df.filter("kept AND base_failed").isEmpty() and result_df.filter(
        "kept"
    ).count() > 0.8 * len(rows)


def test_secret_findings(spark, medium_folder):
    expected = {}
    for doc_id, text in load_texts(medium_folder).items():
        secrets = brute_force.find_basic_secrets(text)
        serialized = ",".join(":".join(map(str, secret)) for secret in secrets)
        counts = (
            sum(secret[0] == kind for secret in secrets)
            for kind in ("assign", "access", "hex")
        )
        expected[doc_id] = (*counts, sha256(serialized.encode()), serialized)
    assert collect_by_id(queries.secret_findings(spark, medium_folder)) == expected


def test_repeated_substrings(spark, small_folder):
    expected = {
        doc_id: (
            size,
            size - len(deduplicated),
            len(removed_spans),
            sha256(deduplicated),
        )
        for doc_id, (size, removed_spans, deduplicated) in brute_force.remove_repeats(
            load_texts(small_folder), 100
        ).items()
    }
    assert collect_by_id(queries.repeated_substrings(spark, small_folder)) == expected


def test_stored_token_ids(spark, small_folder):
    ids = {
        doc_id: expected_ids(BYTE_BPE, text, 0)
        for doc_id, text in load_texts(small_folder).items()
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = {
        doc_id: (start, len(ids[doc_id]), crc32(ids[doc_id]))
        for doc_id, start in zip(ids, starts)
    }
    assert collect_by_id(queries.stored_token_ids(spark, small_folder)) == expected


def test_packed_documents(spark, small_folder):
    ids = {
        doc_id: expected_ids(WORD_BPE, text)
        for doc_id, text in load_texts(small_folder).items()
    }
    chunks = [
        (doc_id, start, ids[doc_id][start : start + 4_096])
        for doc_id in ids
        for start in range(0, len(ids[doc_id]), 4_096)
    ]
    rows = queries.packed_documents(spark, small_folder).collect()
    expected = [
        (doc_id, start // 4_096, start, len(chunk), crc32(chunk))
        for doc_id, start, chunk in chunks
    ]
    assert_rows([row[:5] for row in rows], expected)
    assert (
        len({row.sequence_id for row in rows})
        <= sum(map(len, ids.values())) // 4_096 + 2
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_predicts_held_out_labels(spark, medium_folder, query, label, threshold):
    results = collect_by_id(query(spark, medium_folder))
    labels = dict(
        run_corpus_sql(medium_folder, f"SELECT doc_id, {label} FROM labels")[1]
    )
    assert results.keys() == load_texts(medium_folder).keys()
    for doc_id, (held_out, score, predicted) in results.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and predicted == (score >= threshold)
    assert (
        np.mean(
            [
                results[doc_id][2] == labels[doc_id]
                for doc_id in labels
                if results[doc_id][0]
            ]
        )
        >= 0.97
    )
    assert not any(
        results[row.doc_id][0]
        for row in queries.read_training_labels(spark, medium_folder, label).collect()
    )
