import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.llm.decontamination import find_benchmark_overlap
from cohortcast.llm.wu_manber import WuManber
from cohortcast.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_text,
    with_conflicting_columns,
    make_words,
)

ITEM = make_words("item", 25)
ITEMS = [
    (2, " ".join(ITEM)),
    (10, " ".join(ITEM[8:20])),
    (10, "What's 2+2?"),
    (3, "Zebra"),
    (3, "Zebra"),
    (None, "la la la"),
    (4, None),
    (5, "?!"),
    (6, " ".join(make_words("long", 30_000)[-10:])),
]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 12), st.integers(2, 5), st.integers(0, 400), st.integers(0, 2**32)
)
def test_wu_manber_search_matches_brute_force(pattern_len, vocab_size, text_len, seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, vocab_size, text_len)
    sampled_patterns = [
        text[start : start + pattern_len]
        for start in range(0, text_len - pattern_len + 1, 37)
    ]
    patterns = np.unique(
        np.array([*sampled_patterns, *rng.integers(0, vocab_size, (5, pattern_len))]),
        axis=0,
    )
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    windows = (tuple(text[start : start + pattern_len]) for start in range(text_len))
    expected = [
        (start, pattern_ids[window])
        for start, window in enumerate(windows)
        if window in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(text))) == expected


def test_wu_manber_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    assert (
        len(
            WuManber(rng.integers(0, 5_000, (1_000, 10))).stops(
                rng.integers(0, 5_000, 100_000)
            )
        )
        < 1_000
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 160])
def test_benchmark_overlap_matches_brute_force(spark, block_bytes):
    texts = [
        f"{make_text(1, 7)} {', '.join(ITEM[3:14]).title()}. {make_text(2, 4)} {' '.join(ITEM[15:])}",
        " ".join(ITEM + ITEM),
        " ".join(ITEM[:9]),
        " ".join(ITEM[9:12]),
        "WHAT S 2 2, zebra zebras_zebra",
        *EDGE_CASE_TEXTS,
    ]
    benchmark = create_local_df(spark, ITEMS, "item_id long, text string")
    docs = with_conflicting_columns(make_documents(spark, texts))
    overlap_df = find_benchmark_overlap(docs, benchmark, block_bytes=block_bytes)
    assert overlap_df.columns == [*docs.columns, "item_ids"]
    expected = {
        doc_id: brute_force.benchmark_overlap(text, ITEMS, 10)
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(overlap_df.select("doc_id", "n_words", "hit_spans", "item_ids"))
        == expected
    )
    assert expected[1] == (50, [(0, 50)], ["10", "2"]) and expected[2][1] == []


def test_benchmark_overlap_handles_empty_inputs_and_preserves_rows(
    spark, unruly_ids, no_documents
):
    benchmark = create_local_df(spark, ITEMS, "item_id long, text string")
    docs = unruly_ids[0]
    assert [
        row.hit_spans
        for row in find_benchmark_overlap(docs, benchmark.limit(0)).collect()
    ] == [[]] * docs.count()
    assert find_benchmark_overlap(no_documents, benchmark).collect() == []
