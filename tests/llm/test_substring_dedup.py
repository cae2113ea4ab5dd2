import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.llm import bwt
from cohortcast.llm.anchors import anchored_runs
from cohortcast.llm.arrays import get_bytes_and_offsets
from cohortcast.llm.substring_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_text,
    with_conflicting_columns,
)

SHARDS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40).map(bytes),
    min_size=1,
    max_size=5,
)


def cyclic_slice(shard, start, length):
    return (shard * (length // len(shard) + 2))[start : start + length]


@settings(max_examples=300, deadline=None)
@given(SHARDS, st.integers(1, 3), st.integers(1, 30))
def test_bwt_merge_returns_sorted_rows_and_lcp_array(shards, n_repeats, depth):
    shards = [shard * n_repeats for shard in shards]
    transforms = [bwt.transform(np.frombuffer(shard, np.uint8)) for shard in shards]
    for shard, transform in zip(shards, transforms):
        rotations = sorted(
            cyclic_slice(shard, start, len(shard)) for start in range(len(shard))
        )
        assert transform.last.tolist() == [rotation[-1] for rotation in rotations]

    merged = bwt.merge([transform.last for transform in transforms], depth)
    prefixes = [
        cyclic_slice(shard, start, depth)
        for shard, transform in zip(shards, transforms)
        for start in transform.starts
    ]
    assert merged.rows.tolist() == sorted(
        range(len(prefixes)), key=prefixes.__getitem__
    )
    sorted_prefixes = sorted(prefixes)
    assert merged.common.tolist() == [
        0,
        *(
            len(os.path.commonprefix(pair))
            for pair in zip(sorted_prefixes, sorted_prefixes[1:])
        ),
    ]


@pytest.mark.parametrize(("window", "anchor"), [(100, 34), (100, 100), (12, 4), (1, 1)])
def test_runs_cover_each_window_once_and_duplicate_windows_share_a_key(window, anchor):
    texts = [
        text.encode()
        for text in [
            make_text(1, 6_000),
            "",
            "short",
            "ab" * 300,
            make_text(1, 900),
            "z" * window,
        ]
    ]
    runs = [
        run
        for batch in anchored_runs(
            *get_bytes_and_offsets(pa.array(texts)), window, anchor
        )
        for run in zip(*batch)
    ]
    positions, keys_by_window, run_counts = [], {}, {}
    for key, row, start, count in runs:
        run_counts[key] = run_counts.get(key, 0) + 1
        for offset in range(start, start + count):
            positions.append((row, offset))
            keys_by_window.setdefault(texts[row][offset : offset + window], []).append(
                key
            )
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]
    assert all(
        len(set(keys)) == 1 and (len(keys) == 1 or run_counts[keys[0]] > 1)
        for keys in keys_by_window.values()
    )


def make_corpus_with_repeats():
    rng = random.Random(2)
    passage = make_text("passage", 70)
    texts = [make_text(i, rng.randint(5, 120)) for i in range(40)]
    texts += [
        f"{make_text(i, 9)} {passage[rng.randint(0, 60) :]} {make_text(-i, 9)}"
        for i in range(100, 160)
    ]
    texts += [f"{i}{'=' * 70}{i % 3}{make_text(i % 7, 8)}" for i in range(60)]
    texts += [texts[3]] * 30 + [
        texts[5][:99],
        "é" * 50,
        "é" * 51,
        "q" * 100,
        "q" * 101,
        texts[7] + texts[7],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("window", "merge_bytes"), [(100, 1 << 18), (100, 3_000), (17, 1 << 14)]
)
def test_substring_deduplication_matches_brute_force(spark, window, merge_bytes):
    texts = (
        make_corpus_with_repeats()
        + EDGE_CASE_TEXTS
        + [EDGE_CASE_TEXTS[-1][5_000:45_000]]
    )
    result_df = remove_repeated_substrings(
        with_conflicting_columns(make_documents(spark, texts)), window, merge_bytes
    )
    assert collect_by_id(result_df) == brute_force.remove_repeats(
        dict(enumerate(texts)), window
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(map(str, range(1_000, 1_040)))
    result_df = remove_repeated_substrings(
        make_documents(spark, [text[:80], text[80:], text])
    )
    assert result_df.filter("size(removed) > 0").isEmpty()


def test_handles_null_and_duplicate_ids_and_empty_input(unruly_ids, no_documents):
    docs, texts = unruly_ids
    assert collect_by_id(
        remove_repeated_substrings(docs)
    ) == brute_force.remove_repeats(texts, 100)
    assert remove_repeated_substrings(no_documents).collect() == []
