"""Tests for tokenization, sequence packing and the compressed token store."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cohortcast.errors import DataCheckError, MissingInputError
from cohortcast.llm import packing, repair, token_files
from cohortcast.llm.tokenization import Encoder, get_tokenizer_path
from cohortcast.session import default_settings
from tests.comparing import NO_COALESCE_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_text,
    with_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PARTS = [*" \n\t\r.,'aB7é́ \u0085 　×Σİ中\U0001f600\x1c\x7f"]
PARTS += ["'s", "'ll", "  ", "<|endoftext|>", "word", " Éßÿ"]
TEXTS = (
    st.none() | st.text() | st.lists(st.sampled_from(PARTS), max_size=30).map("".join)
)


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), end_id=1)


def expected_ids(name, text, end_id=1):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert encoder(name).wordwise
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        expected_ids(name, text) for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(library(BYTE_BPE).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one, two.\nthree"
    assert Encoder(config_json, 0).encode(pa.array([text]))[0].tolist() == [
        *Tokenizer.from_str(config_json).encode(text).ids,
        0,
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_best_fit_assigns_each_item_to_fullest_bin_that_fits(case):
    capacity, lengths = case
    bin_loads = []
    for length, bin_index, offset in zip(
        lengths, *packing.best_fit(np.array(lengths, int), capacity).tolist()
    ):
        assert offset == max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_loads += [0] * (offset == 0)
        assert bin_loads[bin_index] == offset
        bin_loads[bin_index] += length


def test_packed_sequences_are_contiguous_nearly_full_and_lossless(spark):
    texts = (
        [make_text(i, i % 47) for i in range(600)]
        + EDGE_CASE_TEXTS
        + ["a " * 127, "a " * 128]
    )
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(make_documents(spark, texts)),
        get_tokenizer_path(WORD_BPE),
        1,
        128,
    )
    packed_df = packing.pack_chunks(
        chunks_df.selectExpr("*", "'mine' AS shard", "-1 AS offset"),
        128,
        shard_pieces=500,
    )
    sequences = {
        row.sequence_id: unpack_ids(row.ids)
        for row in packing.assemble_sequences(packed_df).collect()
    }

    restored = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        assert (
            row.start == 128 * row.piece == len(restored[row.doc_id])
            and row.shard == "mine"
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == [expected_ids(WORD_BPE, text) for text in texts]
    n_tokens = sum(map(len, restored))
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == 128
    )
    assert len(sequences) <= 1.01 * n_tokens / 128


def test_packing_with_edge_case_ids_empty_input_and_oversized_chunks(
    unruly_ids, no_documents
):
    def make_chunks(docs):
        return packing.tokenize_and_chunk(docs, get_tokenizer_path(WORD_BPE), 1)

    docs, texts = unruly_ids
    packed_rows = packing.pack_chunks(make_chunks(docs)).collect()
    assert {row.doc_id for row in packed_rows} == texts.keys()
    assert all(
        unpack_ids(row.ids) == expected_ids(WORD_BPE, texts[row.doc_id])
        for row in packed_rows
    )
    assert (
        len(packed_rows) == 3
        and packing.pack_chunks(make_chunks(no_documents)).collect() == []
    )
    with pytest.raises(DataCheckError, match="3 pieces"):
        packing.pack_chunks(make_chunks(docs), capacity=10)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_any_grammar_range_decodes_to_original_ids(pattern, n_repeats, data):
    ids = np.array(pattern * n_repeats, np.uint32)
    shard = token_files.Shard(
        np.array([-5]), np.array([len(ids)]), repair.compress(ids)
    )
    grammar = token_files.Shard.from_bytes(shard.to_bytes()).grammar
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        len(grammar) == len(ids)
        and grammar.extract(start, stop).tolist() == ids[start:stop].tolist()
    )


@pytest.mark.parametrize("ids", [[7] * 4_096, list(range(64)) * 64])
def test_repetitive_input_compresses_into_nested_rules(ids):
    grammar = repair.compress(np.array(ids))
    assert (
        len(grammar.sequence) + len(grammar.lengths) < 100
        and grammar.lengths.max() >= 512
    )


def test_token_store_round_trips_in_order_and_supports_range_reads(spark, tmp_path):
    texts = [make_text(i % 50, i % 31) for i in range(300)] + EDGE_CASE_TEXTS
    store_path = str(tmp_path)
    docs = with_conflicting_columns(make_documents(spark, texts)).orderBy("text")
    with default_settings(spark, NO_COALESCE_CONF):
        token_files.write_token_store(
            docs, store_path, get_tokenizer_path(BYTE_BPE), end_id=0, shard_tokens=2_000
        )
    assert spark.read.parquet(f"{store_path}/parts").count() > 1

    stream, expected = [], {}
    for doc_id, text in enumerate(texts):
        ids = expected_ids(BYTE_BPE, text, 0)
        expected[doc_id] = (len(stream), len(ids), np.array(ids, "<u4").tobytes())
        stream += ids
    assert collect_by_id(token_files.read_token_store(spark, store_path)) == expected
    assert collect_by_id(token_files.read_token_store(spark, store_path, 95, 130)) == {
        key: expected[key] for key in range(95, 131)
    }
    segments = sorted(
        token_files.read_token_range(spark, store_path, 1_234, 9_876).collect()
    )
    assert (
        segments[0].start == 1_234
        and unpack_ids(b"".join(row.ids for row in segments)) == stream[1_234:9_876]
    )
    stored_bytes = (
        spark.read.parquet(f"{store_path}/shards")
        .selectExpr("sum(length(content))")
        .first()[0]
    )
    assert stored_bytes < 0.75 * np.array(stream, np.uint16).nbytes


def test_token_store_with_edge_case_ids_and_empty_input(
    spark, tmp_path, unruly_ids, no_documents
):
    (docs, texts), tokenizer_path = unruly_ids, get_tokenizer_path(BYTE_BPE)
    token_files.write_token_store(docs, f"{tmp_path}/some", tokenizer_path, 1)
    rows = sorted(
        token_files.read_token_store(spark, f"{tmp_path}/some").collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in rows] == list(texts)
    assert [unpack_ids(row.ids) for row in rows] == [
        expected_ids(BYTE_BPE, text) for text in texts.values()
    ]

    token_files.write_token_store(no_documents, f"{tmp_path}/none", tokenizer_path, 1)
    assert token_files.read_token_store(spark, f"{tmp_path}/none").collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_store(
            no_documents, f"{tmp_path}/some", tokenizer_path, 1
        )
    (tmp_path / "some" / "parts" / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="half written"):
        token_files.read_token_store(spark, f"{tmp_path}/some")
