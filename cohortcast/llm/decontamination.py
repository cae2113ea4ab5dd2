"""Detect evaluation benchmark contamination in training documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cohortcast.llm.arrays import list_array, concat_ranges
from cohortcast.llm.documents import text_or_empty
from cohortcast.llm.spans import SPANS_TYPE, Spans
from cohortcast.llm.tasks import make_arrow_udf
from cohortcast.llm.words import NON_ALPHANUMERIC, split_words
from cohortcast.llm.workspace import Workspace, stage_result
from cohortcast.llm.wu_manber import WuManber

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20
_ITEM_OVERHEAD_BYTES = 32
_RESULT_TYPE = (
    f"struct<n_words: bigint, hit_spans: {SPANS_TYPE}, item_ids: array<string>>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``item_ids`` to ``docs``, describing their n-gram overlap with ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every sequence of
    ``ngram_size`` words in a benchmark item (``item_id``, ``text``) is a pattern; a shorter item is a single pattern.
    ``hit_spans`` holds the merged ranges of matched word positions, and ``item_ids`` the distinct matched IDs as
    sorted strings.

    Documents are not shuffled. The benchmark is broadcast in blocks of about ``block_bytes`` of text, with one
    pass over the documents per block, so it can be any size.

    Null text is treated as empty in both tables. Items with a null ID are matched but omitted from ``item_ids``.
    All rows and columns of ``docs`` are preserved, except that existing columns with the output names are overwritten.
    """
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_blocks = -(-total_bytes // block_bytes)
    annotated_df = docs.select(
        struct("*").alias("row"),
        array().cast(SPANS_TYPE).alias("hit_spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    *leading_blocks, last_block = (
        items_df.filter(pmod(xxhash64("item_id", "text"), n_blocks) == i)
        for i in range(n_blocks)
    )
    if leading_blocks:
        with Workspace(docs.sparkSession, "overlap") as workspace:
            for block in leading_blocks[:-1]:
                annotated_df = workspace.stage(
                    _search(annotated_df, block, ngram_size), replacing=annotated_df
                )
            annotated_df = stage_result(
                _search(annotated_df, leading_blocks[-1], ngram_size), "overlap"
            )
    row_struct = col("row")
    for name in ("n_words", "hit_spans", "item_ids"):
        row_struct = row_struct.withField(name, col(name))
    return (
        _search(annotated_df, last_block, ngram_size)
        .select(row_struct.alias("row"))
        .select("row.*")
    )


def _search(annotated_df: DataFrame, block: DataFrame, ngram_size: int) -> DataFrame:
    """Search for one block of benchmark items and merge the matches with those from previous blocks."""
    spark = annotated_df.sparkSession
    broadcast_index = spark.sparkContext.broadcast(
        BenchmarkIndex(block.toArrow(), ngram_size)
    )
    search_udf = make_arrow_udf(
        spark,
        lambda texts, spans: broadcast_index.value.search(texts, spans),
        _RESULT_TYPE,
    )
    result_df = annotated_df.withColumn(
        "found", search_udf(col("row.text").cast("string"), "hit_spans")
    )
    item_ids = sort_array(array_union("item_ids", "found.item_ids"))
    return result_df.select(
        "row", "found.n_words", "found.hit_spans", item_ids.alias("item_ids")
    )


class _PatternSet(NamedTuple):
    """A matcher and its inverted index: pattern ``p`` occurs in ``items[offsets[p]:offsets[p + 1]]``."""

    matcher: WuManber
    items: np.ndarray
    offsets: np.ndarray


class BenchmarkIndex:
    """An n-gram index of benchmark items.

    Each pattern length has its own Wu-Manber tables, so short items don't reduce the shifts of longer patterns.
    """

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        words = split_words(
            items["text"].combine_chunks(), NON_ALPHANUMERIC, lower=True
        )
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._sets = []
        word_counts = np.diff(words.offsets)
        pattern_lengths = np.minimum(word_counts, ngram_size)
        for length in np.unique(pattern_lengths[pattern_lengths > 0]):
            item_indices = np.flatnonzero(pattern_lengths == length)
            ngram_counts = word_counts[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], ngram_counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(words.ids, length)[starts]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            pattern_ids, source_items = self._distinct_pairs(
                pattern_ids.ravel(), np.repeat(item_indices, ngram_counts)
            )
            offsets = np.searchsorted(pattern_ids, np.arange(len(patterns) + 1))
            self._sets.append(_PatternSet(WuManber(patterns), source_items, offsets))

    def search(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        """Return each text's word count, the union of its previous and new spans, and the matched item IDs."""
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        vocab_mapping = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        word_ids = vocab_mapping.to_numpy()[words.ids]
        spans = []
        rows = [np.zeros(0, np.int64)]
        item_indices = [np.zeros(0, np.int64)]
        for matcher, source_items, offsets in self._sets:
            starts, pattern_ids = matcher.search(word_ids)
            match_rows = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + matcher.length <= words.offsets[match_rows + 1]
            match_rows = match_rows[in_bounds]
            pattern_ids = pattern_ids[in_bounds]
            starts = starts[in_bounds] - words.offsets[match_rows]
            spans.append(Spans(match_rows, starts, starts + matcher.length))
            match_rows, pattern_ids = np.divmod(
                np.unique(match_rows * len(offsets) + pattern_ids), len(offsets)
            )
            item_counts = offsets[pattern_ids + 1] - offsets[pattern_ids]
            rows.append(np.repeat(match_rows, item_counts))
            item_indices.append(
                source_items[concat_ranges(offsets[pattern_ids], item_counts)]
            )

        rows, item_indices = self._distinct_pairs(
            np.concatenate(rows), np.concatenate(item_indices)
        )
        item_ids = list_array(
            self._item_ids.take(item_indices),
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        )
        hit_spans = Spans.from_arrow(previous_spans).union(*spans).to_arrow(len(texts))
        columns = [pa.array(np.diff(words.offsets)), hit_spans, item_ids]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_spans", "item_ids"])

    def _distinct_pairs(
        self, keys: np.ndarray, item_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate and sort (key, item index) pairs, dropping items with a null ID."""
        has_id = self._item_ids.is_valid().to_numpy(zero_copy_only=False)[item_indices]
        base = len(self._item_ids) + 1
        return np.divmod(np.unique(keys[has_id] * base + item_indices[has_id]), base)
