"""Compute exact imputation values and category vocabularies from the packed blocks of large training sets.

Block columns are dictionary-encoded, so rows are counted by small integer codes without hashing individual values.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from cohortcast.learning.blocks import (
    ALL_NUMBERS,
    FOLD,
    add_bins,
    merge_category_counts,
    compute_rank_histograms,
    count_categories,
    rank_to_double,
    whole_blocks,
)
from cohortcast.learning.coded import PackedRows, sum_partials
from cohortcast.learning.encoding import FeatureEncoderModel
from cohortcast.learning.vocabulary import (
    Vocabulary,
    fit_vocabularies,
    vocabulary_from_counts,
)
from cohortcast.session import run_concurrently


def fit_packed_encoders(
    packed: PackedRows,
    chunks: RDD,
    df: DataFrame,
    n_folds: int,
    fold_groups: Mapping[Hashable, Sequence[int]],
) -> dict[Hashable, FeatureEncoderModel]:
    """Fit one encoder per fold group from block ``chunks``, matching ``fit_encoders`` on ``df`` and its fold column."""
    fold_lists = [list(folds) for folds in fold_groups.values()]
    medians, vocabularies = run_concurrently(
        df.sparkSession,
        lambda: _compute_medians(packed, chunks, n_folds, fold_lists),
        lambda: _fit_vocabularies(packed, chunks, df, n_folds, fold_lists),
    )
    return {
        name: FeatureEncoderModel.from_statistics(*stats, packed.problem.one_hot)
        for name, *stats in zip(fold_groups, medians, vocabularies, strict=True)
    }


def _fit_vocabularies(
    packed: PackedRows,
    chunks: RDD,
    df: DataFrame,
    n_folds: int,
    fold_groups: Sequence[list[int]],
) -> list[Vocabulary]:
    """Fit a vocabulary per fold group. Above the inline limit, aggregate and save from ``df`` instead of collecting."""
    names = packed.problem.categorical
    limit = packed.problem.listed_categories
    fields = [packed.fields[name] for name in names]
    partials = chunks.mapPartitions(whole_blocks).map(
        lambda block: count_categories(block[1], fields, n_folds, limit)
    )
    counts = sum_partials(
        partials, lambda acc, partial: merge_category_counts(acc, partial, limit)
    )
    if counts is False:
        return fit_vocabularies(df, names, FOLD, fold_groups, limit)
    group_counts = [
        (*key, [by_fold[folds].sum() for folds in fold_groups])
        for key, by_fold in counts.items()
    ]
    return [
        vocabulary_from_counts(group_counts, names, group_idx)
        for group_idx in range(len(fold_groups))
    ]


def _compute_medians(
    packed: PackedRows, chunks: RDD, n_folds: int, fold_groups: Sequence[list[int]]
) -> list[dict[str, float]]:
    """Compute exact medians by narrowing each search range to one histogram bin per scan until one value remains."""
    fields = {name: packed.fields[name] for name in packed.problem.numeric}
    histograms = _bins(
        chunks, {(field, *ALL_NUMBERS) for field in fields.values()}, n_folds
    )
    # For each (fold group, predictor, upper/lower median), track the search range and the target's offset within it.
    pending, resolved = {}, {}
    for group_idx, folds in enumerate(fold_groups):
        for name, field in fields.items():
            if n_values := histograms[(field, *ALL_NUMBERS)][0][folds].sum():
                pending |= {
                    (group_idx, name, side): (
                        (field, *ALL_NUMBERS),
                        (n_values - side) // 2,
                    )
                    for side in (0, 1)
                }
    while pending:
        for key, (search_range, offset) in list(pending.items()):
            counts, lows, highs = histograms[search_range]
            bin_counts = counts[fold_groups[key[0]]].sum(axis=0)
            bin_idx = np.searchsorted(bin_counts.cumsum(), offset, "right")
            pending[key] = (
                search_range[0],
                int(lows[bin_idx]),
                int(highs[bin_idx]),
            ), offset - bin_counts[:bin_idx].sum()
            if lows[bin_idx] == highs[bin_idx]:
                resolved[key] = rank_to_double(lows[bin_idx])
                del pending[key]
        histograms = _bins(
            chunks, {search_range for search_range, _ in pending.values()}, n_folds
        )

    def median(group_idx: int, name: str) -> float:
        upper = resolved[group_idx, name, 0]
        lower = resolved[group_idx, name, 1]
        return lower if lower == upper else lower * 0.5 + upper * 0.5

    return [
        {name: median(i, name) for name in fields if (i, name, 0) in resolved}
        for i in range(len(fold_groups))
    ]


def _bins(chunks: RDD, search_ranges: set[tuple[str, int, int]], n_folds: int) -> dict:
    def compute_partition_histograms(
        partition: Iterable[tuple[int, bytes]],
    ) -> Iterator[dict]:
        return (
            compute_rank_histograms(columns, search_ranges, n_folds)
            for _, columns in whole_blocks(partition)
        )

    return (
        sum_partials(chunks.mapPartitions(compute_partition_histograms), add_bins)
        if search_ranges
        else {}
    )
