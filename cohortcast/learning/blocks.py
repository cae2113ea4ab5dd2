"""Executor-side operations on blocks. A block is one training partition with predictors stored as small integer codes."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_SCHEMA = "block int, columns binary"
FOLD = "_fold"
# A bundle can grow while it averages at least this many rows per combination, or has only a few combinations.
_ROWS_PER_COMBINATION, _FEW_COMBINATIONS = 64, 256
# Maximum number of (combination, code) pairs to check when extending a bundle.
_MAX_PAIRS = 2**20
# Up to this many leaves, evaluating every split on all rows is cheaper than traversing the tree.
_SMALL_TREE_MAX_LEAVES = 16
# Doubles map to order-preserving unsigned integers (ranks). A rank range is split into 2**_BIN_BITS bins.
ALL_NUMBERS = (0, 2**64 - 1)
_SIGN = np.uint64(2**63)
_BIN_BITS = 10


class Branch(NamedTuple):
    """A tree node: the rows of ``parent`` whose ``predictor`` code is set in the ``admits`` mask. None is the root."""

    parent: Branch | None
    predictor: int
    admits: bytes


Leaves = Sequence[tuple[Branch | None, float]]
# Jointly encoded adjacent predictors: each row's combination ID, and a combination-to-code lookup per predictor.
Bundle = tuple[np.ndarray, list[np.ndarray]]


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition into one :data:`PACKED_SCHEMA` row.

    The first input column holds the block ID; the others are dictionary-encoded.
    """
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        table = pa.Table.from_batches(batches)
        encoded = pa.record_batch(
            [_dictionary_encode(column) for column in table.columns[1:]],
            table.column_names[1:],
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, encoded.schema) as writer:
            writer.write_batch(encoded)
        yield pa.record_batch(
            {
                "block": batches[0].column(0)[:1],
                "columns": pa.array([sink.getvalue().to_pybytes()]),
            }
        )


def _dictionary_encode(column: pa.ChunkedArray) -> pa.DictionaryArray:
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    indices = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return pa.DictionaryArray.from_arrays(indices, encoded.dictionary)


def unpack(*packed: bytes) -> dict[str, pa.DictionaryArray]:
    batches = [pa.ipc.open_stream(payload).read_next_batch() for payload in packed]
    return {name: batch[name] for batch in batches for name in batch.schema.names}


def whole_blocks(
    pieces: Iterable[tuple[int, bytes]],
) -> Iterator[tuple[int, dict[str, pa.DictionaryArray]]]:
    """Group ``pieces`` by block ID and yield each ID with its combined, unpacked columns."""
    for block_id, group in groupby(sorted(pieces, key=itemgetter(0)), itemgetter(0)):
        yield block_id, unpack(*(piece for _, piece in group))


def checksum(block: tuple[int, bytes]) -> int:
    """Return a 64-bit hash of a block's ID and values, independent of how Arrow serialized them."""
    digest = hashlib.sha256(str(block[0]).encode())
    for column in unpack(block[1]).values():
        values = column.dictionary
        is_numeric = pa.types.is_floating(values.type)
        digest.update(
            np.asarray(values).tobytes()
            if is_numeric
            else ascii(values.to_pylist()).encode()
        )
        digest.update(column.indices.to_numpy().tobytes())
    return int.from_bytes(digest.digest()[:8], "big")


def get_fold_ids(columns: dict[str, pa.DictionaryArray], field: str) -> np.ndarray:
    """Return each row's fold ID. If there is no fold column, return 0 for each row of ``field``."""
    return (
        encode_column(columns[FOLD])
        if FOLD in columns
        else np.zeros(len(columns.get(field, ())), np.int32)
    )


def encode_column(
    column: pa.DictionaryArray,
    encoder: Callable = np.asarray,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Encode all rows, or only the given ``rows``. ``encoder`` processes each distinct value once."""
    indices = column.indices.to_numpy()
    return encoder(column.dictionary).take(
        indices if rows is None else indices.take(rows)
    )


def filled_numbers(fill: float, values: pa.Array) -> np.ndarray:
    return values.fill_null(fill).to_numpy()


def number_codes(thresholds: np.ndarray, fill: float, values: pa.Array) -> np.ndarray:
    return np.searchsorted(thresholds, filled_numbers(fill, values)).astype(
        np.min_scalar_type(len(thresholds))
    )


def category_codes(known: Sequence[str], fill: str, values: pa.Array) -> np.ndarray:
    """Return each category's index in ``known``. Unseen categories map to ``len(known)``."""
    indices = pc.index_in(
        values.fill_null(fill), pa.array(known, values.type)
    ).fill_null(len(known))
    return indices.to_numpy().astype(np.min_scalar_type(len(known)))


def _count_by_value(
    column: pa.DictionaryArray, fold_ids: np.ndarray, n_folds: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct non-null values and their row counts per fold."""
    flat_indices = column.indices.to_numpy().astype(np.intp) * n_folds + fold_ids
    values = column.dictionary
    counts = np.bincount(flat_indices, minlength=len(values) * n_folds).reshape(
        -1, n_folds
    )
    return values.drop_null(), counts[np.asarray(values.is_valid())]


def count_categories(
    columns: dict, fields: Sequence[str], n_folds: int, max_categories: int
) -> dict | bool:
    """Return per-fold row counts keyed by (field index, category), or False if ``max_categories`` is exceeded."""
    counts = {}
    fold_ids = get_fold_ids(columns, next(iter(columns)))
    for field_index, field in enumerate(fields):
        values, value_counts = _count_by_value(columns[field], fold_ids, n_folds)
        if len(counts) + len(values) > max_categories:
            return False
        counts.update(
            {
                (field_index, value): by_fold
                for value, by_fold in zip(values.to_pylist(), value_counts)
            }
        )
    return counts


def merge_category_counts(
    one: dict | bool, other: dict | bool, max_categories: int
) -> dict | bool:
    """Merge two :func:`count_categories` results, or return False if ``max_categories`` is exceeded."""
    if one is False or other is False:
        return False
    counts = one | {key: by_fold + one.get(key, 0) for key, by_fold in other.items()}
    return len(counts) <= max_categories and counts


def compute_rank_histograms(
    columns: dict, rank_ranges: Iterable[tuple[str, int, int]], n_folds: int
) -> dict:
    """For each field and rank range, return every bin's per-fold row counts and its minimum and maximum rank."""
    histograms = {}
    fold_ids = get_fold_ids(columns, next(iter(columns)))
    for field, group in groupby(sorted(rank_ranges), itemgetter(0)):
        values, value_counts = _count_by_value(columns[field], fold_ids, n_folds)
        # Adding zero normalizes -0.0 to 0.0.
        bits = (values.to_numpy() + 0.0).view(np.uint64)
        ranks = np.where(bits >= _SIGN, ~bits, bits | _SIGN)
        for _, low, high in group:
            in_range = np.flatnonzero(
                (ranks >= np.uint64(low)) & (ranks <= np.uint64(high))
            )
            shift = np.uint64(max((high - low).bit_length() - _BIN_BITS, 0))
            bins = ((ranks[in_range] - np.uint64(low)) >> shift).astype(np.intp)
            counts = np.array(
                [
                    np.bincount(bins, n_rows, 2**_BIN_BITS)
                    for n_rows in value_counts[in_range].T
                ],
                np.int64,
            )
            max_ranks, min_ranks = (
                np.full(2**_BIN_BITS, bound, np.uint64) for bound in ALL_NUMBERS
            )
            np.minimum.at(min_ranks, bins, ranks[in_range])
            np.maximum.at(max_ranks, bins, ranks[in_range])
            histograms[field, low, high] = counts, min_ranks, max_ranks
    return histograms


def add_bins(one: dict, other: dict) -> dict:
    """Merge two :func:`compute_rank_histograms` results."""
    reducers = np.add, np.minimum, np.maximum
    return {
        key: [reducer(*pair) for reducer, *pair in zip(reducers, one[key], other[key])]
        for key in one
    }


def rank_to_double(rank: np.uint64) -> float:
    """Convert a rank from :func:`compute_rank_histograms` back to its double value."""
    return float((rank ^ _SIGN if rank >= _SIGN else ~rank).view(float))


def bundle_predictors(codes: Iterable[np.ndarray]) -> list[Bundle]:
    """Assign IDs to the observed code combinations, so that one pass over the rows covers several predictors."""
    bundles = []
    for column in codes:
        n_codes = int(column.max(initial=0)) + 1
        extended = _try_extend_bundle(bundles[-1], column, n_codes) if bundles else None
        if extended:
            bundles[-1] = extended
        else:
            bundles.append((column, [np.arange(n_codes, dtype=column.dtype)]))
    return bundles


def _try_extend_bundle(
    bundle: Bundle, column: np.ndarray, n_codes: int
) -> Bundle | None:
    """Return ``bundle`` extended by one predictor, or None if that would create too many combinations."""
    combination_ids, lookups = bundle
    n_pairs = len(lookups[0]) * n_codes
    if n_pairs > _MAX_PAIRS:
        return None
    pairs = combination_ids.astype(np.intp) * n_codes + column
    is_observed = np.zeros(n_pairs, bool)
    is_observed[pairs] = True
    observed = np.flatnonzero(is_observed)
    if len(observed) > max(len(column) // _ROWS_PER_COMBINATION, _FEW_COMBINATIONS):
        return None
    new_ids = np.zeros(n_pairs, np.min_scalar_type(len(observed)))
    new_ids[observed] = np.arange(len(observed))
    old_ids, added_codes = np.divmod(observed, n_codes)
    return new_ids.take(pairs), [
        *(codes.take(old_ids) for codes in lookups),
        added_codes.astype(column.dtype),
    ]


def _get_split_condition(
    branch: Branch, bundles: Sequence[Bundle]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the combinations that satisfy the last split of ``branch``, and each row's combination ID."""
    codes, combination_ids = [
        (codes, ids) for ids, lookups in bundles for codes in lookups
    ][branch.predictor]
    return np.frombuffer(branch.admits, bool).take(codes), combination_ids


def get_branch_rows(
    branch: Branch | None,
    bundles: Sequence[Bundle],
    cache: dict[Branch | None, np.ndarray],
) -> np.ndarray:
    """Return the row indices in ``branch``, memoized in ``cache``, which must already contain the root's rows."""
    if branch not in cache:
        rows, (mask, combination_ids) = get_branch_rows(
            branch.parent, bundles, cache
        ), _get_split_condition(branch, bundles)
        cache[branch] = rows.compress(mask.take(combination_ids.take(rows)))
    return cache[branch]


def _get_leaf_indices(
    leaves: Leaves, bundles: Sequence[Bundle], n_rows: int
) -> np.ndarray:
    """Return each row's index into the ``leaves`` of a small tree."""
    leaf_indices = np.zeros(n_rows, np.uint8)
    row_masks = {None: np.ones(n_rows, bool)}
    first_child = {}
    for leaf_index, (leaf, _) in enumerate(leaves):
        path = [leaf]
        while path[-1] not in row_masks:
            path.append(path[-1].parent)
        for branch in reversed(path[:-1]):
            sibling = first_child.setdefault(branch.parent, branch)
            split_mask = (
                np.take(*_get_split_condition(branch, bundles))
                if sibling == branch
                else ~row_masks[sibling]
            )
            row_masks[branch] = row_masks[branch.parent] & split_mask
        leaf_indices += row_masks[leaf].view(np.uint8) * np.uint8(leaf_index)
    return leaf_indices


def compute_residuals(
    labels: np.ndarray, bundles: Sequence[Bundle], trees: Iterable[Leaves]
) -> np.ndarray:
    """Return ``labels`` minus the summed predictions of all ``trees``."""
    residuals = labels.copy()
    for leaves in trees:
        if len(leaves) <= _SMALL_TREE_MAX_LEAVES:
            residuals -= np.array([value for _, value in leaves]).take(
                _get_leaf_indices(leaves, bundles, len(labels))
            )
        else:
            cache = {None: np.arange(len(labels))}
            for branch, value in leaves:
                residuals[get_branch_rows(branch, bundles, cache)] -= value
    return residuals


def bootstrap_counts(
    seed: int, tree_index: int, block_lengths: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Return how often each row occurs in a tree's Poisson bootstrap sample, given (block ID, row count) pairs."""
    counts = [
        np.random.default_rng([seed % 2**64, tree_index, block_id]).poisson(1.0, n_rows)
        for block_id, n_rows in block_lengths
    ]
    return np.concatenate(counts).astype(np.uint8)


def compute_label_histograms(
    bundles: Sequence[Bundle],
    sizes: Sequence[int],
    labels: np.ndarray,
    weights: np.ndarray,
    branches: Iterable[Branch | None],
) -> Iterator[np.ndarray]:
    """For each branch, yield the weighted count, sum and sum of squares of the labels by predictor and code."""
    cache = {None: np.flatnonzero(weights > 0)}
    for branch in branches:
        rows = get_branch_rows(branch, bundles, cache)
        branch_weights = weights.take(rows).astype(float)
        branch_labels = labels.take(rows)
        weighted_labels = branch_weights * branch_labels
        moments = branch_weights, weighted_labels, weighted_labels * branch_labels
        histograms = []
        for combination_ids, lookups in bundles:
            branch_combinations = combination_ids.take(rows).astype(np.intp)
            by_combination = np.array(
                [np.bincount(branch_combinations, moment) for moment in moments], float
            )
            observed = np.flatnonzero(by_combination[0] > 0)
            by_combination = by_combination.take(observed, axis=1)
            for codes in lookups:
                observed_codes, size = (
                    codes.take(observed).astype(np.intp),
                    sizes[len(histograms)],
                )
                histograms.append(
                    [
                        np.bincount(observed_codes, moment, size)
                        for moment in by_combination
                    ]
                )
        yield np.concatenate(histograms, axis=1, dtype=float)


def squared_errors(
    labels: np.ndarray, bundles: Sequence[Bundle], trees: Iterable[Leaves]
) -> np.ndarray:
    """Return the row count, followed by the sum of squared errors after each tree."""
    sums = [len(labels)]
    for leaves in trees:
        labels = compute_residuals(labels, bundles, [leaves])
        sums.append(np.square(labels).sum())
    return np.array(sums)


def cross_products(
    arrays: Sequence[np.ndarray], offsets: np.ndarray, sizes: Sequence[int]
) -> np.ndarray:
    """Return the Gram matrix of a constant 1, the label, numeric predictors minus ``offsets`` and one-hot indicators."""
    labels = arrays[0]
    codes = [column.astype(np.intp) for column in arrays[1 + len(offsets) :]]
    dense = np.array(
        [
            np.ones(len(labels)),
            labels,
            *(values - offset for values, offset in zip(arrays[1:], offsets)),
        ]
    )
    ends = np.cumsum([len(dense), *sizes])
    slices = list(map(slice, ends, ends[1:]))
    upper = np.zeros((ends[-1], ends[-1]))
    upper[: len(dense), : len(dense)] = np.einsum("in,jn->ij", dense, dense)
    for index, (column, size, slots) in enumerate(
        zip(codes, sizes, slices, strict=True)
    ):
        upper[: len(dense), slots] = [
            np.bincount(column, values, size) for values in dense
        ]
        for other, width, other_slots in zip(
            codes[index:], sizes[index:], slices[index:]
        ):
            upper[slots, other_slots] = np.bincount(
                column * width + other, minlength=size * width
            ).reshape(size, width)
    return np.triu(upper) + np.triu(upper, 1).T


def linear_errors(
    arrays: Sequence[np.ndarray],
    intercept: float,
    slopes: np.ndarray,
    category_weights: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the row count and a linear model's sum of squared errors. Unseen categories have weight 0."""
    errors = arrays[0] - intercept
    for values, slope in zip(arrays[1:], slopes):
        errors -= slope * values
    for codes, weights in zip(arrays[1 + len(slopes) :], category_weights, strict=True):
        errors -= np.append(weights, 0.0).take(codes)
    return np.array([len(errors), np.square(errors).sum()])
