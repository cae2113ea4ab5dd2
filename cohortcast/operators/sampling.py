"""Exact, reproducible random splits, folds, samples and permutations.

Rows are ordered by a seeded hash of their unique key. This ordering is independent of file layout,
partitioning and task retries, and hashes are uniform for any key distribution, so buckets are not skewed.
Splits, folds and samples only need the split points in that ordering. They compute these from bucket
counts and then label rows in place, without shuffling or sorting the table.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lag,
    lit,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cohortcast.errors import DataCheckError
from cohortcast.functions.names import named
from cohortcast.session import create_local_df, shuffle_partitions

SEED = 42
HOLDOUT_FRACTION = 0.2
SAMPLE_SIZE = 5_000
TRAIN, HOLDOUT = "train", "holdout"

_HASH_BITS = 64
# Each counting pass narrows a split point to one of 2**_STEP_BITS buckets, until at most _MAX_FETCH keys remain.
_STEP_BITS = 10
_MAX_FETCH = 4_096
# Permutations sort rows in buckets of about _PAIRING_ROWS rows, capped at 2**_MAX_PAIRING_BITS buckets.
_PAIRING_ROWS, _MAX_PAIRING_BITS = 1_024, 16


class _Bucket(NamedTuple):
    """A bucket of ``size`` rows sharing a hash ``prefix``, with a split point after the first ``offset`` rows."""

    prefix: int
    size: int
    offset: int


def _draw_hash(key: str, seed: int, salt: str) -> Column:
    """Return a seeded hash of ``key``. Different salts give independent orderings for the same seed."""
    return xxhash64(lit(f"{salt}:{seed}"), col(key))


def _hash_prefix(bits: int) -> Column:
    return shiftright("hash", _HASH_BITS - bits)


def _bucket_sizes(hashes: DataFrame, bits: int) -> list[tuple[int, int]]:
    return sorted(map(tuple, hashes.groupBy(_hash_prefix(bits)).count().collect()))


def _locate_bucket(sizes: Sequence[tuple[int, int]], offset: int) -> _Bucket:
    end_offsets = list(accumulate(size for _, size in sizes))
    index = bisect_right(end_offsets, offset)
    prefix, size = sizes[index]
    return _Bucket(prefix, size, offset - (end_offsets[index] - size))


def _find_split_points(
    hashes: DataFrame, get_offsets: Callable[[int], Sequence[int]]
) -> list[tuple[int, Any]]:
    """Return the ``(hash, key)`` pair at each offset in hash order, skipping offsets past the last row."""
    bits = _STEP_BITS
    sizes = _bucket_sizes(hashes, bits)
    n_rows = sum(size for _, size in sizes)
    buckets = [
        _locate_bucket(sizes, offset)
        for offset in get_offsets(n_rows)
        if offset < n_rows
    ]
    if not buckets:
        return []

    def get_candidates() -> DataFrame:
        return hashes.filter(
            _hash_prefix(bits).isin([bucket.prefix for bucket in buckets])
        )

    while max(bucket.size for bucket in buckets) > _MAX_FETCH:
        if bits + _STEP_BITS > _HASH_BITS:
            raise DataCheckError(
                "An exact random draw needs a unique key, but a key repeats."
            )
        sizes = _bucket_sizes(get_candidates(), bits + _STEP_BITS)
        bits += _STEP_BITS
        buckets = [
            _locate_bucket(
                [entry for entry in sizes if entry[0] >> _STEP_BITS == bucket.prefix],
                bucket.offset,
            )
            for bucket in buckets
        ]
    candidate_pairs = sorted(map(tuple, get_candidates().collect()))
    return [
        [
            pair
            for pair in candidate_pairs
            if pair[0] >> (_HASH_BITS - bits) == bucket.prefix
        ][bucket.offset]
        for bucket in buckets
    ]


def random_split_label(
    df: DataFrame,
    key: str,
    get_sizes: Callable[[int], Sequence[int]],
    seed: int,
    salt: str,
) -> Column:
    """Return an expression over ``key`` that assigns the rows of ``df`` to random splits of exact sizes.

    ``get_sizes`` maps the row count to the sizes of splits 0, 1, ...; remaining rows go to one additional split.
    """
    row_hash = _draw_hash(key, seed, salt)
    split_points = _find_split_points(
        df.select(row_hash.alias("hash"), key), lambda n: list(accumulate(get_sizes(n)))
    )
    split_index = lit(0)
    for split_hash, split_key in split_points:
        is_at_or_after = (row_hash > split_hash) | (
            (row_hash == split_hash) & (col(key) >= lit(split_key))
        )
        split_index += is_at_or_after.cast("int")
    return split_index


def holdout_size(n_rows: int, fraction: float = HOLDOUT_FRACTION) -> int:
    """Return ``fraction * n_rows`` rounded up, without floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The holdout fraction must lie between 0 and 1, not {fraction}."
        )
    return math.ceil(Fraction(str(fraction)) * n_rows)


def holdout_label(
    df: DataFrame, key: str, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """Label exactly ``fraction`` of the keys in ``df`` (rounded up) as ``holdout`` and the rest as ``train``.

    The expression depends only on ``key``, so it can be computed on a narrow table and applied to a wide one.
    """
    split_index = random_split_label(
        df, key, lambda n_rows: [holdout_size(n_rows, fraction)], seed, "holdout"
    )
    return when(split_index == 0, HOLDOUT).otherwise(TRAIN)


def holdout_split(
    df: DataFrame, key: str, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``dataset`` column computed by :func:`holdout_label`."""
    return df.withColumn("dataset", holdout_label(df, key, fraction, seed))


def fold_label(df: DataFrame, key: str, n_folds: int, seed: int = SEED) -> Column:
    """Return a random 0-based fold index for each key. Fold sizes differ by at most one, with larger folds first."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}.")

    def get_fold_sizes(n_rows: int) -> list[int]:
        size, remainder = divmod(n_rows, n_folds)
        return [size + (fold < remainder) for fold in range(n_folds - 1)]

    return random_split_label(df, key, get_fold_sizes, seed, f"{n_folds} folds")


def assign_folds(
    df: DataFrame, key: str, n_folds: int, seed: int = SEED, out: str = "fold"
) -> DataFrame:
    """Add the column ``out`` with the fold index computed by :func:`fold_label`."""
    return df.withColumn(out, fold_label(df, key, n_folds, seed))


def sample_exact(
    df: DataFrame, key: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    return df.filter(random_split_label(df, key, lambda _: [size], seed, "sample") == 0)


def attach_permuted_columns(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    seed: int = SEED,
    out: str = "donor",
) -> DataFrame:
    """Add a struct column ``out`` holding ``columns`` from a donor row chosen by a uniform random permutation.

    Rows get two independent random orderings, as donors and as recipients, and are paired by position. Both
    orderings are split into hash buckets. Donors are ranked within their bucket and routed to the recipient bucket
    covering the same position, so the full rows are shuffled only once.
    """
    spark = df.sparkSession
    bits = min(max((df.count() // _PAIRING_ROWS).bit_length(), 6), _MAX_PAIRING_BITS)
    donor_hash, recipient_hash = (
        _draw_hash(key, seed, salt) for salt in ("donor", "recipient")
    )
    source_bucket, target_bucket = (
        shiftright(row_hash, _HASH_BITS - bits)
        for row_hash in (donor_hash, recipient_hash)
    )
    sizes = sorted(
        df.select(posexplode(array(source_bucket, target_bucket)))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    routes = _map_bucket_ranges(
        *(
            [(bucket, size) for pos, bucket, size in sizes if pos == side]
            for side in (0, 1)
        )
    )

    rank = row_number().over(Window.partitionBy("_source").orderBy("_order"))
    donor_struct = struct(*(named(name).alias(name) for name in columns)).alias(out)
    donors_df = (
        df.select(
            source_bucket.alias("_source"),
            struct(donor_hash.alias("hash"), key).alias("_order"),
            donor_struct,
        )
        .withColumn("_rank", rank)
        # Small enough to broadcast: there are at most twice as many routes as buckets.
        .join(
            broadcast(
                create_local_df(
                    spark, routes, "_source long, _first long, _last long, _bucket long"
                )
            ),
            "_source",
        )
        .filter("_rank BETWEEN _first AND _last")
        .select("_bucket", lit(False).alias("_takes"), "_order", out)
    )
    recipients_df = df.withColumns(
        {
            "_bucket": target_bucket,
            "_takes": lit(True),
            "_order": struct(recipient_hash.alias("hash"), key),
        }
    )
    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to score.
    combined_df = recipients_df.unionByName(donors_df, allowMissingColumns=True)
    combined_df = combined_df.repartition(
        min(shuffle_partitions(spark), 1 << bits), "_bucket"
    )
    ranked_df = combined_df.withColumn(
        "_rank",
        row_number().over(Window.partitionBy("_bucket", "_takes").orderBy("_order")),
    )
    paired_df = ranked_df.withColumn(
        out, lag(out).over(Window.partitionBy("_bucket").orderBy("_rank", "_takes"))
    )
    return paired_df.filter("_takes").drop("_bucket", "_takes", "_order", "_rank")


def _map_bucket_ranges(
    sources: Sequence[tuple[int, int]], targets: Sequence[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Align two ``(bucket, size)`` lists into ``(source bucket, first rank, last rank, target bucket)`` routes."""
    source_starts, target_starts = (
        [*accumulate((size for _, size in side), initial=0)]
        for side in (sources, targets)
    )
    routes = []
    for start, stop in pairwise(sorted({*source_starts, *target_starts})):
        source_index = bisect_right(source_starts, start) - 1
        target_index = bisect_right(target_starts, start) - 1
        offset = source_starts[source_index]
        routes.append(
            (
                sources[source_index][0],
                start - offset + 1,
                stop - offset,
                targets[target_index][0],
            )
        )
    return routes


def permute_column(
    df: DataFrame, key: str, column: str, seed: int = SEED, out: str | None = None
) -> DataFrame:
    """Randomly permute ``column`` across all rows, including nulls. Overwrites it unless ``out`` names a new column."""
    paired_df = attach_permuted_columns(df, key, [column], seed, "_donor")
    return paired_df.withColumn(out or column, col("_donor")[column]).drop("_donor")
