"""Exact moments and quantiles of numeric columns at any scale.

Spark's ``percentile`` collects every distinct value of a group in one task. Here, the first scan only counts
values in narrow logarithmic buckets to locate the bucket containing each target rank. While such a bucket
is too large, another scan subdivides it into about a thousand smaller ones. A final scan sorts the remaining values.
Two scans suffice for tens of millions of values and four for a trillion, and none of them shuffles input rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    log2,
    percentile_approx,
    rint,
    signum,
    var_pop,
    when,
)

from cohortcast.errors import DataCheckError
from cohortcast.operators.reshape import (
    column_name_from_ordinal,
    fill_missing_rows,
    unpivot_numeric,
)
from cohortcast.session import create_local_df

# The rank error of approximate quantiles is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Maximum number of values sorted by a single task.
MAX_SORTED_VALUES = 1_000_000
# The range of doubles bounds the number of buckets per column; in practice a column fills a few hundred.
_BUCKETS_PER_DOUBLING = 32
_SUBDIVISIONS = 1_024


@dataclass(frozen=True)
class Summary:
    """Summary statistics of a column's non-missing values. ``std`` is the population standard deviation.

    Quantile p is linearly interpolated at position p(n-1) of the values in ascending order.
    """

    n_values: int = 0
    mean: float | None = None
    std: float | None = None
    maximum: float | None = None
    quantiles: dict[float, float] = field(default_factory=dict)

    @property
    def median(self) -> float | None:
        return self.quantiles.get(0.5)


class _BucketStats(NamedTuple):
    """Statistics for one ``bucket`` of a given group and column."""

    bucket: float
    low: float
    high: float
    size: int
    mean: float
    variance: float


class _Series(NamedTuple):
    """A column restricted to a set of groups."""

    groups: tuple
    column: str


class _Rank(NamedTuple):
    """An order statistic: the value at zero-based index ``place`` of the series in ascending order."""

    series: _Series
    place: int


class _Bucket(NamedTuple):
    """A bucket of ``size`` values from ``low`` to ``high``, with the target rank at zero-based ``offset``."""

    low: float
    high: float
    size: int
    offset: int


def summarise(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (0.5,),
    max_sorted: int = MAX_SORTED_VALUES,
) -> dict[str, Summary]:
    """Summarise each column. ``df`` is scanned more than once, so cache it if it is expensive to compute."""
    single_group_df = df.withColumn("_group", lit(0))
    return summarise_pools(
        single_group_df, columns, "_group", {"all": [0]}, probabilities, max_sorted
    )["all"]


def summarise_pools(
    df: DataFrame,
    columns: Sequence[str],
    by: str,
    pools: Mapping[Hashable, Collection],
    probabilities: Sequence[float] = (0.5,),
    max_sorted: int = MAX_SORTED_VALUES,
) -> dict[Hashable, dict[str, Summary]]:
    """Summarise each column for each pool (a named set of ``by`` values), sharing scans across pools.

    Pools may overlap, as cross-validation training sets do.
    """
    pooled_df = df.filter(
        col(by).isin({group for groups in pools.values() for group in groups})
    )
    stats = _compute_bucket_stats(
        unpivot_numeric(pooled_df, columns, keep=[by]),
        [by, "ordinal"],
        _logarithmic_bucket(col("value")),
    )
    stats_by_series = {
        _Series(tuple(groups), column): [
            row for group in groups for row in stats[group, ordinal]
        ]
        for groups in pools.values()
        for ordinal, column in enumerate(columns)
    }
    buckets = {
        rank: _locate_bucket(rows, rank.place)
        for series, rows in stats_by_series.items()
        for position in _quantile_positions(rows, probabilities).values()
        for rank in _bounding_ranks(series, position)
    }
    values_by_rank = _select_rank_values(df, by, buckets, max_sorted)

    def build_summary(series: _Series) -> Summary:
        rows, quantiles = stats_by_series[series], {}
        for probability, position in _quantile_positions(rows, probabilities).items():
            lower, upper = (
                values_by_rank[rank] for rank in _bounding_ranks(series, position)
            )
            weight = position % 1
            quantiles[probability] = (
                lower if lower == upper else lower * (1 - weight) + upper * weight
            )
        return Summary(*_moments(rows), quantiles) if rows else Summary()

    return {
        name: {
            column: build_summary(_Series(tuple(groups), column)) for column in columns
        }
        for name, groups in pools.items()
    }


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute ``quantiles`` (rank error up to 1/accuracy) and exact ``n_values`` per ``feature`` in one scan."""
    quantiles_df = (
        unpivot_numeric(df, columns)
        .groupBy("ordinal")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", list(probabilities), accuracy).alias(
                "quantiles"
            ),
        )
    )
    stats_df = quantiles_df.select(
        column_name_from_ordinal(columns).alias("feature"), "n_values", "quantiles"
    )
    spine_df = create_local_df(
        df.sparkSession, [(name,) for name in columns], "feature string"
    )
    return fill_missing_rows(spine_df, stats_df, zero=["n_values"])


def _compute_bucket_stats(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> dict[tuple, list[_BucketStats]]:
    aggregations = [
        F.min("value"),
        F.max("value"),
        count("*"),
        avg("value"),
        var_pop("value"),
    ]
    stats_by_key = defaultdict(list)
    for row in values_df.groupBy(*keys, bucket).agg(*aggregations).collect():
        stats_by_key[row[: len(keys)]].append(_BucketStats(*row[len(keys) :]))
    return stats_by_key


def _logarithmic_bucket(value: Column) -> Column:
    # The offset makes the logarithm of every double positive, so positive and negative values get separate buckets.
    magnitude = rint((log2(F.abs(value)) + 2_000) * _BUCKETS_PER_DOUBLING)
    return when(value != 0, signum(value) * magnitude).otherwise(0.0)


def _quantile_positions(
    rows: Sequence[_BucketStats], probabilities: Iterable[float]
) -> dict[float, float]:
    last_index = sum(row.size for row in rows) - 1
    return {
        probability: probability * last_index for probability in probabilities if rows
    }


def _bounding_ranks(series: _Series, position: float) -> tuple[_Rank, _Rank]:
    return _Rank(series, math.floor(position)), _Rank(series, math.ceil(position))


def _moments(rows: Sequence[_BucketStats]) -> tuple[int, float, float, float]:
    n_values = sum(row.size for row in rows)
    mean = math.fsum(row.size * row.mean for row in rows) / n_values
    sum_of_squares = math.fsum(
        row.size * (row.variance + (row.mean - mean) * (row.mean - mean))
        for row in rows
    )
    return (
        n_values,
        mean,
        math.sqrt(sum_of_squares / n_values),
        max(row.high for row in rows),
    )


def _locate_bucket(rows: Iterable[_BucketStats], offset: int) -> _Bucket:
    """Find the bucket containing the value at zero-based ``offset``, merging rows with the same ``bucket``."""
    merged = {}
    for row in rows:
        low, high, size = merged.get(row.bucket, (row.low, row.high, 0))
        merged[row.bucket] = min(low, row.low), max(high, row.high), size + row.size
    for low, high, size in sorted(merged.values()):
        if offset < size:
            return _Bucket(low, high, size, offset)
        offset -= size
    raise DataCheckError(
        "The values changed between two scans; save the table before summarising it."
    )


def _select_rank_values(
    df: DataFrame, by: str, buckets: dict[_Rank, _Bucket], max_sorted: int
) -> dict[_Rank, float]:
    """Return the value at each rank. Buckets with a single distinct value need no further scan."""

    def get_unresolved_buckets(larger_than: int) -> dict[_Rank, _Bucket]:
        return {
            rank: bucket
            for rank, bucket in buckets.items()
            if bucket.low < bucket.high and bucket.size > larger_than
        }

    while oversized := get_unresolved_buckets(max_sorted):
        buckets = buckets | _subdivide_buckets(df, by, oversized)
    values = {
        rank: bucket.low
        for rank, bucket in buckets.items()
        if bucket.low == bucket.high
    }
    if remaining := get_unresolved_buckets(0):
        values |= _select_by_sorting(df, by, remaining)
    return values


def _filter_to_buckets(
    df: DataFrame, by: str, buckets: Mapping[_Rank, _Bucket]
) -> DataFrame:
    """Return the values in each rank's bucket, with the bucket's index (``number``), bounds and offset."""
    columns = list(dict.fromkeys(rank.series.column for rank in buckets))
    rows = [
        (
            group,
            columns.index(rank.series.column),
            i,
            bucket.low,
            bucket.high,
            bucket.offset,
        )
        for i, (rank, bucket) in enumerate(buckets.items())
        for group in rank.series.groups
    ]
    group_type = df.schema[by].dataType.simpleString()
    schema = f"{by} {group_type}, ordinal int, number int, low double, high double, offset bigint"
    bounds_df = broadcast(create_local_df(df.sparkSession, rows, schema))
    return (
        unpivot_numeric(df, columns, keep=[by])
        .join(bounds_df, [by, "ordinal"])
        .filter("value BETWEEN low AND high")
    )


def _subdivide_buckets(
    df: DataFrame, by: str, buckets: Mapping[_Rank, _Bucket]
) -> dict[_Rank, _Bucket]:
    sub_bucket = expr(f"floor((value - low) / (high - low) * {_SUBDIVISIONS})")
    stats = _compute_bucket_stats(
        _filter_to_buckets(df, by, buckets), ["number"], sub_bucket
    )
    return {
        rank: _locate_bucket(stats[(i,)], bucket.offset)
        for i, (rank, bucket) in enumerate(buckets.items())
    }


def _select_by_sorting(
    df: DataFrame, by: str, buckets: Mapping[_Rank, _Bucket]
) -> dict[_Rank, float]:
    counts_df = (
        _filter_to_buckets(df, by, buckets).groupBy("number", "offset", "value").count()
    )
    cumulative_df = counts_df.withColumn(
        "up_to", F.sum("count").over(Window.partitionBy("number").orderBy("value"))
    )
    selected_df = cumulative_df.filter(
        "offset BETWEEN up_to - count AND up_to - 1"
    ).select("number", "value")
    ranks = list(buckets)
    return {ranks[i]: value for i, value in selected_df.collect()}
