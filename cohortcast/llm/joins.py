"""Join strategies for two common cases in corpus processing: skewed keys, and joining wide rows to narrow ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, broadcast, desc

BROADCAST_KEYS = 200_000


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    weight_column: str,
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Inner join ``df`` to ``lookup`` without shuffling all rows of a hot key to a single task.

    ``lookup`` is a materialized table with one fixed-width row per key, where ``weight_column`` holds the key's
    frequency. The top ``broadcast_keys`` rows by weight are broadcast. Only rows with other keys are shuffled, and
    none of those keys can account for more than ``1 / broadcast_keys`` of the total weight.
    """
    if lookup.count() <= broadcast_keys:
        return df.join(broadcast(lookup), on)
    hot_keys = broadcast(lookup.orderBy(desc(weight_column), *on).limit(broadcast_keys))
    return df.join(hot_keys, on).unionByName(
        shuffle_hash_join(df.join(hot_keys, on, "left_anti"), lookup, on)
    )


def shuffle_hash_join(
    wide_df: DataFrame, narrow_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join with ``narrow_df`` as the build side, so ``wide_df`` is streamed and never sorted."""
    return wide_df.join(narrow_df.hint("shuffle_hash"), on, how)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate ``df`` by an integer ``key`` so that the result can be safely joined back to skewed data.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle.
    Grouping by the key's bitwise complement stops the join from reusing the aggregation's partitioning, which would
    prevent that split.
    """
    grouped = df.groupBy(bitwise_not(key).alias(key)).agg(*aggregates)
    return grouped.withColumn(key, bitwise_not(key)).hint("shuffle_hash")
