"""Helpers to union DataFrames and to unpivot columns so that a single aggregation covers them all."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, lit, posexplode

from cohortcast.functions.literals import array_literal
from cohortcast.functions.missing import as_category, as_number


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in a leading ``tag_col`` column."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def unpivot(
    df: DataFrame, value_exprs: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and expression: the ``keep`` columns, a 0-based ``ordinal`` and the ``value``."""
    return df.select(*keep, posexplode(array(*value_exprs)).alias("ordinal", "value"))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format as doubles, dropping missing values."""
    long_df = unpivot(df, [as_number(name) for name in columns], keep)
    return long_df.filter(col("value").isNotNull())


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to long format as strings, keeping nulls."""
    return unpivot(df, [as_category(name) for name in columns], keep)


def column_name_from_ordinal(columns: Sequence[str]) -> Column:
    """Map an unpivoted ``ordinal`` back to its column name. This is cheapest after aggregation."""
    return array_literal(columns, "string")[col("ordinal")]


def fill_missing_rows(
    expected_df: DataFrame, metrics_df: DataFrame, zero: Sequence[str]
) -> DataFrame:
    """Left join metrics to the expected rows on their common columns, so empty input still produces a report.

    ``metrics_df`` has at most one row per expected row, which bounds the broadcast size. Unmatched rows
    get 0 in the ``zero`` columns and null in the other metric columns.
    """
    join_keys = [name for name in expected_df.columns if name in metrics_df.columns]
    return expected_df.join(broadcast(metrics_df), join_keys, "left").fillna(
        0, list(zero)
    )
