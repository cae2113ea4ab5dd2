"""Row-level transformations for feature assembly, and per-key counts of child tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, substring

from cohortcast.functions.missing import as_number
from cohortcast.functions.names import named

_FLOATING = ("double", "float")


def is_present(df: DataFrame, name: str) -> Column:
    """Return a boolean column that is true where column ``name`` is neither null nor NaN."""
    is_float = df.schema[name].dataType.simpleString() in _FLOATING
    return (as_number(name) if is_float else named(name)).isNotNull()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    replacements = {
        name: as_number(name).cast(dtype)
        for name, dtype in df.dtypes
        if dtype in _FLOATING
    }
    return df.withColumns(replacements) if replacements else df


def drop_missing(df: DataFrame, name: str) -> DataFrame:
    """Drop rows where column ``name`` is null or NaN."""
    return df.filter(named(name).isNotNull() & is_present(df, name))


def add_prefix_key(
    df: DataFrame, code_col: str, output_col: str, length: int = 2
) -> DataFrame:
    """Add a parent code column from the first ``length`` characters of ``code_col``."""
    return df.withColumn(output_col, substring(code_col, 1, length))


def prune_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    drop_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Keep, drop and rename columns in one projection. Nonexistent columns in ``drop`` are ignored."""
    rename, prefixes = rename or {}, tuple(drop_prefixes)
    names = df.columns if keep is None else keep
    selected_cols = [
        name for name in names if name not in drop and not name.startswith(prefixes)
    ]
    return df.select(
        [named(name).alias(rename.get(name, name)) for name in selected_cols]
    )


def add_presence_flags(df: DataFrame, flag_to_source: Mapping[str, str]) -> DataFrame:
    """Add a 0/1 flag indicating whether each source column has a value. Call this before filling nulls."""
    return df.withColumns(
        {
            flag: is_present(df, name).cast("int")
            for flag, name in flag_to_source.items()
        }
    )


def fill_counts(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Fill the nulls that a left join introduces in count columns with 0."""
    return df.withColumns(
        {name: coalesce(name, lit(0)).cast("bigint") for name in count_cols}
    )


def count_by_key(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Count the non-null ``value_col`` values per non-null key, including duplicates."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count(value_col).alias(output_col))
    )
