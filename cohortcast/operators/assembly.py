"""Feature assembly: join a main table with its satellites and dimensions into one wide row per entity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortcast.functions.names import quoted
from cohortcast.operators.checks import KeyedTable, require_unique_keys
from cohortcast.operators.columns import fill_counts, nan_to_null, add_presence_flags
from cohortcast.operators.joins import join_many_to_one, join_one_to_one


def assemble_features(
    main_df: DataFrame,
    key: str,
    satellites: Mapping[str, DataFrame],
    dimensions: Mapping[str, DataFrame] | None = None,
    flags: Mapping[str, str] | None = None,
    counts: Sequence[str] = (),
    validate: bool = True,
) -> DataFrame:
    """Left join satellite and dimension tables to ``main_df`` without dropping or duplicating rows.

    Args:
        main_df: Table with one row per entity.
        key: Entity key column in ``main_df`` and in every satellite.
        satellites: Tables with at most one row per entity, keyed by name.
        dimensions: Lookup tables, keyed by their join column.
        flags: Mapping from each 0/1 flag to add to the column whose presence it indicates.
        counts: Count columns whose nulls are filled with 0 after the flags are computed.
        validate: Whether to validate all join cardinalities first, in a single Spark job.

    Satellites scale with ``main_df``, so they get no broadcast hint. Their joins are consecutive and share
    one partitioning: each table is shuffled at most once, and the wide result is never shuffled.
    """
    dimensions = dimensions or {}
    if validate:
        tables = {
            name: KeyedTable(df, key)
            for name, df in {"the main table": main_df, **satellites}.items()
        }
        lookups = {
            f"the lookup of {join_key}": KeyedTable(df, join_key)
            for join_key, df in dimensions.items()
        }
        require_unique_keys(tables | lookups, not_null=["the main table"])
    wide_df = main_df
    # Each join copies all accumulated columns, so join the narrowest tables first.
    for satellite_df in sorted(satellites.values(), key=lambda df: len(df.columns)):
        wide_df = join_one_to_one(wide_df, satellite_df, key, validate=False)
    if satellites:
        ordered_cols = [
            name
            for df in (main_df, *satellites.values())
            for name in df.drop(key).columns
        ]
        wide_df = wide_df.selectExpr(*map(quoted, [wide_df.columns[0], *ordered_cols]))
    for join_key, dimension_df in dimensions.items():
        wide_df = join_many_to_one(wide_df, dimension_df, join_key, validate=False)
    return fill_counts(add_presence_flags(nan_to_null(wide_df), flags or {}), counts)
