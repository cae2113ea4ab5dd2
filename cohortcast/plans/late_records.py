"""Save a feature table and merge late-arriving side tables into it."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection

from pyspark.sql import DataFrame

from cohortcast.census.features import (
    build_labeled_features,
    build_side_features,
    get_source_table_names,
)
from cohortcast.census.tables import KEY, UNIQUE_TABLES, Tables, ddl, require_keys
from cohortcast.operators.joins import update_matched
from cohortcast.session import create_local_df
from cohortcast.sources.versioned import VersionedTable


def save_labeled_features(
    tables: Tables, feature_table: VersionedTable, awaited: Collection[str] = ()
) -> None:
    """Build and save the labeled cohort's features. Side tables in ``awaited`` are treated as empty and not read."""
    input_tables = ChainMap(
        {name: create_local_df(feature_table.spark, [], ddl(name)) for name in awaited},
        tables,
    )
    require_keys(input_tables, ["learn_persons", *UNIQUE_TABLES])
    feature_table.publish(build_labeled_features(input_tables))


def merge_late_table(
    feature_table: VersionedTable, tables: Tables, side_table: str
) -> DataFrame:
    """Update the predictors derived from ``side_table`` for matching persons and return the updated table.

    Reads only that entry of ``tables``, plus the job hierarchy for job tables. No rows are inserted. The merge
    is idempotent, and the previous version stays current if it is interrupted.
    """
    if side_table in UNIQUE_TABLES:
        require_keys(tables, get_source_table_names(side_table))
    feature_table.publish(
        update_matched(
            feature_table.read(), build_side_features(tables, side_table), KEY
        )
    )
    return feature_table.read()
