"""Error analysis of the worst predictions in a scored cohort whose predictors have not been assembled.

``errors`` holds the rows of a person table with their residuals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortcast.census.features import PREDICTORS, PROBLEM, build_person_features
from cohortcast.census.tables import KEY, Tables
from cohortcast.operators import worst_cases
from cohortcast.session import create_local_df


def with_predictors(
    errors: DataFrame,
    tables: Tables,
    predictors: Sequence[str] = PREDICTORS,
    k: int = worst_cases.N_WORST,
) -> DataFrame:
    """Return the ``k`` worst predictions with their raw predictors, joining only the matching side table rows."""
    ranked = worst_cases.worst_predictions(errors, KEY, k)
    worst_df = create_local_df(errors.sparkSession, ranked.collect(), ranked.schema)
    return build_person_features(worst_df, tables, predictors, n_persons=k)


def numeric_contrast(errors: DataFrame, tables: Tables) -> DataFrame:
    """Compare the worst predictions with the full cohort on the five most variable numeric predictors."""
    columns = PROBLEM.numeric
    worst_df = with_predictors(errors, tables, columns)
    cohort_df = build_person_features(errors, tables, columns)
    return worst_cases.numeric_contrast(worst_df, cohort_df, columns)


def category_modes(errors: DataFrame, tables: Tables) -> DataFrame:
    """Return the most frequent categories among the worst predictions for five low-cardinality predictors."""
    columns = PROBLEM.categorical_in_column_order
    worst_df = with_predictors(errors, tables, columns)
    cohort_df = build_person_features(errors, tables, columns)
    return worst_cases.category_modes(worst_df, cohort_df, columns)
