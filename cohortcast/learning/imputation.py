"""Missing value imputation: exact medians for numeric columns and modes for categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from cohortcast.functions.missing import as_category, as_number
from cohortcast.learning.problem import Problem
from cohortcast.operators.profiles import category_counts, modes
from cohortcast.operators.quantiles import summarise
from cohortcast.session import create_local_df, run_concurrently


def fit_medians(train_df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None if all its values are missing."""
    return {
        name: summary.median for name, summary in summarise(train_df, columns).items()
    }


def fit_modes(train_df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's mode as a string (the smallest on ties), or None if all its values are missing."""
    mode_by_column = dict(
        modes(category_counts(train_df, columns))
        .select("feature", "category")
        .collect()
    )
    return {name: mode_by_column.get(name) for name in columns}


def fill_numbers(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double and impute nulls and NaNs."""
    return df.withColumns(
        {
            name: coalesce(as_number(name), lit(median))
            for name, median in medians.items()
        }
    )


def fill_categories(df: DataFrame, fill_values: Mapping[str, str | None]) -> DataFrame:
    """Cast the given columns to string and impute nulls."""
    return df.withColumns(
        {
            name: coalesce(as_category(name), lit(mode))
            for name, mode in fill_values.items()
        }
    )


def fill_value_report(train_df: DataFrame, problem: Problem) -> DataFrame:
    """Report each predictor's role, missing value count and imputation value."""
    spark = train_df.sparkSession
    summaries, mode_rows = run_concurrently(
        spark,
        lambda: summarise(train_df, problem.numeric),
        modes(category_counts(train_df, problem.categorical)).collect,
    )
    n_rows = mode_rows[0].n_total if mode_rows else train_df.count()
    categorical_stats = {
        row.feature: (row.n_missing, None, row.category) for row in mode_rows
    }
    rows = [
        (name, "numeric", n_rows - summary.n_values, summary.median, None)
        for name, summary in summaries.items()
    ]
    rows += [
        (name, "categorical", *categorical_stats.get(name, (0, None, None)))
        for name in problem.categorical
    ]
    schema = "feature string, role string, n_missing bigint, fill_number double, fill_text string"
    return create_local_df(spark, rows, schema)
