"""Predictor profiling and preprocessing queries, fitted on the labeled cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortcast.census.features import (
    PROBLEM,
    build_labeled_features,
    build_person_features,
)
from cohortcast.census.tables import SourceTables
from cohortcast.learning import design, imputation, problem
from cohortcast.operators import profiles
from cohortcast.operators.quantiles import approximate_quantiles
from cohortcast.session import cached


def feature_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each predictor's role, model input position, missing count and distinct count."""
    return design.predictor_profile(
        build_labeled_features(SourceTables(spark, folder)), PROBLEM
    )


def project_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labeled cohort's model input before imputation: numerics as doubles, then categoricals as strings."""
    return problem.project_features(
        build_labeled_features(SourceTables(spark, folder)), PROBLEM
    )


def top_variance_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five numeric predictors with the largest sample variance."""
    numeric_df = build_labeled_features(SourceTables(spark, folder), PROBLEM.numeric)
    ranked_df = profiles.top_variance_features(numeric_df, PROBLEM.numeric)
    return ranked_df.select("position", "feature", "n_values", "variance")


def low_cardinality_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five categorical predictors with 2 to 50 categories, few enough to show in a report."""
    columns = PROBLEM.categorical_in_column_order
    return profiles.low_cardinality_features(
        build_labeled_features(SourceTables(spark, folder), columns), columns
    )


def fit_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each predictor's imputation value: the exact median if numeric, the mode if categorical."""
    with cached(
        build_labeled_features(SourceTables(spark, folder)).select(*PROBLEM.predictors)
    ) as labeled_df:
        return imputation.fill_value_report(labeled_df, PROBLEM)


def approx_fill_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate medians for numeric imputation in a single scan."""
    numeric_df = build_labeled_features(SourceTables(spark, folder), PROBLEM.numeric)
    quantiles_df = approximate_quantiles(numeric_df, PROBLEM.numeric, [0.5])
    return quantiles_df.select(
        "feature", "n_values", col("quantiles")[0].alias("median")
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the scoring cohort's missing numeric values with the labeled cohort's medians."""
    tables = SourceTables(spark, folder)
    columns = PROBLEM.numeric
    with cached(build_labeled_features(tables, columns).select(*columns)) as labeled_df:
        medians = imputation.fit_medians(labeled_df, columns)
    return imputation.fill_numbers(
        build_person_features(tables["scoring_persons"], tables, columns), medians
    )


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the scoring cohort's missing categorical values with the labeled cohort's modes."""
    tables = SourceTables(spark, folder)
    columns = PROBLEM.categorical_in_column_order
    modes = imputation.fit_modes(build_labeled_features(tables, columns), columns)
    return imputation.fill_categories(
        build_person_features(tables["scoring_persons"], tables, columns), modes
    )


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hot vector index of each category in the labeled cohort."""
    return design.one_hot_vocabulary(
        build_labeled_features(SourceTables(spark, folder), PROBLEM.categorical),
        PROBLEM,
    )


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the scoring cohort as a sparse design matrix, using preprocessing fitted on the labeled cohort."""
    tables = SourceTables(spark, folder)
    return design.design_matrix(
        build_labeled_features(tables),
        build_person_features(tables["scoring_persons"], tables),
        PROBLEM,
    )
