"""Drift queries comparing holdout with train, and the scoring cohort with the labeled cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortcast.census.features import (
    KEY_PREDICTORS,
    PREDICTORS,
    PROBLEM,
    build_person_features,
)
from cohortcast.census.tables import (
    COHORTS,
    KEY,
    TARGET,
    SourceTables,
    Tables,
    union_cohorts,
)
from cohortcast.operators import drift
from cohortcast.operators.sampling import HOLDOUT, TRAIN, holdout_split
from cohortcast.session import cached


def _build_cohort_features(tables: Tables, predictors: Sequence[str]) -> DataFrame:
    return build_person_features(union_cohorts(tables), tables, predictors).select(
        "cohort", *predictors
    )


def target_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the target's mean, standard deviation and median between train and holdout."""
    split_df = holdout_split(SourceTables(spark, folder)["learn_persons"], KEY)
    return drift.numeric_drift(split_df, [TARGET], "dataset", (TRAIN, HOLDOUT)).drop(
        "feature"
    )


def split_feature_densities(
    spark: SparkSession,
    folder: str,
    features: Sequence[str] = (TARGET, *KEY_PREDICTORS),
) -> DataFrame:
    """Compute density histograms for train and holdout. Unknown features are logged and skipped."""
    tables = SourceTables(spark, folder)
    split_df = holdout_split(tables["learn_persons"], KEY)
    features_df = build_person_features(
        split_df, tables, [name for name in features if name in PREDICTORS]
    )
    return drift.feature_densities(features_df, features, "dataset")


def cohort_feature_densities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute density histograms of the key predictors for both cohorts."""
    return drift.feature_densities(
        _build_cohort_features(SourceTables(spark, folder), KEY_PREDICTORS),
        KEY_PREDICTORS,
        "cohort",
    )


def cohort_numeric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each numeric predictor's mean, standard deviation and median between cohorts."""
    with cached(
        _build_cohort_features(SourceTables(spark, folder), PROBLEM.numeric)
    ) as numeric_df:
        return drift.numeric_drift(
            numeric_df, PROBLEM.numeric, "cohort", tuple(COHORTS)
        )


def cohort_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's share of rows between cohorts."""
    categorical_df = _build_cohort_features(
        SourceTables(spark, folder), PROBLEM.categorical
    )
    return drift.category_drift(
        categorical_df, PROBLEM.categorical, "cohort", tuple(COHORTS)
    )


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find scoring cohort categories that are absent from the labeled cohort and therefore ignored by the encoder."""
    categorical_df = _build_cohort_features(
        SourceTables(spark, folder), PROBLEM.categorical
    )
    return drift.unseen_categories(
        categorical_df, PROBLEM.categorical, "cohort", tuple(COHORTS)
    )
