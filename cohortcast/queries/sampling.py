"""Reproducible, exact-size random samples and splits of the labeled cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.census.tables import KEY, TARGET, SourceTables
from cohortcast.learning.validation import BASELINE_FOLDS, SEARCH_FOLDS
from cohortcast.operators import sampling
from cohortcast.operators.checks import require_disjoint


def _load_labeled_persons(spark: SparkSession, folder: str) -> DataFrame:
    return SourceTables(spark, folder)["learn_persons"]


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labeled person to train or holdout, using the same 80/20 split as the prepare stage."""
    split_df = sampling.holdout_split(
        _load_labeled_persons(spark, folder).select(KEY, TARGET), KEY
    )
    train_df, holdout_df = (
        split_df.filter(split_df["dataset"] == name)
        for name in (sampling.TRAIN, sampling.HOLDOUT)
    )
    require_disjoint(train_df, holdout_df, KEY)
    return split_df


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labeled persons to evenly sized folds for 3-fold and 5-fold cross-validation."""
    persons_df = _load_labeled_persons(spark, folder).select(KEY)
    for n_folds in (BASELINE_FOLDS, SEARCH_FOLDS):
        persons_df = sampling.assign_folds(
            persons_df, KEY, n_folds, out=f"fold_of_{n_folds}"
        )
    return persons_df


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Sample exactly 5,000 labeled persons for trial runs."""
    return sampling.sample_exact(_load_labeled_persons(spark, folder), KEY)


def permute_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age column alongside a copy randomly permuted across the whole labeled cohort."""
    persons_df = _load_labeled_persons(spark, folder).select(KEY, TARGET, "age_2020")
    return sampling.permute_column(persons_df, KEY, "age_2020", out="age_permuted")
