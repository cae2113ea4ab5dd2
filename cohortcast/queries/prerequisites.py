"""Create the saved datasets and models that other queries depend on, in new scratch directories."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortcast.census.features import PROBLEM
from cohortcast.learning.regressors import Settings
from cohortcast.learning.training import fit_model
from cohortcast.operators.sampling import TRAIN
from cohortcast.plans.prepare import load_dataset, prepare
from cohortcast.sources.scratch import new_scratch_path


def prepare_and_save_datasets(
    spark: SparkSession, folder: str, with_scoring: bool = True
) -> str:
    """Run the prepare stage and return its output directory."""
    datasets_path = new_scratch_path(spark, "datasets")
    prepare(spark, folder, datasets_path, with_scoring=with_scoring)
    return datasets_path


def fit_and_save_model(
    spark: SparkSession, datasets_path: str, settings: Settings
) -> str:
    """Fit a model on the saved training set, save it and return its path."""
    model_path = new_scratch_path(spark, "model")
    fit_model(load_dataset(spark, datasets_path, TRAIN), PROBLEM, settings).save(
        spark, model_path
    )
    return model_path
