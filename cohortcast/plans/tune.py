"""Tune any regressor with a grid search on the training data and save the best model."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortcast.census.features import infer_problem
from cohortcast.learning.regressors import (
    Boosting,
    Forest,
    Supplied,
    Tree,
    validate_setting_names,
)
from cohortcast.learning.search import (
    BOOSTING_GRID,
    FOREST_GRID,
    Grid,
    Search,
    edge_report,
    grid_search,
    search_report,
)
from cohortcast.learning.training import TrainingSet
from cohortcast.learning.validation import Folds
from cohortcast.operators.sampling import SEED, TRAIN
from cohortcast.plans.build import FOLD_SCORES, GRID_EDGES
from cohortcast.plans.prepare import load_dataset
from cohortcast.sources import files
from cohortcast.sources.parquet import save_table

SEARCH = "search"
_DEFAULT_GRIDS = {
    Tree.family: Grid.single(Tree()),
    Forest.family: FOREST_GRID,
    Boosting.family: BOOSTING_GRID,
}


def grid_from_settings(settings: Mapping[str, Any]) -> Grid:
    """Build a parameter grid from settings with a ``regressor`` and candidate values under ``grid``.

    The regressor is either a tree-based model family, in which case the values override its default grid,
    or the import path of any ``pyspark.ml`` estimator.
    """
    validate_setting_names(settings, ["regressor", "grid"], "a search")
    regressor = settings.get("regressor", Forest.family)
    return _DEFAULT_GRIDS.get(regressor, Grid(Supplied(regressor), {})).overridden(
        settings.get("grid", {})
    )


def tune(
    spark: SparkSession,
    dataset_folder: str,
    grid: Grid,
    model_path: str,
    seed: int = SEED,
) -> DataFrame:
    """Run :func:`search_and_refit` on the saved train dataset and return the score of each parameter combination."""
    train_df = load_dataset(spark, dataset_folder, TRAIN)
    with TrainingSet.of(train_df, infer_problem(train_df), seed) as training_set:
        return search_report(spark, search_and_refit(training_set, grid, model_path))


def build_search_folds(training_set: TrainingSet, model_path: str) -> Folds:
    """Build the five cross-validation folds. Scores are saved under ``model_path`` so the search can be resumed."""
    return Folds(training_set, ledger_folder=files.join(model_path, FOLD_SCORES))


def search_and_refit(training_set: TrainingSet, grid: Grid, model_path: str) -> Search:
    """Cross-validate ``grid``, refit the best model on all training rows and save it with score and grid edge reports."""
    spark = training_set.spark
    search = grid_search(build_search_folds(training_set, model_path), grid)
    search.warn_about_edges()
    training_set.fit(search.best.settings).save(spark, model_path)
    save_table(search_report(spark, search), files.join(model_path, SEARCH))
    save_table(edge_report(spark, [search]), files.join(model_path, GRID_EDGES))
    return search
