"""Run each pipeline stage and saved-model query from the source tables, writing to new scratch directories.

Each query builds its upstream dependencies first. Queries that only need a saved model use the
baseline tree unless ``settings`` specifies another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortcast.census.features import PREDICTORS
from cohortcast.census.tables import KEY, TARGET
from cohortcast.learning import importance
from cohortcast.learning.model import FittedModel
from cohortcast.learning.regressors import Settings, Tree
from cohortcast.operators.metrics import metrics_by_segment
from cohortcast.operators.reshape import tagged_union
from cohortcast.operators.sampling import HOLDOUT, SAMPLE_SIZE
from cohortcast.plans.build import QUICK_BUILD, BuildSettings, build
from cohortcast.plans.diagnose import diagnose
from cohortcast.plans.prepare import (
    DATASETS,
    SCORING,
    check_saved_datasets,
    load_dataset,
)
from cohortcast.plans.produce import holdout_performance, produce
from cohortcast.queries.prerequisites import (
    prepare_and_save_datasets,
    fit_and_save_model,
)
from cohortcast.sources.export import read_predictions
from cohortcast.sources.scratch import new_scratch_path


def prepare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the prepare stage and return the union of the saved train, holdout and scoring datasets."""
    datasets_path = prepare_and_save_datasets(spark, folder)
    combined_df = tagged_union(
        {name: load_dataset(spark, datasets_path, name) for name in DATASETS}, "dataset"
    )
    cohort = when(col("dataset") == SCORING, "scoring").otherwise("learn")
    return combined_df.select(
        cohort.alias("cohort"), KEY, "dataset", TARGET, *PREDICTORS
    )


def check_cohorts(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Run eight checks on the saved datasets, covering row counts, disjoint splits and target leakage."""
    return check_saved_datasets(
        spark, folder, prepare_and_save_datasets(spark, folder), strict
    )


def build_and_select_model(
    spark: SparkSession, folder: str, settings: BuildSettings = QUICK_BUILD
) -> DataFrame:
    """Cross-validate the baseline, forest and boosted models, and report which ensemble was selected and saved."""
    return build(
        spark,
        prepare_and_save_datasets(spark, folder, with_scoring=False),
        new_scratch_path(spark, "models"),
        settings,
    )


def produce_results(
    spark: SparkSession, folder: str, settings: Settings = Tree()
) -> DataFrame:
    """Export the scoring cohort's predictions to CSV and read them back."""
    datasets_path = prepare_and_save_datasets(spark, folder)
    export_path = new_scratch_path(spark, "predictions")
    produce(
        spark,
        fit_and_save_model(spark, datasets_path, settings),
        datasets_path,
        export_path,
    )
    return read_predictions(spark, export_path, KEY, TARGET)


def diagnose_model(
    spark: SparkSession, folder: str, settings: Settings = Tree()
) -> DataFrame:
    """Run the diagnose stage, which saves its report tables, and return its one-row summary."""
    datasets_path = prepare_and_save_datasets(spark, folder)
    export_path = new_scratch_path(spark, "predictions")
    model_path = fit_and_save_model(spark, datasets_path, settings)
    produce(spark, model_path, datasets_path, export_path)
    return diagnose(
        spark,
        model_path,
        datasets_path,
        export_path,
        new_scratch_path(spark, "reports"),
    )


def evaluate_holdout(
    spark: SparkSession, folder: str, settings: Settings = Tree()
) -> DataFrame:
    """Estimate a saved model's generalization error on the saved holdout set."""
    return holdout_performance(*_prepare_model_and_holdout(spark, folder, settings))


def holdout_metrics_by_segment(
    spark: SparkSession, folder: str, settings: Settings = Tree()
) -> DataFrame:
    """Compute a saved model's holdout error for each category of each categorical predictor."""
    model, holdout_df = _prepare_model_and_holdout(spark, folder, settings)
    return metrics_by_segment(model.errors(holdout_df), model.problem.categorical)


def permutation_importance(
    spark: SparkSession, folder: str, settings: Settings = Tree()
) -> DataFrame:
    """Compute a saved model's permutation importance for all 43 predictors on the full holdout set."""
    return importance.permutation_importance(
        *_prepare_model_and_holdout(spark, folder, settings)
    )


def top_features_sampled(
    spark: SparkSession, folder: str, settings: Settings = Tree()
) -> DataFrame:
    """Return the top 20 predictors by permutation importance on a 5,000-row holdout sample."""
    model, holdout_df = _prepare_model_and_holdout(spark, folder, settings)
    return importance.top_features(
        importance.permutation_importance(model, holdout_df, sample_size=SAMPLE_SIZE)
    )


def _prepare_model_and_holdout(
    spark: SparkSession, folder: str, settings: Settings
) -> tuple[FittedModel, DataFrame]:
    datasets_path = prepare_and_save_datasets(spark, folder, with_scoring=False)
    return FittedModel.load(
        spark, fit_and_save_model(spark, datasets_path, settings)
    ), load_dataset(spark, datasets_path, HOLDOUT)
