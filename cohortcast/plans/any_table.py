"""End-to-end modelling job for any table with a key and a numeric label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import NumericType

from cohortcast.errors import DataCheckError
from cohortcast.functions.missing import as_number
from cohortcast.learning.model import FittedModel
from cohortcast.learning.problem import Problem
from cohortcast.operators.checks import KeyedTable, require_unique_keys
from cohortcast.operators.columns import drop_missing
from cohortcast.operators.metrics import regression_metrics, add_residuals
from cohortcast.operators.sampling import HOLDOUT, TRAIN, holdout_label
from cohortcast.plans.build import FINAL_MODEL, BuildSettings, build_models
from cohortcast.plans.prepare import SCORING
from cohortcast.sources import files
from cohortcast.sources.export import write_predictions
from cohortcast.sources.parquet import stage_table


def fit_and_score_table(
    df: DataFrame,
    key: str,
    label: str,
    output_folder: str,
    settings: BuildSettings = BuildSettings(),
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Select and fit a model on 80% of the labeled rows, then score all rows, labeled or not.

    All other columns are predictors. Numeric columns are continuous unless listed in ``categorical_cols``; strings and
    booleans are categorical. Writes ``models``, the ``scored`` table and ``predictions.csv`` (unlabeled rows only) to
    ``output_folder``. Returns the scored rows with the selected model family, feature vector size and holdout RMSE.
    """
    spark = df.sparkSession
    missing_cols = [
        name for name in (key, label, *categorical_cols) if name not in df.columns
    ]
    if missing_cols:
        raise DataCheckError(
            f"The table lacks the column(s) {', '.join(missing_cols)}."
        )
    problem = Problem.from_types(df.dtypes, key, label, categorical_cols)
    if not isinstance(df.schema[label].dataType, NumericType) or not problem.predictors:
        raise DataCheckError(
            f"The table needs a numeric {label} and at least one predictor."
        )
    require_unique_keys({"The table": KeyedTable(df, key)}, not_null=["The table"])

    split_label = holdout_label(drop_missing(df, label), key, seed=settings.seed)
    dataset = when(as_number(label).isNull(), SCORING).otherwise(split_label)
    model_folder = files.join(output_folder, "models")
    build_models(df.filter(dataset == TRAIN), problem, model_folder, settings)

    model = FittedModel.load(spark, files.join(model_folder, FINAL_MODEL))
    scored_df = model.score(
        df.withColumns({"_dataset": dataset, "_label": as_number(label)}), "_prediction"
    )
    scored_df = scored_df.select(key, "_dataset", "_label", "_prediction").toDF(
        key, "dataset", "label", "prediction"
    )
    scored_df = stage_table(scored_df, files.join(output_folder, "scored"))
    unlabeled_df = scored_df.filter(col("dataset") == SCORING)
    write_predictions(
        unlabeled_df, key, label, files.join(output_folder, "predictions.csv")
    )
    metrics = regression_metrics(
        add_residuals(scored_df.filter(col("dataset") == HOLDOUT).drop(key), "label")
    ).first()
    summary = {
        "selected_model": model.settings.family,
        "n_slots": model.encoder.n_slots,
        "holdout_rmse": metrics.rmse,
    }
    return scored_df.withColumns({name: lit(value) for name, value in summary.items()})
