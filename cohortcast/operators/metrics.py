"""Model-agnostic error analysis of a scored table.

:func:`add_residuals` produces the columns that the other functions expect: ``target``, ``prediction``,
``error`` and ``abs_error``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cohortcast.operators.histograms import count_grid, histograms
from cohortcast.operators.quantiles import SKETCH_ACCURACY, summarise
from cohortcast.operators.reshape import column_name_from_ordinal, unpivot_categorical
from cohortcast.session import create_local_df

CENTRAL_95_QUANTILES = (0.025, 0.975)


def add_residuals(
    scored_df: DataFrame, label_col: str = "target", prediction_col: str = "prediction"
) -> DataFrame:
    """Add ``error`` (prediction minus target, so positive for overpredictions) and ``abs_error``."""
    error = col("prediction") - col("target")
    renamed_df = scored_df.withColumnsRenamed(
        {label_col: "target", prediction_col: "prediction"}
    )
    return renamed_df.withColumns({"error": error, "abs_error": F.abs(error)})


def regression_metrics(errors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute bias, MSE, RMSE, MAE and R2, overall or per group. For a constant target, R2 is 1 if MSE is 0, else 0."""
    mse = avg(col("error") * col("error"))
    variance = var_pop("target")
    is_constant = F.min("target") == F.max("target")
    return errors.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg("error").alias("mean_error"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg("abs_error").alias("mae"),
        variance.alias("target_variance"),
        when(is_constant, (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, variance))
        .alias("r2"),
    )


def metrics_by_segment(errors: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`regression_metrics` for each value (``segment``) of each given column (``feature``)."""
    segments_df = unpivot_categorical(
        errors, columns, keep=["target", "error", "abs_error"]
    )
    metrics_df = regression_metrics(
        segments_df, by=["ordinal", "value"]
    ).withColumnRenamed("value", "segment")
    return metrics_df.select(
        column_name_from_ordinal(columns).alias("feature"), "*"
    ).drop("ordinal")


def residual_summary(
    errors: DataFrame, interval: tuple[float, float] = CENTRAL_95_QUANTILES
) -> DataFrame:
    """Return one row with the error's mean, std and exact quantiles, and the median, mean and max absolute error."""
    summaries = summarise(errors, ["error", "abs_error"], [0.5, *interval])
    error_stats = summaries["error"]
    abs_error_stats = summaries["abs_error"]
    metrics = {
        "mean_error": error_stats.mean,
        "std_error": error_stats.std,
        "median_abs_error": abs_error_stats.median,
        "mean_abs_error": abs_error_stats.mean,
        "max_abs_error": abs_error_stats.maximum,
        "error_low": error_stats.quantiles.get(interval[0]),
        "error_high": error_stats.quantiles.get(interval[1]),
    }
    schema = "n_rows bigint, " + ", ".join(f"{name} double" for name in metrics)
    return create_local_df(
        errors.sparkSession, [(error_stats.n_values, *metrics.values())], schema
    )


def error_interval(
    errors: DataFrame, interval: tuple[float, float] = CENTRAL_95_QUANTILES
) -> DataFrame:
    """Return the exact, linearly interpolated quantiles of the signed errors at both ends of ``interval``."""
    error_stats = summarise(errors, ["error"], interval)["error"]
    row = (error_stats.n_values, *map(error_stats.quantiles.get, interval))
    return create_local_df(
        errors.sparkSession, [row], "n_rows bigint, error_low double, error_high double"
    )


def approximate_error_interval(
    errors: DataFrame,
    interval: tuple[float, float] = CENTRAL_95_QUANTILES,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate :func:`error_interval` and the median absolute error in one scan, with rank error up to 1/accuracy."""
    bounds = percentile_approx("error", list(interval), accuracy)
    return errors.agg(
        count("*").alias("n_rows"),
        bounds[0].alias("error_low"),
        bounds[1].alias("error_high"),
        percentile_approx("abs_error", 0.5, accuracy).alias("median_abs_error"),
    )


def residual_histogram(errors: DataFrame, n_bins: int = 50) -> DataFrame:
    """Compute a histogram of the signed errors with equal-width bins."""
    return histograms(errors, ["error"], n_bins).drop("feature", "density")


def prediction_histograms(errors: DataFrame, n_bins: int = 30) -> DataFrame:
    """Compute histograms of actual and predicted values, binning each ``series`` over its own range."""
    return (
        histograms(errors, ["target", "prediction"], n_bins)
        .withColumnRenamed("feature", "series")
        .drop("density")
    )


def fit_grid(errors: DataFrame, n_bins: int = 30) -> DataFrame:
    """Compute a 2D histogram of actual vs. predicted values, with the endpoints of the identity line."""
    return count_grid(errors, "target", "prediction", n_bins).drop(
        "prediction_min", "prediction_max"
    )


def residual_grid(errors: DataFrame, n_bins: int = 30) -> DataFrame:
    """Compute a 2D histogram of errors vs. predicted values."""
    grid_df = count_grid(errors, "prediction", "error", n_bins)
    return grid_df.drop("prediction_min", "prediction_max", "error_min", "error_max")
