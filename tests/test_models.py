import json
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col, expr

from cohortcast.errors import CohortcastError, DataCheckError, MissingInputError
from cohortcast.learning.model import FittedModel
from cohortcast.learning.problem import Problem
from cohortcast.learning.regressors import Boosting, Forest, Supplied, Tree
from cohortcast.learning.ridge import Ridge
from cohortcast.learning.training import (
    FitCapacity,
    TrainingSet,
    fit_model,
    training_partitions,
)
from cohortcast.operators.metrics import regression_metrics
from cohortcast.operators.sampling import permute_column
from tests.comparing import assert_rows
from tests.signal_rows import SIGNAL_PROBLEM, make_signal_rows

SETTINGS = [
    Tree(),
    Forest(n_trees=100),
    Boosting(n_trees=10, learning_rate=0.5, max_depth=2, min_split=10),
]


def get_predictions(model, df):
    return model.score(df).select("key", "prediction")


@pytest.mark.parametrize("one_hot", [True, False])
@pytest.mark.parametrize("settings", SETTINGS, ids=lambda settings: settings.family)
def test_model_learns_signal_and_predictions_match_after_reload(
    spark, tmp_path, settings, one_hot
):
    model = fit_model(
        make_signal_rows(spark, 0, 600),
        replace(SIGNAL_PROBLEM, one_hot=one_hot),
        settings,
    )
    assert (
        regression_metrics(model.errors(make_signal_rows(spark, 600, 900))).first().r2
        > 0.8
    )

    test_df = make_signal_rows(spark, 900, 950).withColumn(
        "kind", expr("IF(key % 2 = 0, 'unseen', kind)")
    )
    expected = get_predictions(model, test_df).collect()
    assert np.isfinite([row.prediction for row in expected]).all()
    assert_rows(
        model.as_pipeline().transform(test_df).select("key", "prediction"), expected
    )
    model.save(spark, str(tmp_path))
    loaded = FittedModel.load(spark, str(tmp_path))
    assert (loaded.settings, loaded.problem, loaded.n_train) == (
        settings,
        model.problem,
        600,
    )
    assert sorted(get_predictions(loaded, test_df).collect()) == sorted(expected)


def test_fit_depends_on_seed_but_not_on_partitioning(spark):
    df = make_signal_rows(spark, 0, 400)
    settings = Forest(n_trees=3, max_depth=3)
    baseline = sorted(
        get_predictions(fit_model(df, SIGNAL_PROBLEM, settings), df).collect()
    )
    assert_rows(
        get_predictions(
            fit_model(df.orderBy("y").repartition(5), SIGNAL_PROBLEM, settings), df
        ),
        baseline,
    )
    assert (
        sorted(
            get_predictions(
                fit_model(df, SIGNAL_PROBLEM, settings, seed=1), df
            ).collect()
        )
        != baseline
    )


def test_fit_is_reproducible_after_cache_is_cleared(spark):
    df = make_signal_rows(spark, 0, 12_000)
    settings = Forest(n_trees=2, max_depth=2)
    with TrainingSet.of(df, SIGNAL_PROBLEM) as training:
        expected = get_predictions(training.fit(settings), df).collect()
        spark.catalog.clearCache()
        assert_rows(get_predictions(training.fit(settings), df), expected)


def test_training_partitions_scale_with_row_count_only():
    assert [
        training_partitions(n_rows) for n_rows in (1, 98_000, 3_000_000, 10**10)
    ] == [1, 4, 64, 100_000]


@pytest.mark.parametrize(
    ("n_rows", "n_slots", "gigabytes", "at_once"),
    [
        (10_000, 800, 9, 9),
        (100_000, 800, 0.4, 1),
        (1_000_000, 800, 9, 2),
        (1_000_000, 43, 9, 9),
    ],
)
def test_fit_concurrency_is_limited_by_cache_memory(
    n_rows, n_slots, gigabytes, at_once
):
    assert FitCapacity(n_rows, 8, int(gigabytes * 1e9)).most_at_once(n_slots) == at_once


@pytest.mark.parametrize("one_hot", [True, False])
def test_reloaded_model_with_category_lookup_table_matches_inline_categories(
    spark, tmp_path, one_hot
):
    def with_codes(df):
        return df.selectExpr(
            "key",
            "strong",
            "string(key % 150 + key DIV 650) AS code",
            "kind",
            "y + key % 150 AS y",
        )

    train_df = with_codes(make_signal_rows(spark, 0, 600))
    test_df = with_codes(make_signal_rows(spark, 600, 800))
    problem = replace(Problem.from_types(train_df.dtypes, "key", "y"), one_hot=one_hot)
    expected, actual = (
        fit_model(train_df, replace(problem, listed_categories=n), Tree())
        for n in (1_000, 10)
    )
    assert actual.encoder.to_record()["categories"] == {
        "code": 150,
        "kind": ["a", "b", "c"],
    }
    assert (
        actual.encoder.blocks() == expected.encoder.blocks()
        and "code" in actual.used_predictors
    )
    actual.save(spark, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "categories")).count() == 150
    loaded = FittedModel.load(spark, str(tmp_path))
    assert_rows(
        get_predictions(loaded, test_df), get_predictions(expected, test_df).collect()
    )


def test_reported_settings_match_fitted_estimator(spark):
    df = make_signal_rows(spark, 0, 400).withColumn(
        "kind", (col("key") % 40).cast("string")
    )
    model = fit_model(
        df,
        replace(SIGNAL_PROBLEM, one_hot=False),
        Forest(n_trees=2, min_split=99, max_bins=8),
    )
    reported = json.loads(model.settings.to_json(model.encoder.n_levels))
    fitted = model.regressor
    effective_params = (
        fitted.getMinInstancesPerNode(),
        fitted.getMaxDepth(),
        fitted.getMaxBins(),
    )
    assert (
        (reported["min_leaf"], reported["max_depth"], reported["max_bins"])
        == effective_params
        == (50, 30, 40)
    )
    assert reported["requested"] == {
        "min_split": 99,
        "min_leaf": 1,
        "max_depth": None,
        "max_bins": 8,
    }


def test_ridge_matches_closed_form_solution(spark):
    df = make_signal_rows(spark, 0, 300)
    model = fit_model(
        df, SIGNAL_PROBLEM, Supplied.of(Ridge()).changed({"penalty": 0.7})
    )
    scored_rows = model.score(model.encoder.transform(df)).collect()
    x = np.array([row.features.toArray() for row in scored_rows])
    y = np.array([row.y for row in scored_rows])
    x = x[:, x.std(axis=0) > 0]
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    weights = np.linalg.solve(
        x.T @ x / len(y) + 0.7 * np.eye(x.shape[1]), x.T @ y / len(y)
    )
    assert [row.prediction for row in scored_rows] == pytest.approx(
        y.mean() + x @ weights, abs=1e-6
    )


def test_custom_regressor_supports_fit_save_and_load(spark, tmp_path):
    df = make_signal_rows(spark, 0, 300)
    settings = Supplied.of(GeneralizedLinearRegression(regParam=0.01))
    fit_model(df, SIGNAL_PROBLEM, settings).save(spark, str(tmp_path))
    loaded = FittedModel.load(spark, str(tmp_path))
    assert (
        loaded.settings == settings
        and regression_metrics(loaded.errors(df)).first().r2 > 0.9
    )
    with pytest.raises(CohortcastError, match="Unknown setting penalty"):
        settings.changed({"penalty": 1})
    with pytest.raises(CohortcastError, match="no Estimator"):
        Supplied("pathlib.Path").changed({})


def test_nodes_smaller_than_min_split_are_not_split(spark):
    df = make_signal_rows(spark, 0, 400)
    leaves = (
        fit_model(df, SIGNAL_PROBLEM, Tree(max_depth=None, min_split=61))
        .score(df)
        .groupBy("prediction")
        .count()
    )
    assert min(row["count"] for row in leaves.collect()) >= 31


def test_second_boosting_round_is_scaled_by_learning_rate(spark):
    df = spark.range(400).selectExpr(
        "id AS key",
        "id % 2 AS strong",
        "id DIV 2 % 2 AS noise",
        "'a' AS kind",
        "0 AS constant",
        "10D * strong + noise AS y",
    )
    model = fit_model(
        df,
        SIGNAL_PROBLEM,
        Boosting(n_trees=2, learning_rate=0.2, max_depth=1, subsample=1.0),
    )
    assert [row.abs_error for row in model.errors(df).collect()] == pytest.approx(
        [0.5 * (1 - 0.2)] * 400
    )


def test_categorical_cardinality_can_exceed_max_bins(spark):
    df = make_signal_rows(spark, 0, 400).withColumn(
        "kind", (col("key") % 40).cast("string")
    )
    df = df.withColumn("y", (col("key") % 40 % 3 == 0).cast("double"))
    model = fit_model(
        df, replace(SIGNAL_PROBLEM, one_hot=False), Tree(max_depth=1, max_bins=8)
    )
    assert regression_metrics(model.errors(df)).first().r2 == 1.0


def test_fit_rejects_empty_input_and_missing_labels(spark):
    df = make_signal_rows(spark, 0, 10)
    with pytest.raises(DataCheckError, match="no training rows"):
        fit_model(df.limit(0), SIGNAL_PROBLEM, Tree())
    with pytest.raises(DataCheckError, match="with a y is 9, expected 10"):
        fit_model(
            df.withColumn("y", expr("IF(key = 3, double('NaN'), y)")),
            SIGNAL_PROBLEM,
            Tree(),
        )


def test_save_overwrites_existing_model_and_load_rejects_partial_write(spark, tmp_path):
    df = make_signal_rows(spark, 0, 100)
    path = str(tmp_path)
    fit_model(df, SIGNAL_PROBLEM, Forest(n_trees=2, max_depth=1)).save(spark, path)
    new_model = fit_model(df, SIGNAL_PROBLEM, Tree(max_depth=2))
    new_model.save(spark, path)
    assert FittedModel.load(spark, path).settings == new_model.settings
    with pytest.raises(AttributeError):
        replace(new_model, regressor=None).save(spark, path)
    with pytest.raises(MissingInputError, match="half written"):
        FittedModel.load(spark, path)
