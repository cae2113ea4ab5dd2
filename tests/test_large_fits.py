"""Compare training on encoded rows (the large-table path) with MLlib training on feature vectors."""

from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from cohortcast.learning.encoding import FeatureEncoderModel
from cohortcast.learning.model import FittedModel
from cohortcast.learning.problem import Problem
from cohortcast.learning.regressors import Boosting, Tree
from cohortcast.learning.training import TrainingSet, fit_model
from cohortcast.operators.metrics import regression_metrics
from cohortcast.operators.sampling import assign_folds
from tests.signal_rows import make_signal_rows

PROBLEM = Problem(
    "key",
    "y",
    ("noise", "kind", "strong", "code"),
    ("noise", "strong"),
    ("kind", "code"),
)
BOOSTING = Boosting(n_trees=3, learning_rate=0.5, max_depth=2, min_split=40)


@contextmanager
def as_large():
    """Force the large-table training path and fail the test if a fit builds feature vectors."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("cohortcast.learning.training.CODED_FROM_ROWS", 1)
        patch.setattr("cohortcast.learning.growing._ROUNDS_PER_STRETCH", 2)
        patch.setattr(
            FeatureEncoderModel,
            "_transform",
            lambda *_: pytest.fail("A large fit built vectors."),
        )
        yield


def make_rows_with_codes(spark, start, end, n_codes=30):
    code = pmod(xxhash64("key"), lit(n_codes))
    label = col("y") + when(code == 7, 6).otherwise(code / 10)
    return make_signal_rows(spark, start, end).withColumns(
        {"code": code.cast("string"), "y": label}
    )


def collect_predictions(model, df):
    return [row.prediction for row in model.score(df).orderBy("key").collect()]


@pytest.mark.parametrize(
    ("settings", "changes"),
    [
        (Tree(), {}),
        (Tree(), {"one_hot": False}),
        (BOOSTING, {}),
        (BOOSTING, {"listed_categories": 10}),
    ],
)
def test_fit_on_encoded_rows_matches_fit_on_vectors(spark, tmp_path, settings, changes):
    test_df = make_rows_with_codes(spark, 50_000, 50_500, n_codes=35)
    with TrainingSet.of(
        make_rows_with_codes(spark, 0, 26_000), replace(PROBLEM, **changes)
    ) as training:
        expected = training.fit(settings)
        with as_large():
            training.fit(settings).save(spark, str(tmp_path))
    actual = FittedModel.load(spark, str(tmp_path))
    assert actual.used_predictors == expected.used_predictors
    assert collect_predictions(actual, test_df) == pytest.approx(
        collect_predictions(expected, test_df), abs=1e-9
    )


def test_small_tree_scoring_matches_pipeline_without_building_vectors(
    spark, monkeypatch
):
    model = fit_model(make_rows_with_codes(spark, 0, 900), PROBLEM, Tree())
    test_df = make_rows_with_codes(spark, 900, 1_500, n_codes=35)
    expected = [
        row.prediction
        for row in model.as_pipeline().transform(test_df).orderBy("key").collect()
    ]
    monkeypatch.setattr(
        FeatureEncoderModel, "encode", lambda *_: pytest.fail("Scoring built vectors.")
    )
    assert {"strong", "kind", "code"} <= set(
        model.used_predictors
    ) and collect_predictions(model, test_df) == expected
