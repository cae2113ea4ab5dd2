"""Tests for scoring small ensembles as column expressions over the raw predictors."""

import pytest

from cohortcast.learning.encoding import FeatureEncoderModel
from cohortcast.learning.regressors import Forest
from cohortcast.learning.training import fit_model
from tests.test_large_fits import (
    BOOSTING,
    PROBLEM,
    collect_predictions,
    make_rows_with_codes,
)


@pytest.mark.parametrize(
    "settings",
    [BOOSTING, Forest(n_trees=3, max_depth=4), Forest(n_trees=2, max_depth=0)],
)
def test_small_ensemble_matches_pipeline_without_building_feature_vectors(
    spark, monkeypatch, settings
):
    model = fit_model(make_rows_with_codes(spark, 0, 900), PROBLEM, settings)
    unseen_df = make_rows_with_codes(spark, 900, 1_500, n_codes=35)
    expected = [
        row.prediction
        for row in model.as_pipeline().transform(unseen_df).orderBy("key").collect()
    ]
    monkeypatch.setattr(
        FeatureEncoderModel, "encode", lambda *_: pytest.fail("Scoring built vectors.")
    )
    assert collect_predictions(model, unseen_df) == pytest.approx(expected, abs=1e-13)
