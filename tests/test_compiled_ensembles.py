"""Tests for the expression that sums tree predictions in a small ensemble."""

import pytest

from cohortcast.learning.regressors import Forest
from cohortcast.learning.training import fit_model
from tests.signal_rows import SIGNAL_PROBLEM, make_signal_rows
from tests.test_large_fits import collect_predictions


@pytest.mark.parametrize(("n_trees", "n_interpreted"), [(10, 1), (40, 8)])
def test_most_trees_are_summed_outside_interpreted_aggregate(
    spark, n_trees, n_interpreted
):
    df = make_signal_rows(spark, 0, 200)
    model = fit_model(df, SIGNAL_PROBLEM, Forest(n_trees=n_trees, max_depth=1))
    expected = [
        row.prediction
        for row in model.as_pipeline().transform(df).orderBy("key").collect()
    ]
    assert collect_predictions(model, df) == expected
    assert str(model._expression).partition("->")[0].count("CASE") == n_interpreted
