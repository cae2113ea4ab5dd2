"""Tests for gradient boosting hyperparameter search on small datasets with wide feature vectors."""

import pytest
from cohortcast.learning.training import TrainingSet
from tests.test_large_fits import BOOSTING, PROBLEM, make_rows_with_codes


def test_boosting_search_on_small_dataset_uses_feature_vectors(spark):
    with TrainingSet.of(
        make_rows_with_codes(spark, 0, 8_000, n_codes=300), PROBLEM
    ) as training:
        assert not training.searches_on_codes(BOOSTING, training.encoder)
