import json
from dataclasses import replace

import numpy as np
import pytest
from cohortcast.learning.regressors import Boosting, Forest
from cohortcast.learning.training import TrainingSet
from cohortcast.operators.metrics import regression_metrics
from cohortcast.operators.sampling import assign_folds
from tests.signal_rows import SIGNAL_PROBLEM, make_signal_rows

BOOSTING_PARAMS = Boosting(n_trees=4, learning_rate=0.5, max_depth=2, min_split=2)


@pytest.fixture
def training(spark):
    with TrainingSet.of(
        make_signal_rows(spark, 0, 302), SIGNAL_PROBLEM
    ) as training_set:
        yield training_set


def test_only_boosting_reuses_fit_across_tree_counts():
    assert Forest(n_trees=10).fit_key() != Forest(n_trees=12).fit_key()
    assert Boosting(n_trees=200).fit_key() == Boosting(n_trees=2_500).fit_key()
