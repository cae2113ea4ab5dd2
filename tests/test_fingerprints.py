"""Tests for the fingerprint used as the cache key for hyperparameter search scores on large datasets."""

import pytest
from pyspark.sql.functions import expr

from cohortcast.learning.training import TrainingSet
from tests.signal_rows import SIGNAL_PROBLEM, make_signal_rows
from tests.test_large_fits import as_large


def test_fingerprint_depends_on_values_but_not_partitioning(spark):
    def compute_fingerprint(df):
        with as_large(), TrainingSet.of(df, SIGNAL_PROBLEM) as training_set:
            return training_set.fingerprint()

    df = make_signal_rows(spark, 0, 50)
    changes = {"key": "99", "y": "0", "noise": "NULL", "kind": "'z'"}
    modified_dfs = [
        df.withColumn(name, expr(f"IF(key = 49, {value}, {name})"))
        for name, value in changes.items()
    ]
    baseline, repartitioned, *modified = map(
        compute_fingerprint, [df, df.repartition(3), *modified_dfs]
    )
    assert baseline == repartitioned and len({baseline, *modified}) == 1 + len(changes)
