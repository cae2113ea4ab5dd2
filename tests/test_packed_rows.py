"""Test that large training sets are cached only as packed blocks."""

import pytest
from pyspark.sql.functions import expr

from cohortcast.errors import DataCheckError
from cohortcast.learning.regressors import Tree
from cohortcast.learning.training import TrainingSet, fit_model
from tests.signal_rows import SIGNAL_PROBLEM, make_signal_rows
from tests.test_large_fits import as_large


def get_cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_large_fit_caches_only_packed_blocks_and_unpersists_them(spark):
    initial_rdd_ids = get_cached_rdd_ids(spark)
    with as_large(), TrainingSet.of(
        make_signal_rows(spark, 0, 310), SIGNAL_PROBLEM
    ) as training:
        training.fit(Tree(max_depth=1))
        assert len(get_cached_rdd_ids(spark) - initial_rdd_ids) == 1
    assert get_cached_rdd_ids(spark) <= initial_rdd_ids


@pytest.mark.parametrize("missing", ["NULL", "double('NaN')"])
def test_large_fit_rejects_missing_labels(spark, missing):
    df = make_signal_rows(spark, 0, 40).withColumn(
        "y", expr(f"IF(key < 3, {missing}, y)")
    )
    with as_large(), pytest.raises(DataCheckError, match="is 37, expected 40"):
        fit_model(df, SIGNAL_PROBLEM, Tree())
