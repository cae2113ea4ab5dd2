"""Compare fill values and categories computed from packed blocks with those computed from rows."""

from dataclasses import replace

import pytest
from cohortcast.learning.training import TrainingSet
from tests.test_large_fits import PROBLEM, as_large, make_rows_with_codes


def test_high_cardinality_feature_keeps_all_categories_in_lookup_table(spark):
    problem = replace(PROBLEM, listed_categories=10)
    with as_large(), TrainingSet.of(
        make_rows_with_codes(spark, 0, 900), problem
    ) as training:
        assert training.encoder.to_record()["categories"] == {
            "kind": ["a", "b", "c"],
            "code": 30,
        }
