"""Test that stages produce the same output on the large-table and small-table code paths."""

import pytest

from cohortcast.census.tables import KEY
from cohortcast.plans.prepare import DATASETS, load_dataset
from cohortcast.queries.prerequisites import prepare_and_save_datasets


def collect_saved_rows(spark, datasets, name):
    return load_dataset(spark, datasets, name).orderBy(KEY).collect()


def test_large_cohorts_are_saved_without_caching_wide_rows(
    spark, small_folder, monkeypatch
):
    expected = prepare_and_save_datasets(spark, small_folder)
    monkeypatch.setattr("cohortcast.sources.sizing.LARGE_INPUT_BYTES", 1)
    monkeypatch.setattr(
        "cohortcast.plans.prepare.cached",
        lambda *_, **__: pytest.fail("Wide rows were cached."),
    )
    actual = prepare_and_save_datasets(spark, small_folder)
    for name in DATASETS:
        assert collect_saved_rows(spark, actual, name) == collect_saved_rows(
            spark, expected, name
        )
