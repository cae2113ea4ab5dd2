"""Tests for the persisted side tables used in stream-static joins."""

from cohortcast.census.features import build_person_features
from cohortcast.census.tables import KEY, SourceTables
from cohortcast.session import shuffle_partitions
from cohortcast.streaming.standing import build_static_feature_join
from tests.test_sizing import lower_bytes_per_partition


def test_large_side_tables_use_more_buckets_and_produce_same_features(
    spark, small_folder, monkeypatch
):
    tables = SourceTables(spark, small_folder)
    predictors = ["emp_type", "remuneration", "retirement_pay", "last_dep"]
    lower_bytes_per_partition(monkeypatch)
    actual_df = build_static_feature_join(tables, predictors)(tables["scoring_persons"])
    expected_df = build_person_features(tables["scoring_persons"], tables, predictors)
    assert sum(
        "cohortcast-standing" in path for path in actual_df.inputFiles()
    ) > shuffle_partitions(spark)
    assert actual_df.orderBy(KEY).collect() == expected_df.orderBy(KEY).collect()
