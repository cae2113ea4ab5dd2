"""Test Spark configuration and partition sizing for wide joins over large files."""

import pytest

from cohortcast.learning.training import TrainingSet
from cohortcast.session import shuffle_partitions
from cohortcast.sources import sizing
from tests.signal_rows import SIGNAL_PROBLEM, make_signal_rows


@pytest.fixture
def saved_rows(spark, tmp_path):
    make_signal_rows(spark, 0, 1_000).write.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


def lower_bytes_per_partition(monkeypatch):
    monkeypatch.setattr(sizing, "LARGE_INPUT_BYTES", 1)
    monkeypatch.setattr(sizing, "_BYTES_PER_PARTITION", 2_000)


def test_small_input_does_not_override_session_conf(spark, saved_rows):
    assert (
        sizing.get_wide_join_conf(saved_rows)
        == sizing.get_wide_join_conf(spark.range(5))
        == {}
    )


def test_large_training_set_temporarily_increases_shuffle_partitions(
    spark, saved_rows, monkeypatch
):
    default_partitions = shuffle_partitions(spark)
    lower_bytes_per_partition(monkeypatch)
    with TrainingSet.of(saved_rows, SIGNAL_PROBLEM) as training:
        assert shuffle_partitions(spark) > default_partitions
        assert (training.rows.count(), training.rows.rdd.getNumPartitions()) == (
            1_000,
            1,
        )
    assert shuffle_partitions(spark) == default_partitions
