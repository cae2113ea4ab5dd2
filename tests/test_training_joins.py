"""Tests for partitioning large training sets built by a join on the row key."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortcast.learning.training import TrainingSet
from cohortcast.session import default_settings
from tests.signal_rows import SIGNAL_PROBLEM, make_signal_rows
from tests.test_large_fits import as_large
from tests.test_sizing import lower_bytes_per_partition


def test_joined_rows_are_partitioned_without_extra_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    make_signal_rows(spark, 0, 26_000).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    joined_df = df.drop("kind").join(
        df.select("key", "kind").hint("merge"), "key", "left"
    )

    def collect_with_partition_ids(training):
        return training.rows.withColumn("block", spark_partition_id()).collect()

    with TrainingSet.of(df, SIGNAL_PROBLEM) as training:
        expected = collect_with_partition_ids(training)
    lower_bytes_per_partition(monkeypatch)
    with as_large(), TrainingSet.of(
        joined_df, SIGNAL_PROBLEM, n_rows=26_000
    ) as training:
        training.rows.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
        assert collect_with_partition_ids(training) == expected


@pytest.mark.parametrize(
    "insisted", [{}, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32m"}]
)
def test_aqe_coalescing_of_join_partitions_does_not_change_training_blocks(
    spark, tmp_path, monkeypatch, insisted
):
    make_signal_rows(spark, 0, 26_000).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    joined_df = df.drop("kind").join(
        df.select("key", "kind").hint("merge"), "key", "left"
    )
    aqe_conf = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
    } | insisted
    lower_bytes_per_partition(monkeypatch)
    with as_large(), TrainingSet.of(df, SIGNAL_PROBLEM) as training:
        expected = training.fingerprint()
    with as_large(), default_settings(spark, aqe_conf), TrainingSet.of(
        joined_df, SIGNAL_PROBLEM, keys=df
    ) as training:
        assert (
            len(training.packed.lengths()) == 2 and training.fingerprint() == expected
        )
