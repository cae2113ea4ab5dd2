"""Tests for the shared helpers and for the query plan properties that operators need to scale on a cluster."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, spark_partition_id

from cohortcast.llm import queries
from cohortcast.llm.__main__ import main
from cohortcast.llm.arrays import mix
from cohortcast.llm.joins import aggregate_for_skew_join
from cohortcast.llm.shared_keys import find_duplicate_key_entries
from cohortcast.llm.tasks import aggregate_text_counts, map_groups
from cohortcast.llm.workspace import Workspace
from cohortcast.session import default_settings
from tests.comparing import NO_COALESCE_CONF, executed_plan


@pytest.mark.parametrize("max_fan_out", [4, 1_000])
def test_keeps_only_duplicate_keys_and_spreads_hot_key_across_partitions(
    spark, max_fan_out
):
    payload_dtype = np.dtype([("id", "i8")])
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 29000) AS value"
    )

    def extract_entries(batch):
        return [
            (
                mix(batch["value"].to_numpy()),
                np.rec.fromarrays([batch["id"].to_numpy()], payload_dtype),
            )
        ]

    with default_settings(spark, NO_COALESCE_CONF):
        duplicates_df = find_duplicate_key_entries(
            df, extract_entries, payload_dtype, 30_000, max_fan_out
        )
        actual = duplicates_df.select("id", spark_partition_id()).collect()
    values = dict(df.collect())
    counts = Counter(values.values())
    assert sorted(row_id for row_id, _ in actual) == [
        row_id for row_id, value in values.items() if counts[value] > 1
    ]
    assert (
        len({partition_id for row_id, partition_id in actual if values[row_id] == 0})
        == 3
    )


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark):
    def count_by_key(batch):
        return np.unique(batch["key"].to_numpy(), return_counts=True)

    df = spark.range(900).selectExpr("id % 9 AS key", "repeat('x', 8000) AS text")
    assert sorted(
        map_groups(df, "key", count_by_key, "key long, n long").collect()
    ) == [(key, 100) for key in range(9)]


def test_aggregate_text_counts_sums_across_partitions(spark):
    def count_lengths(counts, texts):
        np.add.at(counts, [len(text) for text in texts.to_pylist()], 1)

    texts = spark.range(2_100, numPartitions=5).selectExpr("repeat('x', id % 700)")
    assert aggregate_text_counts(texts, count_lengths, 701).tolist() == [3] * 700 + [0]


def test_aggregate_for_skew_join_lets_aqe_split_hot_key(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key", "xxhash64(id) AS value"
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(spark, low_skew_threshold_conf):
        assert "skew=true" in executed_plan(
            df.join(aggregate_for_skew_join(df, "key", count("*").alias("n")), "key")
        )


def test_workspace_deletes_only_its_own_tables(spark):
    def get_table_dir(table):
        return Path(urlparse(table.inputFiles()[0]).path).parent

    external = Workspace(spark, "other").stage(spark.range(1))
    with Workspace(spark, "test") as workspace:
        first = workspace.stage(external, replacing=external)
        second = workspace.stage(first, replacing=first)
        assert [
            get_table_dir(table).exists() for table in (external, first, second)
        ] == [True, False, True]
    assert (
        get_table_dir(external).exists() and not get_table_dir(second).parent.exists()
    )


@pytest.mark.parametrize(
    "query",
    [queries.secret_findings, queries.texts_without_boilerplate, queries.rule_verdicts],
)
def test_sql_operator_plans_have_no_python_execution(
    spark, small_folder, monkeypatch, query
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(executed_plan(query(spark, small_folder)))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_cli_writes_output_and_forwards_options(spark, small_folder, tmp_path):
    output = tmp_path / "findings"
    ledger = tmp_path / "ledger"
    assert (
        main(
            [
                "secret_findings",
                "--tables",
                small_folder,
                "--output",
                str(output),
                "--ledger",
                str(ledger),
            ]
        )
        == 0
    )
    assert (
        "n_access" in spark.read.parquet(str(output)).columns
        and len(list(ledger.iterdir())) == 1
    )
