"""Test that large tables are validated and joined without grouping by key or sorting wide rows."""

import pytest
from pyspark import TaskContext

from cohortcast.census.features import build_person_features
from cohortcast.census.tables import SourceTables
from cohortcast.errors import DataCheckError
from cohortcast.learning.training import TrainingSet
from cohortcast.operators import checks
from cohortcast.operators.assembly import assemble_features
from cohortcast.operators.checks import KeyedTable, require_unique_keys
from cohortcast.plans.prepare import (
    SCORING,
    check_saved_datasets,
    dataset_path,
    load_dataset,
)
from cohortcast.queries.prerequisites import prepare_and_save_datasets
from cohortcast.session import UNLIMITED_ARROW_BYTES_CONF, WIDE_ROW_CONF, task_settings
from cohortcast.sources import sizing
from cohortcast.sources.parquet import stage_table
from tests.signal_rows import SIGNAL_PROBLEM, make_signal_rows


@pytest.fixture(autouse=True)
def large_files(monkeypatch):
    monkeypatch.setattr(sizing, "LARGE_INPUT_BYTES", 1)
    monkeypatch.setattr(sizing, "_HASHED_FROM_BYTES", 1)
    monkeypatch.setattr(sizing, "_BYTES_PER_BUCKET", 2_000)


def make_keyed_table(spark, path, keys):
    return KeyedTable(
        stage_table(
            spark.createDataFrame([(key,) for key in keys], "k string"), str(path)
        ),
        "k",
    )


def test_unique_keys_are_counted_without_group_by(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        checks, "key_report", lambda _: pytest.fail("The keys were grouped.")
    )
    row_counts = {"a": 500, "b": 70, "empty": 0}
    tables = {
        name: make_keyed_table(spark, tmp_path / name, map(str, range(n)))
        for name, n in row_counts.items()
    }
    assert require_unique_keys(tables) == row_counts


@pytest.mark.parametrize(
    "last, complaint",
    [("0", "1 row.s. with a repeated k"), (None, "1 row.s. with a null k")],
)
def test_detects_duplicate_or_null_key_across_files(spark, tmp_path, last, complaint):
    with pytest.raises(DataCheckError, match=complaint):
        require_unique_keys(
            {
                "a": make_keyed_table(
                    spark, tmp_path / "a", [*map(str, range(500)), last]
                )
            },
            not_null=["a"],
        )


def test_saved_dataset_checks_detect_cohort_overlap(spark, small_folder):
    datasets = prepare_and_save_datasets(spark, small_folder)
    assert all(
        row.ok for row in check_saved_datasets(spark, small_folder, datasets).collect()
    )
    overlap_df = load_dataset(spark, datasets, "train").drop("target").limit(2)
    overlap_df.write.mode("append").parquet(dataset_path(datasets, SCORING))
    failed = (
        check_saved_datasets(spark, small_folder, datasets).filter("NOT ok").collect()
    )
    assert {row.check_name: row.actual - row.expected for row in failed} == {
        "cohort_overlap": 2,
        "scoring_rows": 2,
    }


def test_club_counts_use_shuffled_hash_join_without_sort(spark, small_folder, capsys):
    tables = SourceTables(spark, small_folder)
    build_person_features(tables["learn_persons"], tables, ["n_sport_clubs"]).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_assembled_columns_follow_input_table_order(spark):
    main, wide, narrow = (
        spark.sql(f"SELECT {exprs}, 1 AS k")
        for exprs in ("2 AS m", "3 AS `w.1`, 4 AS w", "5 AS n")
    )
    row = assemble_features(main, "k", {"wide": wide, "narrow": narrow}).first()
    assert list(row.asDict().items()) == [
        ("k", 1),
        ("m", 2),
        ("w.1", 3),
        ("w", 4),
        ("n", 5),
    ]


def test_training_set_applies_wide_row_conf_to_staged_input(spark, tmp_path):
    session, [(conf_key, limit)] = spark.newSession(), WIDE_ROW_CONF.items()
    with TrainingSet.of(
        stage_table(make_signal_rows(session, 0, 50), str(tmp_path / "rows")),
        SIGNAL_PROBLEM,
    ):
        assert session.conf.get(conf_key) == limit


def test_task_settings_propagate_to_non_sql_tasks(spark):
    [(conf_key, value)] = UNLIMITED_ARROW_BYTES_CONF.items()
    property_rdd = spark.sparkContext.parallelize([0], 1).map(
        lambda _: TaskContext.get().getLocalProperty(conf_key)
    )
    with task_settings(spark, UNLIMITED_ARROW_BYTES_CONF):
        assert property_rdd.collect() == [value]
    assert property_rdd.collect() == [None]
