from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cohortcast.errors import CohortcastError, MissingInputError
from cohortcast.session import cached, default_settings, run_concurrently
from cohortcast.sources import files, scratch
from cohortcast.sources.parquet import load_table, stage_table
from cohortcast.sources.replacement import StagedOverwrite
from cohortcast.sources.versioned import UpsertTable, VersionedTable
from tests.comparing import assert_rows


def test_load_table_preserves_types_and_rejects_partial_writes(spark, tmp_path):
    df = spark.createDataFrame(
        [("01001", 2, None)], "code string, kind int, flag boolean"
    )
    path = tmp_path / "table"
    with pytest.raises(MissingInputError, match="absent"):
        load_table(spark, str(path))
    assert_rows(stage_table(df, str(path)), df.collect())
    assert load_table(spark, str(path)).dtypes == df.dtypes
    (path / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="half written"):
        load_table(spark, str(path))


@pytest.mark.parametrize("save", [stage_table])
def test_save_does_not_overwrite_unrelated_files(spark, tmp_path, save):
    (tmp_path / "notes.txt").write_text("keep")
    for location in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(CohortcastError, match="notes.txt"):
            save(spark.range(1), str(location))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_truncated_json_record_is_treated_as_missing(spark, tmp_path):
    path = tmp_path / "record.json"
    files.write_json_record(spark, str(path), {"city": "Évry"})
    assert files.read_json_record(spark, str(path)) == {"city": "Évry"}
    path.write_bytes(path.read_bytes()[:-3])
    assert files.read_json_record(spark, str(path)) is None


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        table.read()
    table.publish(spark.range(3))
    with pytest.raises(PySparkException, match="stop"):
        table.publish(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id")
        )
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert (table.versions(), table.read().count()) == ([0, 1], 5)
    with pytest.raises(ValueError, match="already at version 1"):
        table.publish(spark.range(1), version=1)


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).publish(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), keep=2)
    for _ in range(4):
        table.publish(spark.range(1))
    assert table.versions() == [0, 3, 4]
    assert table.superseded() == [table.path(0)]


def test_upserts_are_immediately_visible_and_periodically_compacted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "k", compact_every=3)
    expected = {}
    for version, updates in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"a": 3, "c": 1}, {}, {"b": None}]
    ):
        table.upsert(spark.createDataFrame(updates.items(), "k string, n int"), version)
        expected.update(updates)
        assert_rows(table.read(), expected.items())
    assert (table.rows.versions(), table.latest()) == ([0, 3], 4)
    table.compact()
    assert_rows(table.rows.read(), expected.items())


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    paths = {scratch.new_scratch_path(spark, "test") for _ in range(2)}
    assert len(paths) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(CohortcastError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "9"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "9"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default_settings(spark, {config_key: "9"}))
        with default_settings(spark, {config_key: "9"}):
            outer_stack.close()
            assert spark.conf.get(config_key) == "9"
    assert spark.conf.get(config_key, None) is None


def test_staged_overwrite_keeps_backup_and_recovers_interrupted_commit(spark, tmp_path):
    path = str(tmp_path / "table")
    stage_table(spark.range(1), path)
    overwrite = StagedOverwrite(spark, path)
    with pytest.raises(CohortcastError, match="incomplete"):
        overwrite.commit()
    stage_table(spark.range(2), overwrite.draft)
    overwrite.commit()
    [backup_path] = tmp_path.glob("table.before-*")
    assert [
        load_table(spark, table_path).count() for table_path in (str(backup_path), path)
    ] == [1, 2]

    # Simulate a crash between the two renames, which leaves staged data but no target table.
    stage_table(spark.range(3), f"{tmp_path}/other.draft")
    StagedOverwrite(spark, f"{tmp_path}/other")
    assert load_table(spark, f"{tmp_path}/other").count() == 3


def test_nested_cached_context_does_not_unpersist_outer_cache(spark):
    with cached(spark.range(17)) as outer_df:
        with cached(spark.range(17)):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_concurrent_actions_inherit_job_group_and_propagate_exceptions(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id"), lambda: 2
        )
        assert results == ["nightly", 2]
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, lambda: 1, lambda: 1 / 0)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
