"""Test that streaming results match batch results across incremental input, restarts and micro-batch replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cohortcast.census.features import (
    PROBLEM,
    build_labeled_features,
    build_person_features,
)
from cohortcast.census.tables import KEY, SourceTables
from cohortcast.learning.regressors import Tree
from cohortcast.learning.training import fit_model
from cohortcast.operators.metrics import regression_metrics
from cohortcast.queries import assembly_sql, stages, streams, streams_sql
from cohortcast.sources.versioned import UpsertTable, VersionedTable
from cohortcast.streaming import features, monitors
from cohortcast.streaming.runner import read_source_stream
from tests.comparing import assert_matches_sql, assert_rows
from tests.odd_census import make_edge_case_census, write_census, write_table


@pytest.fixture
def tables(spark, odd_folder):
    return SourceTables(spark, odd_folder)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path, output):
    """Return a helper that streams a table as three files, deleting the second batch's commit to force a replay."""

    def run_with_replay(name, start_query, rows=None):
        rows = rows or make_edge_case_census()[name]
        source_dir = tmp_path / "inbox"
        for file_index in (0, 1):
            write_table(
                source_dir / f"{name}.parquet" / f"{file_index}.parquet",
                name,
                rows[file_index::3],
            )
        start_query(
            read_source_stream(spark, str(source_dir), name, files_per_batch=1)
        ).awaitTermination()
        for commit_file in Path(output, "_checkpoint", "commits").glob("*1*"):
            commit_file.unlink()
        start_query(read_source_stream(spark, str(source_dir), name)).awaitTermination()
        write_table(source_dir / f"{name}.parquet" / "2.parquet", name, rows[2::3])
        start_query(read_source_stream(spark, str(source_dir), name)).awaitTermination()

    return run_with_replay


@pytest.fixture
def saved_model(spark, tables, tmp_path):
    model = fit_model(build_labeled_features(tables), PROBLEM, Tree())
    model.save(spark, str(tmp_path / "model"))
    return model, str(tmp_path / "model")


def test_club_counts(spark, odd_folder, feed, output):
    feed(
        "sport_memberships",
        lambda df: features.start_club_counts(df, UpsertTable(spark, output, KEY)),
    )
    assert_matches_sql(
        UpsertTable(spark, output, KEY).read(), odd_folder, assembly_sql.CLUB_COUNTS
    )


def test_feature_assembly(spark, odd_folder, tables, feed, output):
    feed(
        "scoring_persons",
        lambda df: features.start_feature_assembly(df, tables, output),
    )
    assert_matches_sql(
        features.read_assembled(spark, output),
        odd_folder,
        assembly_sql.SCORING_FEATURES,
    )


def test_error_monitor(spark, tables, saved_model, feed, output):
    model, path = saved_model
    feed(
        "learn_persons",
        lambda df: monitors.start_model_monitor(
            df, tables, path, VersionedTable(spark, output)
        ),
    )
    stream_metrics_df = VersionedTable(spark, output).read()
    batch_metrics_df = regression_metrics(
        model.errors(build_labeled_features(tables)), ["activity_type"]
    )
    assert_rows(
        stream_metrics_df, batch_metrics_df.select(stream_metrics_df.columns).collect()
    )


def test_drift_monitor(spark, odd_folder, tables, feed, output):
    feed(
        "scoring_persons",
        lambda df: monitors.start_drift_monitor(
            df, tables, VersionedTable(spark, output)
        ),
    )
    counts_df = (
        VersionedTable(spark, output)
        .read()
        .select("feature", "bin", "n_learn", "n_scoring")
    )
    assert_matches_sql(counts_df, odd_folder, streams_sql.COUNTS_IN_LABELED_BINS)


def test_intake_checks_detect_duplicates_across_batches(
    spark, tmp_path, tables, feed, output
):
    census = make_edge_case_census()
    persons = census["scoring_persons"]
    persons += [persons[0]] * 4 + [persons[50], (None,) * 9, (None,) * 9]
    table = VersionedTable(spark, output)
    feed(
        "scoring_persons",
        lambda df: monitors.start_intake_checks(df, tables, table),
        persons,
    )
    checks_df = VersionedTable(spark, output).read()
    assert_matches_sql(
        checks_df, write_census(tmp_path / "all", census), streams_sql.INTAKE_CHECKS
    )
    assert checks_df.filter("ok").isEmpty()


def test_batch_with_failed_write_is_counted_exactly_once_after_restart(
    spark, odd_folder, output
):
    class FailingTable(UpsertTable):
        def upsert(self, updates_df, version):
            super().upsert(updates_df, version)
            Path(self.rows.path(version), "_SUCCESS").unlink()
            raise OSError("disk lost")

    def run_stream(table):
        features.start_club_counts(
            read_source_stream(spark, odd_folder, "sport_memberships"), table
        ).awaitTermination()
        return table.read()

    with pytest.raises(StreamingQueryException, match="disk lost"):
        run_stream(FailingTable(spark, output, KEY))
    assert_matches_sql(
        run_stream(UpsertTable(spark, output, KEY)),
        odd_folder,
        assembly_sql.CLUB_COUNTS,
    )


def test_streaming_export_matches_batch_export(spark, small_folder):
    batch_rows = stages.produce_results(spark, small_folder).collect()
    assert_rows(streams.stream_score_persons(spark, small_folder), batch_rows)
