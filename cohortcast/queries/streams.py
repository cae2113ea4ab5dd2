"""Streaming queries that process all available input and then terminate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.census.tables import KEY, TARGET, SourceTables
from cohortcast.learning.regressors import Settings, Tree
from cohortcast.queries.prerequisites import (
    prepare_and_save_datasets,
    fit_and_save_model,
)
from cohortcast.sources.export import read_predictions
from cohortcast.sources.scratch import new_scratch_path
from cohortcast.sources.versioned import UpsertTable, VersionedTable
from cohortcast.streaming import features, monitors
from cohortcast.streaming.runner import read_source_stream


def stream_club_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all membership rows and return the saved club counts."""
    table = UpsertTable(spark, new_scratch_path(spark, "club-counts"), KEY)
    features.start_club_counts(
        read_source_stream(spark, folder, "sport_memberships"), table
    ).awaitTermination()
    table.compact()
    return table.read()


def stream_assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the scoring cohort through feature assembly and return the saved feature table."""
    output_path = new_scratch_path(spark, "features")
    persons_df = read_source_stream(spark, folder, "scoring_persons")
    features.start_feature_assembly(
        persons_df, SourceTables(spark, folder), output_path
    ).awaitTermination()
    return features.read_assembled(spark, output_path)


def stream_score_persons(
    spark: SparkSession, folder: str, settings: Settings = Tree()
) -> DataFrame:
    """Stream the scoring cohort through a saved model and return the exported predictions."""
    model_path = fit_and_save_model(
        spark, prepare_and_save_datasets(spark, folder, with_scoring=False), settings
    )
    export_path = new_scratch_path(spark, "predictions")
    persons_df = read_source_stream(spark, folder, "scoring_persons")
    features.start_scoring(
        persons_df, SourceTables(spark, folder), model_path, export_path
    ).awaitTermination()
    return read_predictions(spark, export_path, KEY, TARGET)


def stream_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the scoring cohort and return histograms of the key predictors, using the labeled cohort's bins."""
    table = VersionedTable(spark, new_scratch_path(spark, "drift"))
    persons_df = read_source_stream(spark, folder, "scoring_persons")
    monitors.start_drift_monitor(
        persons_df, SourceTables(spark, folder), table
    ).awaitTermination()
    return table.read().select("feature", "bin", "n_learn", "n_scoring")


def stream_intake_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the scoring cohort and return the cumulative results of the five ingestion checks."""
    table = VersionedTable(spark, new_scratch_path(spark, "intake"))
    persons_df = read_source_stream(spark, folder, "scoring_persons")
    monitors.start_intake_checks(
        persons_df, SourceTables(spark, folder), table
    ).awaitTermination()
    return table.read()
