"""Streaming queries that incrementally update club counts, predictors and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortcast.census.features import count_club_memberships, available_predictors
from cohortcast.census.tables import KEY, TARGET, UNIQUE_TABLES, Tables, require_keys
from cohortcast.learning.model import FittedModel
from cohortcast.session import default_settings
from cohortcast.sources.export import write_predictions
from cohortcast.sources.parquet import save_table
from cohortcast.sources.versioned import UpsertTable
from cohortcast.streaming import runner
from cohortcast.streaming.standing import build_static_feature_join


def start_club_counts(
    memberships: DataFrame, table: UpsertTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the running club count of every person whose memberships changed. Late data is never dropped."""
    handler = runner.skip_committed_batches(table.upsert, table.latest)
    with default_settings(memberships.sparkSession, runner.ROCKSDB_STATE_CONF):
        return runner.start(
            count_club_memberships(memberships),
            handler,
            table.folder,
            interval,
            output_mode="update",
        )


def start_feature_assembly(
    persons: DataFrame, tables: Tables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Build predictors for incoming persons from the static ``tables`` and append them to the table in ``folder``."""
    require_keys(tables, UNIQUE_TABLES)
    join_features = build_static_feature_join(tables, available_predictors(tables))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        save_table(join_features(batch_df), runner.batch_folder(folder, batch_id))

    return runner.start(persons, append_batch, folder, interval)


def read_assembled(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feature table written by :func:`start_feature_assembly`."""
    return spark.read.parquet(folder).drop("batch")


def start_scoring(
    persons: DataFrame,
    tables: Tables,
    model_path: str,
    export_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming persons with the saved model and append the predictions to the CSV export."""
    require_keys(tables, UNIQUE_TABLES)
    model = FittedModel.load(persons.sparkSession, model_path)
    join_features = build_static_feature_join(tables, model.used_predictors)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_predictions(
            model.score(join_features(batch_df)),
            KEY,
            TARGET,
            runner.batch_folder(export_path, batch_id),
        )

    return runner.start(persons, append_batch, export_path, interval)
