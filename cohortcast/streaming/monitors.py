"""Streaming monitors for incoming persons. Each publishes a new version of a small report table per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from cohortcast.census.features import SMALL_COHORT_THRESHOLD, KEY_PREDICTORS
from cohortcast.census.tables import CITY, KEY, Tables
from cohortcast.learning.model import FittedModel
from cohortcast.operators.histograms import bin_counts, value_ranges
from cohortcast.operators.metrics import regression_metrics
from cohortcast.operators.reshape import column_name_from_ordinal, fill_missing_rows
from cohortcast.session import (
    cached,
    default_settings,
    create_local_df,
    run_concurrently,
)
from cohortcast.sources.versioned import VersionedTable
from cohortcast.streaming import runner
from cohortcast.streaming.standing import build_static_feature_join


def start_error_monitor(
    errors: DataFrame,
    by: Sequence[str],
    table: VersionedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Track bias, RMSE and MAE per group over a stream of residuals. The state is a few sums per group."""
    metrics = regression_metrics(errors, by).select(
        *by, "n_rows", "mean_error", "rmse", "mae"
    )
    handler = runner.skip_committed_batches(table.publish, table.latest)
    return runner.start(
        metrics, handler, table.folder, interval, output_mode="complete"
    )


def start_model_monitor(
    labeled: DataFrame,
    tables: Tables,
    model_path: str,
    table: VersionedTable,
    by: Sequence[str] = ("activity_type",),
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming labeled persons with a saved model and track its errors, grouped by the predictors in ``by``."""
    model = FittedModel.load(labeled.sparkSession, model_path)
    features = build_static_feature_join(
        tables, list(dict.fromkeys([*by, *model.used_predictors]))
    )(labeled)
    return start_error_monitor(model.errors(features), by, table, interval)


def start_drift_monitor(
    persons: DataFrame,
    tables: Tables,
    table: VersionedTable,
    predictors: Sequence[str] = KEY_PREDICTORS,
    n_bins: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Track predictor histograms of incoming persons (``n_scoring``) against the labeled cohort (``n_learn``).

    Uses the labeled cohort's bins plus underflow and overflow bins. The output table stores each predictor's
    range, so the bins stay the same across restarts even if the labeled cohort changes.
    """
    join_features = build_static_feature_join(tables, predictors)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_first = table.latest() is None
        totals = (
            _build_reference_bins(
                join_features(tables["learn_persons"]), predictors, n_bins
            )
            if is_first
            else table.read()
        )
        # Safe to broadcast: one row per predictor.
        ranges = broadcast(
            totals.filter(col("bin") == 0).select("ordinal", "minimum", "maximum")
        )
        counts = fill_missing_rows(
            totals,
            bin_counts(join_features(batch_df), predictors, ranges, n_bins),
            zero=["n_rows"],
        )
        table.publish(
            counts.withColumn("n_scoring", col("n_scoring") + col("n_rows")).drop(
                "n_rows"
            ),
            batch_id,
        )

    return runner.start(
        persons,
        runner.skip_committed_batches(process_batch, table.latest),
        table.folder,
        interval,
    )


def _build_reference_bins(
    labeled: DataFrame, predictors: Sequence[str], n_bins: int
) -> DataFrame:
    with cached(labeled.select(*predictors)) as features:
        ranges = value_ranges(features, predictors).drop("n_values")
        all_bins = ranges.withColumn("bin", explode(sequence(lit(-1), lit(n_bins))))
        counts = fill_missing_rows(
            all_bins,
            bin_counts(features, predictors, broadcast(ranges), n_bins),
            ["n_rows"],
        )
        counts = create_local_df(labeled.sparkSession, counts.collect(), counts.schema)
    reference = counts.withColumns(
        {
            "feature": column_name_from_ordinal(predictors),
            "n_scoring": lit(0).cast("bigint"),
        }
    )
    return reference.withColumnRenamed("n_rows", "n_learn")


def start_intake_checks(
    persons: DataFrame,
    tables: Tables,
    table: VersionedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Count null, duplicate and already labeled keys, unknown cities and null values. No rows are rejected.

    In addition to the input rows, each micro-batch contains one marker row per previously unseen key.
    """
    markers = (
        persons.select(KEY).dropna().dropDuplicates().withColumn("is_marker", lit(True))
    )
    stream = persons.withColumn("is_marker", lit(False)).unionByName(
        markers, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            n_rows, issue_counts = _count_intake_issues(batch_df, tables)
        previous_report = [] if table.latest() is None else table.read().collect()
        n_rows += previous_report[0].n_rows if previous_report else 0
        for row in previous_report:
            issue_counts[row.check_name] += row.n_found
        report = [
            (name, n_rows, count, count == 0) for name, count in issue_counts.items()
        ]
        schema = "check_name string, n_rows bigint, n_found bigint, ok boolean"
        table.publish(create_local_df(table.spark, report, schema), batch_id)

    with default_settings(persons.sparkSession, runner.ROCKSDB_STATE_CONF):
        return runner.start(
            stream,
            runner.skip_committed_batches(process_batch, table.latest),
            table.folder,
            interval,
        )


def _count_intake_issues(
    batch_df: DataFrame, tables: Tables
) -> tuple[int, dict[str, int]]:
    is_input_row = ~col("is_marker")
    input_df = batch_df.filter(is_input_row).drop("is_marker")
    n_rows, n_new_keys, n_null_keys, n_missing = batch_df.agg(
        count_if(is_input_row),
        count_if(~is_input_row),
        count_if(col(KEY).isNull()),
        sum(count_if(is_input_row & col(name).isNull()) for name in input_df.columns),
    ).first()

    key_counts, city_counts = (
        input_df.filter(col(name).isNotNull()).groupBy(name).count()
        for name in (KEY, CITY)
    )
    labeled = tables["learn_persons"].join(
        broadcast(key_counts) if n_rows <= SMALL_COHORT_THRESHOLD else key_counts, KEY
    )
    unknown_cities = city_counts.join(tables["city_adm"], CITY, "left_anti")
    (n_labeled,), (n_unknown,) = run_concurrently(
        batch_df.sparkSession,
        labeled.agg(F.sum("count")).first,
        unknown_cities.agg(F.sum("count")).first,
    )
    return n_rows, {
        "null_keys": n_null_keys,
        "repeated_keys": n_rows - n_null_keys - n_new_keys,
        "labeled_keys": n_labeled or 0,
        "unknown_cities": n_unknown or 0,
        "missing_cells": n_missing,
    }
