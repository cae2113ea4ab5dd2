"""Apply side table corrections to the saved scoring table and the exported predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cohortcast.census.features import (
    collision_suffix,
    build_side_features,
    get_source_table_names,
)
from cohortcast.census.tables import KEY, TARGET, Tables, get_schema_diff, require_keys
from cohortcast.functions.names import named
from cohortcast.learning.model import FittedModel
from cohortcast.operators.joins import update_matched
from cohortcast.plans.prepare import SCORING, dataset_path, load_dataset
from cohortcast.session import default_settings, run_concurrently
from cohortcast.sources.export import read_predictions, write_predictions
from cohortcast.sources.parquet import save_table, stage_table
from cohortcast.sources.replacement import StagedOverwrite
from cohortcast.sources.scratch import new_scratch_path
from cohortcast.sources.sizing import get_wide_join_conf


def apply_corrections(
    spark: SparkSession,
    dataset_folder: str,
    model_path: str,
    export_path: str,
    tables: Tables,
    side_table: str,
) -> DataFrame:
    """Upsert each person's side table record from ``tables[side_table]`` and rescore the affected persons.

    Reads only that entry of ``tables``, plus the job hierarchy for job tables. Nulls overwrite existing values,
    unknown persons are ignored and duplicate keys fail the job. The model is never refitted. The new table and export
    are staged next to the existing ones and committed only after both writes succeed. The job is idempotent, and
    rerunning it completes an interrupted update.

    Returns one row per cohort member in the batch: whether any predictor ``changed``, and the ``prediction``.
    """
    require_keys(tables, get_source_table_names(side_table))
    staged_table, staged_export = (
        StagedOverwrite(spark, path)
        for path in (dataset_path(dataset_folder, SCORING), export_path)
    )
    model = FittedModel.load(spark, model_path)
    scoring_df = load_dataset(spark, dataset_folder, SCORING)

    # Only the saved schema shows whether a new column was suffixed to avoid a name collision with another source.
    suffixed_names = {
        name: name + collision_suffix(side_table)
        for name in get_schema_diff(tables, side_table).new
    }
    renames = {
        name: suffixed
        for name, suffixed in suffixed_names.items()
        if suffixed in scoring_df.columns
    }
    updates_df = build_side_features(tables, side_table).withColumnsRenamed(renames)
    update_cols = [
        named(name)
        for name in updates_df.columns
        if name != KEY and name in scoring_df.columns
    ]
    updates_df = updates_df.select(KEY, *update_cols)
    affected_df = scoring_df.join(updates_df, KEY, "left_semi").withColumn(
        "_before", struct(*update_cols)
    )
    rescored_df = model.score(update_matched(affected_df, updates_df, KEY))
    has_changed = ~struct(*update_cols).eqNullSafe(col("_before"))
    rescored_df = rescored_df.select(KEY, has_changed.alias("changed"), "prediction")

    with default_settings(spark, get_wide_join_conf(scoring_df)):
        result_df = stage_table(rescored_df, new_scratch_path(spark, "corrected"))
        export_df = read_predictions(spark, export_path, KEY, TARGET).withColumnRenamed(
            TARGET, "prediction"
        )
        updated_export_df = update_matched(export_df, result_df.drop("changed"), KEY)
        run_concurrently(
            spark,
            lambda: save_table(
                update_matched(scoring_df, updates_df, KEY), staged_table.draft
            ),
            lambda: write_predictions(
                updated_export_df, KEY, TARGET, staged_export.draft
            ),
        )
    staged_table.commit()
    staged_export.commit()
    return result_df
