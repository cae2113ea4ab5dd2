"""Build and save the train, holdout and scoring datasets from the source tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when, xxhash64

from cohortcast.census.features import available_predictors, build_person_features
from cohortcast.census.tables import (
    COHORTS,
    KEY,
    TARGET,
    UNIQUE_TABLES,
    SourceTables,
    get_schema_diff,
    require_keys,
)
from cohortcast.errors import DataCheckError, MissingInputError
from cohortcast.functions.names import named
from cohortcast.operators.checks import Check, build_check_report, require_checks
from cohortcast.operators.key_hashes import counts_if_distinct
from cohortcast.operators.reshape import tagged_union
from cohortcast.operators.sampling import (
    HOLDOUT,
    SEED,
    TRAIN,
    holdout_label,
    holdout_size,
)
from cohortcast.session import cached, default_settings, run_concurrently
from cohortcast.sources import files
from cohortcast.sources.parquet import save_partitioned_table, save_table
from cohortcast.sources.sizing import get_wide_join_conf

log = logging.getLogger(__name__)

SCORING = "scoring"
DATASETS = (TRAIN, HOLDOUT, SCORING)
_LABELED = "labeled"
_MANIFEST = "datasets.json"
_COHORT = "_cohort"


def prepare(
    spark: SparkSession,
    source_folder: str,
    dataset_folder: str,
    seed: int = SEED,
    with_scoring: bool = True,
) -> DataFrame:
    """Assemble the predictors, hold out 20% of the labeled persons, then save and validate the datasets.

    Existing datasets are overwritten only after the sources pass validation. If ``with_scoring`` is false,
    the unlabeled cohort is neither read nor saved. Returns the check report for the new datasets.

    New source columns become predictors and missing ones are skipped; both are recorded in ``datasets.json``.
    """
    tables = SourceTables(spark, source_folder)
    declared_tables = SourceTables(spark, source_folder)
    cohorts, dataset_names = (
        (tuple(COHORTS), DATASETS) if with_scoring else (("learn",), (TRAIN, HOLDOUT))
    )
    keyed_tables = [*(COHORTS[cohort] for cohort in cohorts), *UNIQUE_TABLES]
    _, source_counts, split_label = run_concurrently(
        spark,
        lambda: tables.inspect([*keyed_tables, "sport_memberships"]),
        lambda: require_keys(declared_tables, keyed_tables),
        lambda: holdout_label(declared_tables["learn_persons"], KEY, seed=seed),
    )
    features_df = assemble_cohorts(tables, cohorts)

    def save_labeled() -> None:
        labeled_df = (
            features_df.filter(col(_COHORT) == "learn")
            .drop(_COHORT)
            .withColumn("dataset", split_label)
        )
        save_partitioned_table(
            labeled_df,
            files.join(dataset_folder, _LABELED),
            "dataset",
            (TRAIN, HOLDOUT),
        )

    def save_scoring() -> None:
        scoring_df = features_df.filter(col(_COHORT) == "scoring").drop(_COHORT, TARGET)
        save_table(scoring_df, dataset_path(dataset_folder, SCORING))

    manifest_path = files.join(dataset_folder, _MANIFEST)
    files.write_json_record(spark, manifest_path, {})
    large_input_conf = get_wide_join_conf(features_df)
    with default_settings(spark, large_input_conf):
        if not with_scoring:
            save_labeled()
        elif large_input_conf:
            # Rereading the narrow side tables for each cohort is cheaper than caching the wide feature table.
            run_concurrently(spark, save_labeled, save_scoring)
        else:
            with cached(features_df, disk_only=True):
                run_concurrently(spark, save_labeled, save_scoring)
    checks = _build_dataset_checks(spark, dataset_folder, dataset_names, source_counts)
    # Cohort overlap is suspicious but invalidates neither dataset, so it only triggers a warning.
    require_checks(check for check in checks if check.name != "cohort_overlap")
    if not all(check.ok for check in checks):
        log.warning("Some persons are in both cohorts")
    schema_changes = {
        name: change._asdict()
        for name, change in sorted(tables.changes.items())
        if any(change)
    }
    files.write_json_record(
        spark,
        manifest_path,
        {"datasets": list(dataset_names), "column_changes": schema_changes},
    )
    return build_check_report(spark, checks)


def assemble_cohorts(tables: SourceTables, cohorts: Sequence[str]) -> DataFrame:
    """Union ``cohorts`` and build their available predictors, joining each side table only once."""
    cohort_dfs = {cohort: tables[COHORTS[cohort]] for cohort in cohorts}
    if "scoring" in cohort_dfs:
        labeled_diff, scoring_diff = (
            get_schema_diff(tables, name) for name in COHORTS.values()
        )
        missing_cols = (set(labeled_diff.new) - set(scoring_diff.new)) | (
            set(scoring_diff.absent) - set(labeled_diff.absent)
        )
        if missing_cols:
            raise DataCheckError(
                f"scoring_persons lacks the labeled cohort's column(s) {', '.join(sorted(missing_cols))}"
            )
        # Types are inferred per cohort. The labeled cohort's take precedence because models are trained on them.
        labeled_types = [
            (name, dtype)
            for name, dtype in cohort_dfs["learn"].dtypes
            if name != TARGET
        ]
        scoring_types = dict(cohort_dfs["scoring"].dtypes)
        cohort_dfs["scoring"] = cohort_dfs["scoring"].select(
            [
                (
                    named(name).cast(dtype)
                    if "string" in (dtype, scoring_types[name])
                    else named(name)
                )
                for name, dtype in labeled_types
            ]
        )
    return build_person_features(
        tagged_union(cohort_dfs, _COHORT), tables, available_predictors(tables)
    )


def dataset_path(dataset_folder: str, name: str) -> str:
    """Return a dataset's path. Train and holdout are partitions of the labeled table, so one pass writes both."""
    return files.join(
        dataset_folder, SCORING if name == SCORING else f"{_LABELED}/dataset={name}"
    )


def list_saved_datasets(spark: SparkSession, dataset_folder: str) -> list[str]:
    """List the datasets from the last prepare run that still exist; empty if it was interrupted or failed validation."""
    dataset_names = (
        files.read_json_record(spark, files.join(dataset_folder, _MANIFEST)) or {}
    ).get("datasets", [])
    return [
        name
        for name in dataset_names
        if files.exists(spark, dataset_path(dataset_folder, name))
    ]


def load_dataset(spark: SparkSession, dataset_folder: str, name: str) -> DataFrame:
    if name not in list_saved_datasets(spark, dataset_folder):
        raise MissingInputError(
            f"{dataset_folder} holds no finished {name} table; run the prepare stage first."
        )
    return spark.read.parquet(dataset_path(dataset_folder, name))


def check_saved_datasets(
    spark: SparkSession, source_folder: str, dataset_folder: str, strict: bool = False
) -> DataFrame:
    """Validate saved datasets against their sources. If ``strict`` is true, raise when a check fails."""
    tables = SourceTables(spark, source_folder)
    checks = _build_dataset_checks(
        spark,
        dataset_folder,
        DATASETS,
        {name: tables[name].count() for name in COHORTS.values()},
    )
    if strict:
        require_checks(checks)
    return build_check_report(spark, checks)


def _build_dataset_checks(
    spark: SparkSession,
    dataset_folder: str,
    dataset_names: Sequence[str],
    source_counts: Mapping[str, int],
) -> list[Check]:
    """Build checks that row counts match, keys are unique, datasets are disjoint and only labeled ones have the target."""
    saved_dfs = {
        name: spark.read.parquet(dataset_path(dataset_folder, name))
        for name in dataset_names
    }
    keys_df = tagged_union(
        {name: df.select(KEY) for name, df in saved_dfs.items()}, "dataset"
    )
    key_counts_df = keys_df.groupBy(KEY).agg(
        *[count_if(col("dataset") == name).alias(name) for name in DATASETS]
    )
    train, holdout, scoring = map(col, DATASETS)
    n_labeled = source_counts["learn_persons"]
    check_specs = {
        "labeled_rows": (F.sum(train + holdout), n_labeled),
        "holdout_rows": (F.sum(holdout), holdout_size(n_labeled)),
        "scoring_rows": (F.sum(scoring), source_counts.get("scoring_persons", 0)),
        "split_overlap": (count_if((train > 0) & (holdout > 0)), 0),
        "cohort_overlap": (count_if((scoring > 0) & (train + holdout > 0)), 0),
        "repeated_keys": (
            F.sum(
                sum(
                    greatest(n_rows - 1, lit(0)) for n_rows in (train, holdout, scoring)
                )
            ),
            0,
        ),
    }
    dataset_index = (
        when(col("dataset") == TRAIN, 0).when(col("dataset") == HOLDOUT, 1).otherwise(2)
    )
    if sizes := counts_if_distinct(
        keys_df, xxhash64(KEY), dataset_index, len(DATASETS)
    ):
        n_train, n_holdout, n_scoring = sizes
        row_counts = {
            "labeled_rows": n_train + n_holdout,
            "holdout_rows": n_holdout,
            "scoring_rows": n_scoring,
        }
        actual = dict.fromkeys(check_specs, 0) | row_counts
    else:
        actual = key_counts_df.agg(
            *[agg_expr.alias(name) for name, (agg_expr, _) in check_specs.items()]
        ).first()
    datasets_with_target = {
        name for name, df in saved_dfs.items() if TARGET in df.columns
    }
    return [
        *(
            Check(name, actual[name] or 0, expected)
            for name, (_, expected) in check_specs.items()
        ),
        Check("label_in_labeled", int(datasets_with_target >= {TRAIN, HOLDOUT}), 1),
        Check("label_in_scoring", int(SCORING in datasets_with_target), 0),
    ]
