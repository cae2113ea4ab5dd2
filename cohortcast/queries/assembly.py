"""Queries for end-to-end feature assembly and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.census import conflicts, features
from cohortcast.census.tables import (
    CITY,
    GEOGRAPHY_TABLES,
    KEY,
    SCHEMAS,
    UNIQUE_TABLES,
    SourceTables,
    Tables,
    union_cohorts,
    require_keys,
)
from cohortcast.operators.checks import (
    Check,
    KeyedTable,
    require_checks,
    require_unique_keys,
)
from cohortcast.operators.columns import nan_to_null
from cohortcast.operators.joins import join_many_to_one, join_one_to_one
from cohortcast.operators.reshape import tagged_union
from cohortcast.sources.parquet import stage_table
from cohortcast.sources.scratch import new_scratch_path


def assemble_labeled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target and all 43 predictors for each labeled person. Raises on duplicate source keys."""
    tables = SourceTables(spark, folder)
    return _validate_join(
        features.build_labeled_features(tables), tables, UNIQUE_TABLES
    )


def assemble_reconciled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labeled feature table, resolving conflicting employment data using the more reliable source."""
    return conflicts.reconcile_features(assemble_labeled_features(spark, folder))


def join_current_and_retired_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each labeled person's current and last job. Colliding last-job columns get the ``_retired`` suffix."""
    tables = SourceTables(spark, folder)
    jobs_df = join_one_to_one(
        tables["learn_persons"].select(KEY), tables["current_jobs"], KEY, validate=False
    )
    jobs_df = join_one_to_one(
        jobs_df, tables["retired_jobs"], KEY, features.RETIRED_SUFFIX, validate=False
    )
    return _validate_join(
        nan_to_null(jobs_df), tables, ("current_jobs", "retired_jobs")
    )


def count_sport_clubs(spark: SparkSession, folder: str) -> DataFrame:
    """Count club memberships for each person who has at least one."""
    return features.count_club_memberships(
        SourceTables(spark, folder)["sport_memberships"]
    )


def flatten_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lookup table with one row per city, including population, department and region."""
    tables = SourceTables(spark, folder)
    require_keys(tables, GEOGRAPHY_TABLES)
    added_cols = ("community_size", "dep_from_code", "dep_name", "reg", "reg_name")
    return features.build_city_lookup(tables).select(*SCHEMAS["city_adm"], *added_cols)


def attach_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Join the home city's department, region, type and size to each person in both cohorts."""
    tables = SourceTables(spark, folder)
    require_keys(tables, GEOGRAPHY_TABLES)
    cities_df = features.build_city_lookup(tables).select(
        CITY, *features.CITY_PREDICTORS
    )
    return join_many_to_one(
        union_cohorts(tables).select("cohort", KEY, CITY),
        cities_df,
        CITY,
        validate=False,
    )


def rollup_job_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Map the detailed code of each current and former job to its job group."""
    tables = SourceTables(spark, folder)
    require_keys(tables, ["job_desc_map"])
    jobs_by_kind = {
        kind: tables[f"{kind}_jobs"].select(KEY, "job_desc")
        for kind in ("current", "retired")
    }
    return features.with_job_group(tagged_union(jobs_by_kind, "job_kind"), tables)


def presence_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which record types exist for each person in both cohorts, before imputation masks missing records."""
    tables = SourceTables(spark, folder)
    persons_df = union_cohorts(tables).select("cohort", KEY)
    return features.build_person_features(
        persons_df, tables, [*features.FLAGS, *features.COUNTS]
    )


def _validate_join(
    joined_df: DataFrame, tables: Tables, joined_tables: tuple[str, ...]
) -> DataFrame:
    """Return ``joined_df`` after checking that source keys are unique and each labeled person appears exactly once.

    The result is materialized in the shared scratch folder, so the joins run once and validation reads only the key
    column of the same rows that are returned.
    """
    n_persons = require_keys(tables, ["learn_persons", *joined_tables])["learn_persons"]
    joined_df = stage_table(
        joined_df, new_scratch_path(joined_df.sparkSession, "joined")
    )
    n_joined = require_unique_keys(
        {"the result": KeyedTable(joined_df, KEY)}, not_null=["the result"]
    )["the result"]
    require_checks([Check("joined rows", n_joined, n_persons)])
    return joined_df
