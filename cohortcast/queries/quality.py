"""Data quality checks and audits of the source tables. By default they report issues without raising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.census import audits, conflicts
from cohortcast.census.tables import (
    COHORTS,
    KEY,
    RECORD_TABLES,
    SCHEMAS,
    SIDE_TABLES,
    UNIQUE_TABLES,
    SourceTables,
    union_cohorts,
    get_keyed_tables,
)
from cohortcast.operators import audit, checks, profiles


def check_source_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report null and duplicate keys per table. If ``strict``, raise on any outside the memberships table."""
    tables = SourceTables(spark, folder)
    if strict:
        unique_key_tables = get_keyed_tables(
            tables, [*COHORTS.values(), *UNIQUE_TABLES]
        )
        checks.require_unique_keys(unique_key_tables, not_null=unique_key_tables)
    return checks.key_report(get_keyed_tables(tables, SCHEMAS))


def check_null_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values in each source column."""
    return checks.missing_cell_report(SourceTables(spark, folder))


def audit_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Report each join's cardinality and coverage, and whether it preserves the row count."""
    return audits.audit_join_cardinality(SourceTables(spark, folder))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find city and job codes missing from the lookup tables, flagging those that lost a leading zero."""
    return audits.find_unmatched_codes(SourceTables(spark, folder))


def missing_value_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Count persons with no record, a missing value or a known value, per cohort and side-table column."""
    tables = SourceTables(spark, folder)
    cohorts = {cohort: tables[name] for cohort, name in COHORTS.items()}
    counts_df = audit.classify_missing_values(
        cohorts, KEY, {name: tables[name] for name in RECORD_TABLES}
    )
    return counts_df.withColumnRenamed("group", "cohort")


def find_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting source records, returning one row per person and conflict."""
    tables = SourceTables(spark, folder)
    return conflicts.find_conflicts(union_cohorts(tables), tables).select(
        "cohort", KEY, "conflict"
    )


def resolve_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's employment data, resolving conflicts in favor of the more reliable source."""
    tables = SourceTables(spark, folder)
    return conflicts.resolve_conflicts(
        union_cohorts(tables).select("cohort", KEY, "activity_type"), tables
    )


def code_cardinality_reduction(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cardinality reduction from rolling up city and job codes, and how many persons are left unmapped."""
    return audits.cardinality_reduction_report(SourceTables(spark, folder))


def approx_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of the person tables' string columns, to find those with too many values to encode."""
    tables = SourceTables(spark, folder)
    return profiles.approximate_text_profile(
        {name: tables[name] for name in (*COHORTS.values(), *SIDE_TABLES)}
    )
