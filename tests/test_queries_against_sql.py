"""Compare every query expressible in SQL with its reference SQL, on realistic and edge-case data."""

import pytest

from cohortcast.queries import (
    assembly,
    assembly_sql,
    drift,
    drift_sql,
    preprocessing,
    preprocessing_sql,
    quality,
    quality_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    assembly.assemble_labeled_features: assembly_sql.LABELED_FEATURES,
    assembly.assemble_reconciled_features: assembly_sql.RECONCILED_FEATURES,
    assembly.count_sport_clubs: assembly_sql.CLUB_COUNTS,
    assembly.flatten_geography: assembly_sql.FLAT_GEOGRAPHY,
    assembly.attach_geography: assembly_sql.PERSON_GEOGRAPHY,
    assembly.join_current_and_retired_jobs: assembly_sql.CURRENT_AND_RETIRED_JOBS,
    assembly.rollup_job_codes: assembly_sql.JOB_GROUPS,
    assembly.presence_flags: assembly_sql.PRESENCE_FLAGS,
    quality.check_source_keys: quality_sql.KEY_REPORT,
    quality.check_null_cells: quality_sql.MISSING_CELLS,
    quality.audit_joins: quality_sql.LINK_AUDIT,
    quality.unmatched_codes: quality_sql.UNMATCHED_CODES,
    quality.missing_value_kinds: quality_sql.MISSING_VALUE_KINDS,
    quality.find_source_conflicts: quality_sql.SOURCE_CONFLICTS,
    quality.resolve_source_conflicts: quality_sql.RESOLVED_EMPLOYMENT,
    quality.code_cardinality_reduction: quality_sql.CODE_REDUCTION,
    preprocessing.feature_roles: preprocessing_sql.FEATURE_ROLES,
    preprocessing.project_features: preprocessing_sql.PROJECTED_FEATURES,
    preprocessing.fit_fill_values: preprocessing_sql.FILL_VALUES,
    preprocessing.impute_median: preprocessing_sql.FILLED_NUMBERS,
    preprocessing.impute_mode: preprocessing_sql.FILLED_CATEGORIES,
    preprocessing.one_hot_vocabulary: preprocessing_sql.ONE_HOT_VOCABULARY,
    preprocessing.design_matrix: preprocessing_sql.DESIGN_MATRIX,
    preprocessing.top_variance_features: preprocessing_sql.TOP_VARIANCE_FEATURES,
    preprocessing.low_cardinality_features: preprocessing_sql.LOW_CARDINALITY_FEATURES,
    drift.unseen_categories: drift_sql.UNSEEN_CATEGORIES,
    drift.cohort_feature_densities: drift_sql.COHORT_DENSITIES,
    drift.cohort_numeric_drift: drift_sql.NUMERIC_DRIFT,
    drift.cohort_category_drift: drift_sql.CATEGORY_DRIFT,
    stages.check_cohorts: stages_sql.DATASET_CHECKS,
    streams.stream_club_counts: assembly_sql.CLUB_COUNTS,
    streams.stream_assemble_features: assembly_sql.SCORING_FEATURES,
    streams.stream_drift_monitor: streams_sql.COUNTS_IN_LABELED_BINS,
    streams.stream_intake_checks: streams_sql.INTAKE_CHECKS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, REFERENCE_SQL_BY_QUERY[query])
