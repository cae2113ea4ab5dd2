import pytest

from cohortcast.census.tables import COHORTS, SIDE_TABLES
from cohortcast.errors import DataCheckError
from cohortcast.operators import audit, checks
from cohortcast.operators.checks import KeyedTable
from cohortcast.queries import assembly, quality, quality_sql, streams
from tests.comparing import assert_matches_sql, assert_rows, run_sql
from tests.odd_census import make_edge_case_census, write_census


def test_key_report_treats_all_nulls_as_one_key_and_reports_empty_tables(spark):
    keys_df = spark.createDataFrame(
        [("1",), ("01",), ("1",), (None,), (None,), (None,)], "k string"
    )
    report_df = checks.key_report(
        {"dirty": KeyedTable(keys_df, "k"), "empty": KeyedTable(keys_df.limit(0), "k")}
    )
    assert_rows(
        report_df, [("dirty", "k", 6, 3, 3, 3, False), ("empty", "k", 0, 0, 0, 0, True)]
    )


def test_require_disjoint_raises_on_overlapping_keys(spark):
    checks.require_disjoint(
        spark.range(5).union(spark.range(5)), spark.range(5, 9), "id"
    )
    with pytest.raises(DataCheckError, match="is 1, expected 0"):
        checks.require_disjoint(spark.range(5), spark.range(4, 9), "id")


def test_join_audit_counts_many_to_many_join_without_materializing_it(spark):
    left_df = spark.range(200_000).selectExpr("IF(id < 199999, 'hot', NULL)")
    right_df = spark.range(100_001).selectExpr("IF(id < 100000, 'hot', 'unused')")
    report_df = audit.audit_joins({"l": left_df, "r": right_df}, [("l", "r")])
    assert_rows(
        report_df,
        [("l", "r", 200_000, 199_999, 1, 199_999 * 100_000 + 1, False, "m:m")],
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (assembly.assemble_labeled_features, "learn_persons"),
        (assembly.assemble_labeled_features, "retired_pensions"),
        (assembly.assemble_labeled_features, "job_desc_map"),
        (assembly.join_current_and_retired_jobs, "retired_jobs"),
        (assembly.flatten_geography, "departments"),
        (assembly.attach_geography, "city_pop"),
        (assembly.rollup_job_codes, "job_desc_map"),
        (streams.stream_assemble_features, "emp_types"),
        (
            lambda spark, folder: quality.check_source_keys(spark, folder, strict=True),
            "scoring_persons",
        ),
    ],
)
def test_duplicate_source_key_raises_error_with_table_name(
    spark, tmp_path, query, table
):
    census = make_edge_case_census()
    census[table].append(census[table][-1])
    with pytest.raises(DataCheckError, match=table):
        query(spark, write_census(tmp_path, census))


def test_strict_key_check_allows_duplicate_memberships(spark, odd_folder):
    failed_df = quality.check_source_keys(spark, odd_folder, strict=True).filter(
        "NOT ok"
    )
    assert [row.table_name for row in failed_df.collect()] == ["sport_memberships"]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (quality.check_source_keys, quality_sql.KEY_REPORT),
        (quality.check_null_cells, quality_sql.MISSING_CELLS),
        (quality.audit_joins, quality_sql.LINK_AUDIT),
        (quality.missing_value_kinds, quality_sql.MISSING_VALUE_KINDS),
        (quality.code_cardinality_reduction, quality_sql.CODE_REDUCTION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_audits_report_on_empty_tables(spark, tmp_path, query, sql):
    folder = write_census(tmp_path, dict.fromkeys(make_edge_case_census(), []))
    assert_matches_sql(query(spark, folder), folder, sql)


def test_approximate_category_counts_are_within_tolerance(spark, folder):
    estimates = quality.approx_category_counts(spark, folder).collect()
    assert {row.table_name for row in estimates} == {*COHORTS.values(), *SIDE_TABLES}
    count_queries = [
        f"SELECT {i}, count({row[1]}), count(DISTINCT {row[1]}) FROM {row[0]}"
        for i, row in enumerate(estimates)
    ]
    for index, n_values, n_distinct in run_sql(
        folder, " UNION ALL ".join(count_queries)
    )[1]:
        assert estimates[index].n_values == n_values
        assert estimates[index].n_distinct == pytest.approx(n_distinct, rel=0.03)


@pytest.mark.parametrize(
    "query",
    [assembly.assemble_labeled_features, assembly.join_current_and_retired_jobs],
)
def test_validated_join_is_not_recomputed(spark, small_folder, query):
    assert (
        "Join"
        not in query(spark, small_folder)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
