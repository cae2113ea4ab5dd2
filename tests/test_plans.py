"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from cohortcast.census.features import (
    PREDICTORS,
    PROBLEM,
    build_labeled_features,
    build_person_features,
)
from cohortcast.census.tables import COHORTS, KEY, SIDE_TABLES, SourceTables
from cohortcast.learning.regressors import Tree
from cohortcast.learning.training import fit_model
from cohortcast.plans.prepare import assemble_cohorts
from cohortcast.queries import assembly, drift, preprocessing, quality, sampling
from cohortcast.session import default_settings
from cohortcast.sources.parquet import stage_table
from cohortcast.streaming.standing import build_static_feature_join
from tests.comparing import executed_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so Spark plans queries as it would for large tables."""
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def tables(spark, small_folder):
    return SourceTables(spark, small_folder)


def get_shuffle_keys(df):
    """Return the partitioning key of each shuffle, excluding shuffles under a broadcast exchange."""
    keys, broadcast_depth = [], None
    for line in executed_plan(df).splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        if broadcast_depth is None or depth <= broadcast_depth:
            broadcast_depth = depth if node.startswith("BroadcastExchange") else None
            keys += re.findall(r"^Exchange (?:hashpartitioning\()?(\w+)", node)
    return keys


def test_assembly_shuffles_each_person_table_once_by_primary_key_only(tables):
    assert get_shuffle_keys(build_labeled_features(tables)) == [KEY] * (
        1 + len(SIDE_TABLES)
    )


def test_preparation_shuffles_each_side_table_once_for_both_cohorts(tables):
    assert get_shuffle_keys(assemble_cohorts(tables, list(COHORTS))) == [KEY] * (
        1 + len(SIDE_TABLES)
    )


def test_stream_static_join_shuffles_only_the_micro_batch(spark, tables):
    assert get_shuffle_keys(
        build_static_feature_join(tables, PREDICTORS)(tables["scoring_persons"])
    ) == [KEY]
    assert spark.catalog.listTables() == []


def test_permutation_plan_stays_small_with_many_shuffle_partitions(spark, small_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    plan = executed_plan(sampling.permute_column(session, small_folder))
    assert len(plan) < 10_000 and len(re.findall(r"Exchange ", plan)) == 3


@pytest.mark.parametrize(
    "query", [drift.split_feature_densities, drift.cohort_feature_densities]
)
def test_density_results_do_not_recompute_feature_assembly(spark, small_folder, query):
    assert query(spark, small_folder).inputFiles() == []


def test_reads_only_tables_needed_for_requested_predictors(tables):
    paths = build_labeled_features(tables, ["age_2020", "has_pension"]).inputFiles()
    assert sorted(path.rsplit("/", 1)[1] for path in paths) == [
        "learn_persons.parquet",
        "retired_pensions.parquet",
    ]


def test_small_cohort_semi_joins_side_tables_before_shuffle(tables):
    df = build_person_features(
        tables["scoring_persons"].where("age_2020 IN (40, 70)"), tables, n_persons=100
    )
    assert len(re.findall(r"BroadcastHashJoin .* LeftSemi", executed_plan(df))) == len(
        SIDE_TABLES
    )


@pytest.mark.parametrize(
    "query",
    [
        sampling.holdout_split,
        sampling.assign_folds,
        sampling.sample_exact,
        assembly.attach_geography,
    ],
)
def test_sampling_and_lookups_do_not_shuffle_person_rows(spark, small_folder, query):
    assert get_shuffle_keys(query(spark, small_folder)) == []


def test_scoring_prunes_unused_predictors_and_does_not_shuffle(tables, tmp_path):
    features = stage_table(build_labeled_features(tables), str(tmp_path / "features"))
    model = fit_model(features, PROBLEM, Tree(max_depth=1))
    scored = model.score(features).select(KEY, "prediction")
    assert "ReadSchema: struct<primary_key:string,age_2020:bigint>" in executed_plan(
        scored
    )
    assert get_shuffle_keys(scored) == []


@pytest.mark.parametrize(
    "query",
    [
        sampling.permute_column,
        quality.find_source_conflicts,
        quality.unmatched_codes,
        preprocessing.one_hot_vocabulary,
        preprocessing.design_matrix,
        drift.cohort_category_drift,
    ],
)
def test_large_results_stay_distributed_and_in_the_jvm(spark, small_folder, query):
    plan = executed_plan(query(spark, small_folder))
    assert not re.search(
        "SinglePartition|CartesianProduct|BroadcastNestedLoopJoin|Python|InPandas", plan
    )


def test_category_drift_assembles_cohorts_once(spark, small_folder):
    plan = executed_plan(drift.cohort_category_drift(spark, small_folder))
    assert len(re.findall(r"Generate posexplode", plan)) == 1
