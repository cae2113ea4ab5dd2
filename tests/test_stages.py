import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortcast.census.tables import KEY, SIDE_TABLES, SourceTables
from cohortcast.errors import DataCheckError, MissingInputError
from cohortcast.plans.late_records import merge_late_table, save_labeled_features
from cohortcast.plans.prepare import prepare
from cohortcast.queries import assembly_sql, sampling, stages
from cohortcast.sources.versioned import VersionedTable
from tests.comparing import assert_matches_sql, assert_rows, run_sql
from tests.odd_census import make_edge_case_census, write_census

REPORTS = {
    "summary",
    "metrics",
    "residual_summary",
    "worst_predictions",
    "worst_numeric_contrast",
    "worst_category_modes",
    "residual_histogram",
    "prediction_histograms",
    "fit_grid",
    "residual_grid",
    "target_drift",
    "feature_densities",
    "permutation_importance",
    "export_check",
    "export_findings",
    "watched_predictors",
}


class SimulatedInterrupt(Exception):
    pass


def raise_interrupt(*_):
    raise SimulatedInterrupt


def get_file_mtimes(*folders):
    return {
        path: path.stat().st_mtime_ns
        for folder in folders
        for path in Path(folder).rglob("*")
    }


def test_prepared_datasets_contain_all_persons_in_expected_split(spark, folder):
    prepared_df = stages.prepare_datasets(spark, folder)
    assert_matches_sql(
        prepared_df.drop("dataset"), folder, assembly_sql.COHORT_FEATURES
    )
    labeled_df = prepared_df.where("cohort = 'learn'").select(KEY, "target", "dataset")
    assert_rows(labeled_df, sampling.holdout_split(spark, folder).collect())


def test_prepare_rejects_target_leakage_and_missing_column_or_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="learn_persons"):
        prepare(spark, str(tmp_path), str(tmp_path / "out"))
    folder = write_census(tmp_path, make_edge_case_census())
    labeled_table = pq.read_table(tmp_path / "learn_persons.parquet")
    for scoring_table, error in [
        (labeled_table, "has a target"),
        (labeled_table.drop(["target", "sex"]), "lacks .* sex"),
    ]:
        pq.write_table(scoring_table, tmp_path / "scoring_persons.parquet")
        with pytest.raises(DataCheckError, match=error):
            prepare(spark, folder, str(tmp_path / "out"))


@pytest.mark.parametrize("late", SIDE_TABLES)
def test_late_table_merge_matches_full_feature_assembly(
    spark, tmp_path, odd_folder, late
):
    tables = SourceTables(spark, odd_folder)
    feature_table = VersionedTable(spark, str(tmp_path))
    save_labeled_features(
        {name: tables[name] for name in tables if name != late},
        feature_table,
        awaited=[late],
    )
    for _ in range(2):
        merged_df = merge_late_table(
            feature_table, {name: tables[name] for name in (late, "job_desc_map")}, late
        )
        assert_matches_sql(merged_df, odd_folder, assembly_sql.LABELED_FEATURES)


def test_late_table_merge_rejects_duplicate_keys(spark, tmp_path, odd_folder):
    tables = SourceTables(spark, odd_folder)
    feature_table = VersionedTable(spark, str(tmp_path))
    save_labeled_features(tables, feature_table)
    with pytest.raises(DataCheckError, match="emp_types"):
        merge_late_table(
            feature_table,
            {"emp_types": tables["emp_types"].union(tables["emp_types"])},
            "emp_types",
        )
    assert feature_table.versions() == [0]


def test_model_selection_applies_cv_noise_threshold(spark, medium_folder):
    [(n_train, stddev)] = run_sql(
        medium_folder, "SELECT count(*) * 4 // 5, stddev_pop(target) FROM learn_persons"
    )[1]
    tree, boosting, forest = sorted(
        stages.build_and_select_model(spark, medium_folder).collect()
    )
    for row, n_folds in ((tree, 3), (boosting, 5), (forest, 5)):
        assert (row.n_train, row.n_folds, len(row.fold_rmse)) == (
            n_train,
            n_folds,
            n_folds,
        )
        assert 0 < row.cv_rmse < 0.75 * stddev and row.threshold == max(
            0.005, forest.cv_std, boosting.cv_std
        )
    boosting_wins = boosting.cv_rmse + boosting.threshold < forest.cv_rmse
    assert (tree.selected, boosting.selected, forest.selected) == (
        False,
        boosting_wins,
        not boosting_wins,
    )


def test_exported_predictions_correlate_with_mean_target_by_age(spark, medium_folder):
    predictions = dict(stages.produce_results(spark, medium_folder).collect())
    age_means_sql = (
        "SELECT age_2020, avg(target) AS mean FROM learn_persons GROUP BY ALL"
    )
    per_person_sql = f"SELECT primary_key, mean FROM scoring_persons LEFT JOIN ({age_means_sql}) USING (age_2020)"
    persons = run_sql(medium_folder, per_person_sql)[1]
    assert predictions.keys() == dict(persons).keys()
    assert (
        np.corrcoef(
            [(predictions[key], mean) for key, mean in persons if mean is not None],
            rowvar=False,
        )[0, 1]
        > 0.6
    )


def test_model_diagnostics_match_standalone_analyses(spark, medium_folder):
    summary = stages.diagnose_model(spark, medium_folder).first()
    assert summary.rmse**2 == pytest.approx(
        summary.mean_error**2 + summary.std_error**2
    )
    assert (
        summary.error_low
        < 0
        < summary.median_abs_error
        < summary.mae
        < summary.rmse
        < summary.max_abs_error
    )
    assert summary.r2 >= 0.5 and summary.top_feature == "age_2020" and summary.file_ok

    metrics = (summary.n_holdout, summary.rmse, summary.mae, summary.r2)
    assert_rows(
        stages.evaluate_holdout(spark, medium_folder).select(
            "n_holdout", "rmse", "mae", "r2"
        ),
        [metrics],
    )
    segments = stages.holdout_metrics_by_segment(spark, medium_folder).groupBy(
        "feature"
    )
    pooled_df = segments.agg(
        F.sum("n_rows"), expr("sqrt(sum(mse * n_rows) / sum(n_rows))")
    ).drop("feature")
    assert_rows(pooled_df, [metrics[:2]] * 29)
    importance = (
        stages.permutation_importance(spark, medium_folder)
        .orderBy("rank_rmse")
        .collect()
    )
    assert_rows([row[1:5] for row in importance], [metrics] * 43)
    assert sorted(row.rank_mae for row in importance) == list(range(1, 44))
    top_features = stages.top_features_sampled(spark, medium_folder).collect()
    assert [row.feature for row in top_features] == [
        row.feature for row in importance[:20]
    ]
