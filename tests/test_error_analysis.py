from collections import Counter

import numpy as np
import pytest

from cohortcast.census import worst_persons
from cohortcast.census.tables import SourceTables
from cohortcast.operators import metrics
from cohortcast.queries import assembly_sql, drift, sampling
from tests.comparing import assert_rows, run_sql


@pytest.fixture
def errors(spark):
    rows = [
        (1, 1.0, 1.5, "a"),
        (2, 2.0, 2.0, "a"),
        (3, 3.0, 2.0, None),
        (4, 4.0, 4.5, "b"),
        (5, 5.0, 7.0, "b"),
    ]
    return metrics.add_residuals(
        spark.createDataFrame(rows, "key int, y double, guess double, g string"),
        "y",
        "guess",
    )


@pytest.fixture
def cloud(spark):
    scored_df = spark.range(5_000).selectExpr(
        "sin(id) * 3 AS target", "sin(id) * 2 + cos(id * 7) AS prediction"
    )
    return metrics.add_residuals(scored_df)


def test_error_is_prediction_minus_target(errors):
    assert_rows(
        errors.select("key", "error", "abs_error").where("key IN (3, 5)"),
        [(3, -1.0, 1.0), (5, 2.0, 2.0)],
    )


def test_metrics_summary_and_interval(errors):
    assert_rows(
        metrics.regression_metrics(errors), [(5, 0.4, 1.1, 1.1**0.5, 0.8, 2.0, 0.45)]
    )
    assert_rows(
        metrics.residual_summary(errors),
        [(5, 0.4, 0.94**0.5, 0.5, 0.8, 2.0, -0.9, 1.85)],
    )
    assert_rows(metrics.error_interval(errors), [(5, -0.9, 1.85)])
    assert_rows(metrics.error_interval(errors.where("key = 5")), [(1, 2.0, 2.0)])
    assert_rows(metrics.approximate_error_interval(errors), [(5, -1.0, 2.0, 0.5)])


def test_r2_of_a_constant_target_is_one_only_for_a_perfect_fit(errors):
    metrics_df = metrics.regression_metrics(errors, by=["key"])
    assert dict(metrics_df.select("key", "r2").collect()) == {
        1: 0.0,
        2: 1.0,
        3: 0.0,
        4: 0.0,
        5: 0.0,
    }


def test_null_is_a_segment_and_r2_uses_per_segment_variance(errors):
    segments_df = metrics.metrics_by_segment(errors, ["g"]).select(
        "feature", "segment", "n_rows", "r2"
    )
    assert_rows(
        segments_df, [("g", "a", 2, 0.5), ("g", None, 1, 0.0), ("g", "b", 2, -7.5)]
    )


def test_empty_input_returns_empty_reports(errors):
    empty_df = errors.where("key < 0")
    assert_rows(metrics.regression_metrics(empty_df), [(0, *[None] * 6)])
    assert_rows(metrics.error_interval(empty_df), [(0, None, None)])
    assert (
        metrics.residual_histogram(empty_df).isEmpty()
        and metrics.fit_grid(empty_df).isEmpty()
    )


def test_histogram_of_constant_series_has_unit_range(errors):
    assert_rows(
        metrics.residual_histogram(errors.where("error = 0.5"), 2),
        [(0, 0.0, 0.5, 0), (1, 0.5, 1.0, 2)],
    )


def test_histograms_match_numpy(cloud):
    pdf, expected = cloud.toPandas(), []
    for series in ("target", "prediction"):
        counts, edges = np.histogram(pdf[series], 30)
        expected += [
            (series, i, float(edges[i]), float(edges[i + 1]), int(n))
            for i, n in enumerate(counts)
        ]
    assert_rows(metrics.prediction_histograms(cloud), expected)


@pytest.mark.parametrize(
    ("grid", "x", "y"),
    [
        (metrics.fit_grid, "target", "prediction"),
        (metrics.residual_grid, "prediction", "error"),
    ],
)
def test_grids_match_numpy(cloud, grid, x, y):
    pdf = cloud.toPandas()
    counts, x_edges, y_edges = (
        array.tolist() for array in np.histogram2d(pdf[x], pdf[y], 30)
    )
    target_range = (pdf[x].min(), pdf[x].max()) if x == "target" else ()
    cells = [(i, j) for i in range(30) for j in range(30) if counts[i][j]]
    assert_rows(
        grid(cloud),
        [
            (i, j, x_edges[i], y_edges[j], int(counts[i][j]), *target_range)
            for i, j in cells
        ],
    )


def test_highest_error_rows_match_full_feature_assembly(spark, odd_folder):
    tables = SourceTables(spark, odd_folder)
    residuals_df = metrics.add_residuals(
        tables["learn_persons"].selectExpr("*", "0D AS prediction")
    )
    top_errors_sql = f"FROM ({assembly_sql.LABELED_FEATURES}) ORDER BY target DESC, primary_key LIMIT 10"
    columns, expected = run_sql(odd_folder, top_errors_sql)
    assert_rows(
        worst_persons.with_predictors(residuals_df, tables).select(columns), expected
    )

    [(mean_age, n_women, n_men)] = run_sql(
        odd_folder,
        f"SELECT avg(age_2020), count_if(sex = 'F'), count_if(sex = 'M') FROM ({top_errors_sql})",
    )[1]
    age_stats = (
        worst_persons.numeric_contrast(residuals_df, tables)
        .where("feature = 'age_2020'")
        .first()
    )
    sex_mode = (
        worst_persons.category_modes(residuals_df, tables)
        .where("feature = 'sex'")
        .first()
    )
    assert (age_stats.mean_worst, sex_mode.n_rows, sex_mode.n_worst) == (
        pytest.approx(mean_age),
        max(n_women, n_men),
        10,
    )


def test_drift_reports_are_consistent_with_holdout_split(spark, folder):
    split_pdf = sampling.holdout_split(spark, folder).toPandas()
    train, holdout = (
        split_pdf.target[split_pdf.dataset == name].to_numpy()
        for name in ("train", "holdout")
    )
    expected = [
        (
            name,
            len(train),
            len(holdout),
            statistic(train),
            statistic(holdout),
            statistic(train) - statistic(holdout),
        )
        for name, statistic in {
            "mean": np.mean,
            "std": np.std,
            "median": np.median,
        }.items()
    ]
    assert_rows(drift.target_drift(spark, folder), expected)

    bins = sorted(drift.split_feature_densities(spark, folder).collect())
    areas = Counter()
    for row in bins:
        areas[row.feature, row.dataset] += row.density * (row.bin_high - row.bin_low)
    assert list(areas.values()) == pytest.approx([1.0] * 12)
    counts = [
        row.n_rows
        for row in bins
        if (row.feature, row.dataset) == ("target", "holdout")
    ]
    assert counts == np.histogram(holdout, 30)[0].tolist()


@pytest.mark.parametrize("present", [["age_2020"], []])
def test_missing_feature_is_logged_and_skipped(spark, odd_folder, caplog, present):
    densities_df = drift.split_feature_densities(
        spark, odd_folder, [*present, "shoe_size"]
    )
    assert {row.feature for row in densities_df.collect()} == set(present)
    assert "shoe_size" in caplog.text
