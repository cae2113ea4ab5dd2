import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.census.features import PROBLEM
from cohortcast.operators.quantiles import (
    Summary,
    approximate_quantiles,
    summarise,
    summarise_pools,
)
from cohortcast.queries import assembly_sql, preprocessing
from cohortcast.session import create_local_df
from tests.comparing import assert_rows, run_sql

PROBABILITIES = [0.0, 0.025, 0.5, 0.975, 1.0]
DISTRIBUTIONS = {
    "smooth": "sin(id) * 1000",
    "long_tail": "exp(id % 701 - 350) * (1 + id / 1e6)",
    "hot_value": "IF(id % 3 = 0, 0, sin(id))",
    "two_values": "id % 2",
    "edge_of_a_heap": "IF(id < 100000, 0, id)",
    "close_together": "1e9 + id % 977",
    "tiny": "(id % 101 - 50) * 5e-324",
    "constant": "7",
    "gappy": "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE -id END",
}


def assert_quantiles_match_numpy(summary, values):
    values = np.array(
        [value for value in values if value is not None and not math.isnan(value)]
    )
    assert summary.n_values == len(values)
    assert (summary.mean, summary.std) == pytest.approx(
        (values.mean(), values.std()), rel=1e-9, abs=1e-6
    )
    assert summary.maximum == values.max()
    actual = [summary.quantiles[probability] for probability in PROBABILITIES]
    assert actual == pytest.approx(
        np.quantile(values, PROBABILITIES), rel=1e-12, abs=1e-8
    )


@pytest.mark.parametrize(
    "max_sorted", [1_000_000, 3], ids=["two scans", "repeated narrowing"]
)
def test_large_column_summaries_match_numpy(spark, max_sorted):
    df = spark.range(0, 200_000, 1, 13).selectExpr(
        *[f"double({expr}) AS {name}" for name, expr in DISTRIBUTIONS.items()]
    )
    summaries = summarise(df, list(DISTRIBUTIONS), PROBABILITIES, max_sorted=max_sorted)
    values = df.toArrow()
    for name in DISTRIBUTIONS:
        assert_quantiles_match_numpy(summaries[name], values[name].to_pylist())


FLOAT_STRATEGY = st.floats(-1e6, 1e6) | st.sampled_from([0.0, -0.0, 1.0])


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(FLOAT_STRATEGY, min_size=1, max_size=30), min_size=5, max_size=20)
)
def test_small_pooled_group_summaries_match_numpy(spark, groups):
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    pools = {group_id: [group_id] for group_id in range(len(groups))} | {
        "first": [0, 1, 2],
        "overlapping": [2, 3, 4],
    }
    summaries = summarise_pools(
        create_local_df(spark, rows, "g int, x double"),
        ["x"],
        "g",
        pools,
        PROBABILITIES,
    )
    for name, group_ids in pools.items():
        assert_quantiles_match_numpy(
            summaries[name]["x"],
            [value for group_id in group_ids for value in groups[group_id]],
        )


def test_even_count_median_is_interpolated_and_all_null_column_has_empty_summary(spark):
    df = spark.createDataFrame(
        [(1, None), (2, None), (3, None), (4, None), (None, None)],
        "x long, empty double",
    )
    summaries = summarise(df, ["x", "empty"])
    assert summaries["x"].median == 2.5
    assert summaries["empty"] == Summary()
    assert_rows(
        approximate_quantiles(df, ["x", "empty"], [0.5]),
        [("x", 4, [2.0]), ("empty", 0, None)],
    )


def test_approximate_medians_are_within_rank_error_bound(spark, folder):
    columns, rows = run_sql(folder, assembly_sql.LABELED_FEATURES)
    estimates = preprocessing.approx_fill_medians(spark, folder).collect()
    assert sorted(row.feature for row in estimates) == sorted(PROBLEM.numeric)
    for feature, n_values, median in estimates:
        values = np.array(
            [
                value
                for row in rows
                if (value := row[columns.index(feature)]) is not None
            ]
        )
        assert n_values == len(values)
        assert (
            min(np.mean(values <= median), np.mean(values >= median)) >= 0.499
            if n_values
            else median is None
        )
