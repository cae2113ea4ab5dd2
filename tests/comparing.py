"""Order-insensitive comparison of Spark results with expected rows and DuckDB queries."""

import os

import duckdb
import pytest

from cohortcast.census.tables import SCHEMAS

# Disable AQE coalescing so that small test inputs use as many shuffle partitions as a large table.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _sort_key(row):
    exact_values = [
        (value is None, repr(value))
        for value in row
        if not isinstance(value, float | list)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def assert_rows(result, expected):
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual = result if isinstance(result, list) else result.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert list(actual_row) == [
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(value, float | list)
                    else value
                )
                for value in expected_row
            ]


def run_sql(folder, sql):
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                os.path.join(folder, f"{name}.parquet")
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, folder, sql):
    columns, rows = run_sql(folder, sql)
    assert df.columns == columns
    assert_rows(df, rows)


def executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
