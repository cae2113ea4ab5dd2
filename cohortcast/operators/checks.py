"""Data quality checks. Each returns a small report; the ``require_*`` variants raise on failure instead."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from cohortcast.errors import DataCheckError
from cohortcast.functions.missing import as_category
from cohortcast.operators.columns import is_present
from cohortcast.operators.key_hashes import counts_if_distinct
from cohortcast.operators.reshape import (
    column_name_from_ordinal,
    fill_missing_rows,
    union_all,
)
from cohortcast.session import create_local_df


class KeyedTable(NamedTuple):
    """A table and its expected unique key column."""

    frame: DataFrame
    key: str


class Check(NamedTuple):
    """A named comparison of an actual value with its expected value."""

    name: str
    actual: int
    expected: int

    @property
    def ok(self) -> bool:
        return self.actual == self.expected


def build_check_report(spark: SparkSession, checks: Iterable[Check]) -> DataFrame:
    rows = [(*check, check.ok) for check in checks]
    return create_local_df(
        spark, rows, "check_name string, actual bigint, expected bigint, ok boolean"
    )


def require_checks(checks: Iterable[Check]) -> None:
    failures = [
        f"{check.name} is {check.actual}, expected {check.expected}"
        for check in checks
        if not check.ok
    ]
    if failures:
        raise DataCheckError("; ".join(failures))


def _union_keys(tables: Mapping[str, KeyedTable]) -> DataFrame:
    return union_all(
        df.select(lit(ordinal).alias("ordinal"), as_category(key).alias("key"))
        for ordinal, (df, key) in enumerate(tables.values())
    )


def key_report(tables: Mapping[str, KeyedTable]) -> DataFrame:
    """Report each table's row count, null keys, duplicates (rows after the first per key) and maximum rows per key.

    All nulls count as one key. The tables share a single shuffle of pre-aggregated keys.
    """
    keys_df = _union_keys(tables)
    aggregations = {
        "n_rows": F.sum("count"),
        "n_null_keys": F.sum(when(col("key").isNull(), col("count"))),
        "n_surplus": F.sum(col("count") - 1),
        "max_per_key": F.max("count"),
    }
    key_counts_df = keys_df.groupBy("ordinal", "key").count()
    stats_df = key_counts_df.groupBy("ordinal").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    spine_df = create_local_df(
        keys_df.sparkSession,
        [
            (ordinal, name, table.key)
            for ordinal, (name, table) in enumerate(tables.items())
        ],
        "ordinal int, table_name string, key_column string",
    )
    report_df = fill_missing_rows(spine_df, stats_df, zero=list(aggregations)).drop(
        "ordinal"
    )
    return report_df.withColumn(
        "ok", (col("n_null_keys") == 0) & (col("n_surplus") == 0)
    )


def require_unique_keys(
    tables: Mapping[str, KeyedTable], not_null: Collection[str] = ()
) -> dict[str, int]:
    """Raise ``DataCheckError`` on duplicate keys in any table, or null keys in a table listed in ``not_null``.

    Returns each table's row count, which is computed as part of the check.
    """
    # Null keys are counted in an extra group after the last table.
    group_id = when(col("key").isNull(), len(tables)).otherwise(col("ordinal"))
    counts = counts_if_distinct(
        _union_keys(tables), xxhash64("ordinal", "key"), group_id, len(tables) + 1
    )
    if counts and not counts[-1]:
        return dict(zip(tables, counts))
    report = key_report(tables).collect()
    failures = []
    for row in report:
        if row.n_surplus:
            failures.append(
                f"{row.table_name} has {row.n_surplus} row(s) with a repeated {row.key_column}"
            )
        if row.n_null_keys and row.table_name in not_null:
            failures.append(
                f"{row.table_name} has {row.n_null_keys} row(s) with a null {row.key_column}"
            )
    if failures:
        raise DataCheckError("; ".join(failures))
    return {row.table_name: row.n_rows for row in report}


def require_disjoint(first: DataFrame, second: DataFrame, key: str) -> None:
    """Raise ``DataCheckError`` if two tables, such as train and holdout, have overlapping keys."""
    keys_df = first.select(key, lit(1).alias("side")).union(second.select(key, lit(2)))
    overlap_df = (
        keys_df.groupBy(key).agg(bit_or("side").alias("sides")).filter("sides = 3")
    )
    require_checks([Check("the number of keys in both tables", overlap_df.count(), 0)])


def missing_cell_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null or NaN values per table and column. Each table is scanned once."""

    def count_missing(name: str, df: DataFrame) -> DataFrame:
        present_counts = array(
            *[count_if(is_present(df, column)) for column in df.columns]
        )
        totals_df = df.agg(count("*").alias("n_rows"), present_counts.alias("present"))
        return totals_df.select(
            "n_rows", posexplode("present").alias("ordinal", "n_present")
        ).select(
            lit(name).alias("table_name"),
            column_name_from_ordinal(df.columns).alias("column_name"),
            "n_rows",
            (col("n_rows") - col("n_present")).alias("n_missing"),
        )

    return union_all(
        count_missing(name, df) for name, df in tables.items()
    ).withColumns(
        {
            "share_missing": try_divide("n_missing", "n_rows"),
            "ok": col("n_missing") == 0,
        }
    )
