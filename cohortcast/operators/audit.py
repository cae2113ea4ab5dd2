"""Join audits computed from per-key counts, without running the join itself."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from cohortcast.functions.literals import array_literal
from cohortcast.operators.columns import is_present
from cohortcast.operators.reshape import fill_missing_rows, union_all
from cohortcast.session import create_local_df


def audit_joins(
    key_dfs: Mapping[str, DataFrame], joins: Sequence[tuple[str, str]]
) -> DataFrame:
    """Report coverage, fan-out and cardinality of left joins between tables that share a key domain.

    ``key_dfs`` maps each table name to a DataFrame holding only its join key, and ``joins`` lists the
    (left, right) pairs to audit. All pairs are computed from a single shuffle of per-key counts.
    """
    ordinals = {name: ordinal for ordinal, name in enumerate(key_dfs)}
    all_keys_df = union_all(
        df.toDF("value").withColumn("end", lit(ordinals[name]))
        for name, df in key_dfs.items()
    )
    counts = array(*[count_if(col("end") == ordinal) for ordinal in ordinals.values()])
    key_counts_df = all_keys_df.groupBy("value").agg(counts.alias("counts"))
    # Keys with the same counts in every table join identically, and there are few distinct count patterns.
    patterns_df = key_counts_df.groupBy(
        col("value").isNotNull().alias("joinable"), "counts"
    ).count()

    pairs = [
        {"left_table": lhs, "right_table": rhs, "l": ordinals[lhs], "r": ordinals[rhs]}
        for lhs, rhs in joins
    ]
    exploded_pairs = inline(
        array_literal(
            pairs, "struct<left_table: string, right_table: string, l: int, r: int>"
        )
    )
    n_left = expr("counts[l]")
    n_right = expr("counts[r]")
    n_matches = when(col("joinable") & (n_left > 0), n_right).otherwise(0)
    rows_per_key = {
        "left_rows": n_left,
        "matched_rows": when(n_matches > 0, n_left),
        "unused_rows": when(n_matches == 0, n_right),
        "joined_rows": n_left * greatest(n_matches, lit(1)),
    }
    cardinalities = [
        when(bool_or(col("joinable") & (n > 1)), "m").otherwise("1")
        for n in (n_left, n_right)
    ]
    stats_df = (
        patterns_df.select("*", exploded_pairs)
        .groupBy("left_table", "right_table")
        .agg(
            *[
                F.sum(n_rows * col("count")).alias(name)
                for name, n_rows in rows_per_key.items()
            ],
            concat_ws(":", *cardinalities).alias("cardinality"),
        )
    )
    spine_df = create_local_df(
        all_keys_df.sparkSession, joins, "left_table string, right_table string"
    )
    return fill_missing_rows(spine_df, stats_df, zero=list(rows_per_key)).select(
        *spine_df.columns,
        *rows_per_key,
        (col("joined_rows") == col("left_rows")).alias("rows_kept"),
        coalesce("cardinality", lit("1:1")).alias("cardinality"),
    )


def unmatched_codes(
    df: DataFrame, code_col: str, lookup_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null codes missing from ``lookup_df`` (one column of unique codes), with their ``n_rows``.

    ``lost_zero`` flags codes that would match with a leading zero, such as one dropped by a numeric cast.
    """
    grouped = df.filter(col(code_col).isNotNull()).groupBy(
        *by, col(code_col).alias("code")
    )
    lookup_df = lookup_df.toDF("known")
    unmatched_df = grouped.agg(count("*").alias("n_rows")).join(
        lookup_df, col("code") == col("known"), "left_anti"
    )
    rematched_df = unmatched_df.join(
        lookup_df, concat(lit("0"), "code") == col("known"), "left"
    )
    return rematched_df.withColumn("lost_zero", col("known").isNotNull()).drop("known")


def classify_missing_values(
    groups: Mapping[str, DataFrame], key: str, satellites: Mapping[str, DataFrame]
) -> DataFrame:
    """Count missing records, missing values and present values per entity ``group`` and satellite column.

    Records are reduced to presence flags before the join, so the values themselves are not shuffled.
    """
    joined_df = union_all(
        df.select(lit(name).alias("group"), key) for name, df in groups.items()
    )
    table_columns, count_exprs = [], []
    for ordinal, (table, satellite_df) in enumerate(satellites.items()):
        columns, flags = [
            name for name in satellite_df.columns if name != key
        ], f"marks{ordinal}"
        present = array(*[is_present(satellite_df, name) for name in columns])
        joined_df = joined_df.join(
            satellite_df.select(key, present.alias(flags)), key, "left"
        )
        for index, name in enumerate(columns):
            table_columns.append((table, name))
            count_exprs.append(
                f"struct(count_if({flags} IS NULL) AS n_no_record, count_if(NOT {flags}[{index}]) AS n_unknown, "
                f"count_if({flags}[{index}]) AS n_known)"
            )
    totals_df = joined_df.groupBy("group").agg(
        array(*map(expr, count_exprs)).alias("cells")
    )
    stats_df = totals_df.select(
        "group", posexplode("cells").alias("cell", "counts")
    ).select("group", "cell", "counts.*")
    spine_df = create_local_df(
        joined_df.sparkSession,
        [
            (group, ordinal, *table_column)
            for group in groups
            for ordinal, table_column in enumerate(table_columns)
        ],
        "group string, cell int, table_name string, column_name string",
    )
    report_df = fill_missing_rows(
        spine_df, stats_df, zero=["n_no_record", "n_unknown", "n_known"]
    ).drop("cell")
    return report_df.withColumn(
        "share_unknown", try_divide("n_unknown", col("n_unknown") + col("n_known"))
    )


def cardinality_reduction(
    df: DataFrame, coarse_to_fine: Mapping[str, str]
) -> DataFrame:
    """Report distinct counts and unmapped rows for each coarse column and the fine column it replaces.

    A row is unmapped if it has a fine code but no coarse code.
    """
    pairs = [
        struct(
            lit(ordinal).alias("pair"),
            col(fine_col).alias("fine"),
            col(coarse_col).alias("coarse"),
        )
        for ordinal, (coarse_col, fine_col) in enumerate(coarse_to_fine.items())
    ]
    code_counts_df = (
        df.select(inline(array(*pairs))).groupBy("pair", "fine", "coarse").count()
    )
    is_unmapped = col("fine").isNotNull() & col("coarse").isNull()
    stats_df = code_counts_df.groupBy("pair").agg(
        count_distinct("fine").alias("n_fine"),
        count_distinct("coarse").alias("n_coarse"),
        F.sum(when(is_unmapped, col("count"))).alias("n_lost"),
    )
    rows = [(ordinal, *pair) for ordinal, pair in enumerate(coarse_to_fine.items())]
    spine_df = create_local_df(
        df.sparkSession, rows, "pair int, coarse_column string, fine_column string"
    )
    return fill_missing_rows(
        spine_df, stats_df, zero=["n_fine", "n_coarse", "n_lost"]
    ).drop("pair")
