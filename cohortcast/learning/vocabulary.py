"""Fit vocabularies for categorical predictors of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, struct

from cohortcast.functions.literals import array_literal
from cohortcast.operators.ranking import add_row_numbers
from cohortcast.operators.reshape import column_name_from_ordinal, unpivot_categorical
from cohortcast.session import cached
from cohortcast.sources.parquet import save_table
from cohortcast.sources.scratch import new_scratch_path


class Vocabulary(NamedTuple):
    """Each predictor's mode (the smallest value on ties) and its categories in ascending order.

    If a ``categories`` entry is a count instead of a list, the values are stored in the Parquet ``table``, with
    columns ``feature``, ``category`` and ``place`` (a zero-based index). Predictors with no values are omitted.
    """

    modes: dict[str, str]
    categories: dict[str, list[str] | int]
    table: str | None = None


def fit_vocabularies(
    df: DataFrame,
    predictors: Sequence[str],
    fold_col: str,
    fold_groups: Sequence[Sequence[int]],
    max_collected: int,
) -> list[Vocabulary]:
    """Fit one vocabulary per group of folds.

    At most ``max_collected`` categories are kept on the driver, starting with the lowest-cardinality predictors.
    """
    long_df = unpivot_categorical(df, predictors, keep=[fold_col]).filter(
        col("value").isNotNull()
    )
    group_counts = array(
        *[count_if(col(fold_col).isin(*folds)) for folds in fold_groups]
    )
    counts_df = long_df.groupBy("ordinal", col("value").alias("category")).agg(
        group_counts.alias("n_rows")
    )
    count_rows = counts_df.take(max_collected + 1)
    if len(count_rows) <= max_collected:
        return [
            vocabulary_from_counts(count_rows, predictors, group_index)
            for group_index in range(len(fold_groups))
        ]

    with cached(counts_df):
        cardinalities = sorted(
            (size, ordinal)
            for ordinal, size in counts_df.groupBy("ordinal").count().collect()
        )
        totals = accumulate(size for size, _ in cardinalities)
        is_high_cardinality = col("ordinal").isin(
            [
                ordinal
                for (_, ordinal), total in zip(cardinalities, totals)
                if total > max_collected
            ]
        )
        count_rows = counts_df.filter(~is_high_cardinality).collect()
        vocabularies = []
        for group_index in range(len(fold_groups)):
            local_vocab = vocabulary_from_counts(count_rows, predictors, group_index)
            stored_vocab = _write_vocabulary(
                counts_df.filter(is_high_cardinality), predictors, group_index
            )
            categories = local_vocab.categories | stored_vocab.categories
            ordered_categories = {
                name: categories[name] for name in predictors if name in categories
            }
            vocabularies.append(
                Vocabulary(
                    local_vocab.modes | stored_vocab.modes,
                    ordered_categories,
                    stored_vocab.table,
                )
            )
        return vocabularies


def vocabulary_from_counts(
    count_rows: Sequence[tuple], predictors: Sequence[str], group_index: int
) -> Vocabulary:
    """Build one fold group's vocabulary from (predictor ordinal, category, row counts per group) tuples."""
    counts = {name: {} for name in predictors}
    for ordinal, category, n_rows in count_rows:
        if n_rows[group_index]:
            counts[predictors[ordinal]][category] = n_rows[group_index]
    categories = {
        name: sorted(category_counts)
        for name, category_counts in counts.items()
        if category_counts
    }
    return Vocabulary(
        {
            name: max(levels, key=counts[name].get)
            for name, levels in categories.items()
        },
        categories,
    )


def _write_vocabulary(
    counts_df: DataFrame, predictors: Sequence[str], group_index: int
) -> Vocabulary:
    n_rows = col("n_rows")[group_index]
    observed_df = counts_df.filter(n_rows > 0)
    mode = F.min(struct((-n_rows).alias("rank"), "category"))["category"]
    summaries = (
        observed_df.groupBy("ordinal")
        .agg(count("*").alias("size"), mode.alias("mode"))
        .collect()
    )
    cardinalities = {predictors[row.ordinal]: row.size for row in summaries}

    offsets = array_literal(
        list(
            accumulate((cardinalities.get(name, 0) for name in predictors), initial=0)
        ),
        "bigint",
    )
    category_index = (col("number") - offsets[col("ordinal")]).cast("int")
    numbered_df = add_row_numbers(
        observed_df.select("ordinal", "category"), ["ordinal", "category"], "number"
    )
    path = new_scratch_path(counts_df.sparkSession, "categories")
    save_table(
        numbered_df.select(
            column_name_from_ordinal(predictors).alias("feature"),
            "category",
            category_index.alias("place"),
        ),
        path,
    )
    return Vocabulary(
        {predictors[row.ordinal]: row.mode for row in summaries}, cardinalities, path
    )
