"""Row numbering in sort order, without shuffling a large table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from cohortcast.functions.literals import array_literal
from cohortcast.sources.scratch import checkpoint_df


def get_top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based ``position`` as the first column."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order_by``, using range partitioning.

    Range boundaries are sampled, so the partitions are checkpointed before they are counted.
    """
    partitioned_df = checkpoint_df(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    local_index = row_number().over(Window.partitionBy("_range").orderBy(*order_by)) - 1
    return partitioned_df.withColumn(
        output_col, array_literal(list(offsets), "bigint")[col("_range")] + local_index
    ).drop("_range")
