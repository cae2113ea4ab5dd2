"""Pre-join a stream's static side tables once instead of in every micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortcast.census.features import join_side_tables, build_person_features
from cohortcast.census.tables import KEY, Tables
from cohortcast.session import WIDE_ROW_CONF, default_settings, shuffle_partitions
from cohortcast.sources.scratch import new_scratch_path
from cohortcast.sources.sizing import get_wide_join_conf


def build_static_feature_join(
    tables: Tables, predictors: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that enriches incoming persons with ``predictors`` from a snapshot of the side tables.

    The side tables are materialized as a single table bucketed by person key. Only the micro-batch is shuffled
    to match the buckets, so the static side is never reshuffled or re-aggregated.
    """
    side_df = join_side_tables(tables, predictors)
    bucketed_df = None if side_df is None else _save_bucketed(side_df)
    return lambda persons: build_person_features(
        persons, tables, predictors, sides=bucketed_df
    )


def _save_bucketed(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    table_name = f"cohortcast_standing_{uuid.uuid4().hex}"
    with default_settings(spark, WIDE_ROW_CONF | get_wide_join_conf(df)):
        n_buckets = shuffle_partitions(spark)
        writer = df.repartition(n_buckets, KEY).write.bucketBy(n_buckets, KEY)
        writer.saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark, "standing")
        )
    # The resolved plan retains the bucket spec, so the catalog entry can be dropped. The data files are not deleted.
    bucketed_df = spark.table(table_name).select("*")
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
