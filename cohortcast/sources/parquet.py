"""Read and write the Parquet tables passed between jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortcast.errors import MissingInputError
from cohortcast.session import WIDE_ROW_CONF, default_settings
from cohortcast.sources import files


def save_table(frame: DataFrame, path: str) -> None:
    """Write ``frame`` as Parquet, overwriting any existing table at ``path``."""
    files.require_replaceable(frame.sparkSession, path)
    with default_settings(frame.sparkSession, WIDE_ROW_CONF):
        frame.write.mode("overwrite").parquet(path)


def save_partitioned_table(
    frame: DataFrame, path: str, partition_col: str, values: Sequence[str]
) -> None:
    """Write ``frame`` like :func:`save_table`, partitioned by the low-cardinality ``partition_col``.

    Each of ``values`` gets a partition that can be read as a table, even if it has no rows.
    """
    spark = frame.sparkSession
    partitions = [f"{partition_col}={value}" for value in values]
    files.require_replaceable(spark, path, partitions)
    # Allow a concurrent writer for every partition so tasks don't have to sort rows before writing.
    with default_settings(
        spark,
        WIDE_ROW_CONF
        | {"spark.sql.maxConcurrentOutputFileWriters": str(len(partitions) + 1)},
    ):
        frame.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(partition_col).parquet(path)
    for empty_partition in set(partitions) - set(files.children(spark, path)):
        save_table(
            frame.drop(partition_col).limit(0), files.join(path, empty_partition)
        )


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved table, raising ``MissingInputError`` if it is missing or its write wasn't committed."""
    if not files.is_committed(spark, path):
        state = "half written" if files.exists(spark, path) else "absent"
        raise MissingInputError(
            f"The table {path} is {state}; run the job that saves it first."
        )
    return spark.read.parquet(path)


def stage_table(frame: DataFrame, path: str) -> DataFrame:
    """Materialize ``frame`` as Parquet and return a DataFrame that reads the saved files."""
    save_table(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
