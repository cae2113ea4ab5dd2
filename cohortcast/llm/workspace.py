"""Staging tables in the cluster's shared directory, used to truncate lineage and survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.session import default_settings
from cohortcast.sources import files
from cohortcast.sources.scratch import new_scratch_path

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers process 1 MB slices, so larger batches would only waste JVM and Python memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class Workspace:
    """A scratch directory for one job's staging tables. Deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._tables: dict[str, DataFrame] = {}

    def stage(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Write ``df`` to Parquet and read it back. If ``replacing`` was staged here, delete it after the write."""
        path = files.join(self._folder, f"table-{len(self._tables)}")
        with default_settings(self._spark, _WRITE_CONF):
            df.write.parquet(path, compression="zstd")
        for staged_path, staged_df in self._tables.items():
            if staged_df is replacing:
                self._remove(staged_path)
        self._tables[path] = self._spark.read.schema(df.schema).parquet(path)
        return self._tables[path]

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._folder)

    def _remove(self, workspace_path: str) -> None:
        fs, path = files.resolve(self._spark, workspace_path)
        fs.delete(path, True)


def stage_result(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` in the shared directory without cleanup, so the caller can keep reading it."""
    return Workspace(df.sparkSession, label).stage(df)
