"""SparkSession defaults and helpers for configuration, caching and concurrent jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Whole-stage codegen over about 40 columns produces a method that the JVM JIT-compiles slowly, or not at all above
# 8,000 bytes. With this limit such stages fall back to separately compiled operators, which is several times faster.
WIDE_ROW_CONF = {"spark.sql.codegen.hugeMethodLimit": "3000"}
# Let AQE use a shuffled hash join instead of a sort-merge join when runtime partition sizes are within this threshold.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
# With any lower limit, Spark recomputes the Arrow batch size after each row. The per-batch row limit still applies.
UNLIMITED_ARROW_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}
# Let AQE coalesce cached plans; otherwise a cached DataFrame keeps every shuffle partition, however small.
_COALESCED_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cross-validation folds and reports repeat the same plans; caching their generated classes avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression is slow on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONF = WIDE_ROW_CONF | HASH_JOIN_CONF

# Number of active default_settings contexts per session and config key.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster size, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("cohortcast").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set, unsetting each when the last context using it exits."""
    with _conf_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if (spark, key) in _conf_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if (spark, key) not in _conf_ref_counts:
                spark.conf.set(key, settings[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def task_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply :func:`default_settings` and propagate the values to tasks as local properties.

    Needed for ``DataFrame.rdd`` jobs, whose tasks don't inherit the session config.
    """
    sc = spark.sparkContext
    previous_properties = {key: sc.getLocalProperty(key) for key in settings}
    with default_settings(spark, settings):
        try:
            for key in settings:
                sc.setLocalProperty(key, spark.conf.get(key))
            yield
        finally:
            for key, value in previous_properties.items():
                sc.setLocalProperty(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def storage_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory of the current executors, in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_single_row_df(spark: SparkSession, fields: Mapping[str, Any]) -> DataFrame:
    """Create a single-row DataFrame from values keyed by ``"name type"`` DDL strings."""
    return create_local_df(spark, [tuple(fields.values())], ", ".join(fields))


@contextmanager
def cached(frame: DataFrame, disk_only: bool = False) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context, unless already cached. Lost blocks are recomputed."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    try:
        with default_settings(
            frame.sparkSession, WIDE_ROW_CONF | _COALESCED_CACHE_CONF
        ):
            yield (
                frame.persist(StorageLevel.DISK_ONLY) if disk_only else frame.persist()
            )
    finally:
        frame.unpersist()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 12,
) -> list[Result]:
    """Apply ``action`` to each item, submitting Spark jobs from up to ``max_workers`` threads."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions, len(actions))
