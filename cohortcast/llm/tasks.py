"""Helpers for running NumPy and Arrow code in Spark tasks, on batch slices small enough to bound worker memory."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
)
from cohortcast.sources import files
from cohortcast.sources.scratch import new_scratch_path

Columns = Sequence[np.ndarray | pa.Array | list]

SLICE_BYTES = 1 << 20
_COUNT_STRIPES = 256
_COUNT_FAN_IN = 512
_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    root = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_package or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in root.rglob("*.py"):
            archive.write(module, module.relative_to(root.parent))
    fs, path = files.resolve(spark, f"{new_scratch_path(spark, 'code')}.zip")
    stream = fs.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _contexts_with_package.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition. It takes batch slices of about 1 MB and yields the columns of ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in _slice_batch(batch)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batch_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice independently."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Repartition by an integer ``key`` and apply ``func`` to batches of complete groups, sorted by key.

    Small groups are batched into a single call. The caller must ensure that no individual group is large.
    """
    grouped = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        grouped,
        lambda slices: map(func, _rebatch_by_group(slices, key, batch_bytes)),
        schema,
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of its input columns. Other columns stay in the JVM."""
    ship_package(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays(
            [func(*batch_slice.columns) for batch_slice in _slice_batch(batch)]
        )

    # Mark the UDF nondeterministic, or the optimizer inlines it into a filter on its result and evaluates it twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def aggregate_text_counts(
    texts: DataFrame, add_counts: Callable[[np.ndarray, pa.Array], None], size: int
) -> np.ndarray:
    """Return ``size`` counters accumulated by ``add_counts(counts, texts)`` over a single-column DataFrame of texts.

    Each task fills its own array. The partial counts are summed per stripe in a two-level tree aggregation, so the
    driver collects a single array regardless of the number of tasks.
    """
    stripe_size = -(-size // _COUNT_STRIPES)

    def count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(stripe_size * _COUNT_STRIPES, np.int64)
        for batch_slice in slices:
            add_counts(counts[:size], batch_slice.column(0))
        if counts.any():
            stripes = counts.reshape(stripe_size, _COUNT_STRIPES).T.ravel()
            yield np.arange(_COUNT_STRIPES), binary_array(
                stripes, np.arange(_COUNT_STRIPES + 1) * stripe_size
            )

    def decode_stripes(column: pa.Array) -> np.ndarray:
        return get_bytes_and_offsets(column)[0].view(np.int64).reshape(-1, stripe_size)

    def sum_stripes(batch: pa.RecordBatch) -> Columns:
        keys = batch["key"].to_numpy()
        group_starts = np.flatnonzero(run_start_mask(keys))
        sums = np.add.reduceat(decode_stripes(batch["counts"]), group_starts)
        return keys[group_starts] % _COUNT_STRIPES, binary_array(
            sums.ravel(), np.arange(len(group_starts) + 1) * stripe_size
        )

    schema = "key long, counts binary"
    partition_group = floor(spark_partition_id() / _COUNT_FAN_IN)
    partial_counts = map_partitions(texts, count_partition, schema).withColumn(
        "key", partition_group * _COUNT_STRIPES + col("key")
    )
    summed = map_groups(
        map_groups(partial_counts, "key", sum_stripes, schema),
        "key",
        sum_stripes,
        schema,
    ).toArrow()
    total = np.zeros((_COUNT_STRIPES, stripe_size), np.int64)
    total[summed["key"].to_numpy()] = decode_stripes(summed["counts"].combine_chunks())
    return total.T.ravel()[:size]


def _row_offsets(batch: pa.RecordBatch) -> np.ndarray:
    row_sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return lengths_to_offsets(row_sizes)


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    boundaries = run_offsets(run_start_mask(_row_offsets(batch)[:-1] // SLICE_BYTES))
    return (batch.slice(start, stop - start) for start, stop in pairwise(boundaries))


def _rebatch_by_group(
    slices: Iterable[pa.RecordBatch], key: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    remainder = None
    for batch_slice in slices:
        batch = (
            batch_slice
            if remainder is None
            else pa.concat_batches([remainder, batch_slice])
        )
        group_starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
        boundaries = group_starts[
            run_start_mask(_row_offsets(batch)[group_starts] // batch_bytes)
        ]
        yield from (
            batch.slice(start, stop - start) for start, stop in pairwise(boundaries)
        )
        remainder = batch.slice(boundaries[-1])
    if remainder is not None:
        yield remainder
