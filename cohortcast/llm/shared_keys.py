"""Duplicate fingerprint detection at scale.

Most fingerprints in a corpus are unique and can be discarded. As Spark rows they would cost far more than the
source text, so they are shuffled as packed arrays and only the duplicates are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cohortcast.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    run_start_mask,
    run_offsets,
)
from cohortcast.llm.tasks import Columns, map_groups, map_partitions
from cohortcast.session import shuffle_partitions

# Uniformly distributed unsigned 64-bit keys, and a structured array with each key's payload.
Entries = tuple[np.ndarray, np.ndarray]
EntryExtractor = Callable[[pa.RecordBatch], Iterable[Entries]]

MAX_FAN_OUT = 1 << 15
_ENTRIES_PER_BUCKET = 1 << 19
_ENTRIES_PER_FLUSH = 1 << 20
_RESOLVED_PER_ROW = 256


def find_duplicate_key_entries(
    df: DataFrame,
    extract_entries: EntryExtractor,
    dtype: np.dtype,
    expected_count: int,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Apply ``extract_entries`` to ``df`` and return the entries whose key occurs at least twice.

    Returns ``key`` and the integer payload fields of ``dtype``, all as longs. ``expected_count`` estimates the number
    of entries and sets the bucket count. With more than ``max_fan_out`` buckets, a task would have too few entries
    per bucket to pack efficiently, so the shuffle runs in two stages via coarser buckets.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    n_buckets = max(4 * n_partitions, expected_count // _ENTRIES_PER_BUCKET)

    def unpack(batch: pa.RecordBatch) -> Entries:
        return get_bytes_and_offsets(batch["keys"])[0].view(
            np.uint64
        ), get_bytes_and_offsets(batch["details"])[0].view(dtype)

    def keep_duplicates(batch: pa.RecordBatch) -> Columns:
        keys, values = unpack(batch)
        counts = np.diff(get_bytes_and_offsets(batch["keys"])[1]) // keys.itemsize
        is_duplicate = np.repeat(
            batch["settled"].to_numpy(zero_copy_only=False), counts
        )
        order = np.argsort(keys)
        repeats = np.flatnonzero(~run_start_mask(keys[order]))
        is_duplicate[order[repeats]] = is_duplicate[order[repeats - 1]] = True
        selected = order[is_duplicate[order]]
        values = values.take(selected)
        return keys[selected].view(np.int64), *(
            values[name].astype(np.int64) for name in dtype.names
        )

    if n_buckets <= max_fan_out:
        packed = _packed(df, extract_entries, n_buckets)
    else:
        n_coarse = math.isqrt(n_buckets)
        salt = spark_partition_id() % math.ceil(4 * n_partitions / n_coarse)
        coarse = _packed(df, extract_entries, n_coarse).withColumn("lane", salt)
        shuffled = coarse.repartition("bucket", "lane").sortWithinPartitions("bucket")
        packed = _packed(shuffled, lambda batch: [unpack(batch)], n_buckets)
    return map_groups(
        packed,
        "bucket",
        keep_duplicates,
        ", ".join(f"{name} long" for name in ("key", *dtype.names)),
    )


def _packed(
    df: DataFrame, extract_entries: EntryExtractor, n_buckets: int
) -> DataFrame:
    """Pack entries into binary arrays, each assigned to a ``bucket`` by key range.

    In each buffer of about a million entries, at most two per key go to that key's bucket. The rest are known
    duplicates, so they are flagged as ``settled`` and spread across all buckets to avoid skew from hot keys.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, values in _buffer_entries(
            entries for batch in batches for entries in extract_entries(batch)
        ):
            order = np.argsort(keys)
            keys = keys[order]
            resolved_mask = np.zeros(len(keys), bool)
            resolved_mask[2:] = keys[2:] == keys[:-2]
            for is_resolved in (False, True):
                selected = np.flatnonzero(resolved_mask == is_resolved)
                if is_resolved:
                    buckets = (
                        np.arange(len(selected)) // _RESOLVED_PER_ROW
                        + int(keys[0]) % n_buckets
                    ) % n_buckets
                else:
                    buckets = ((keys[selected] >> 32) * n_buckets >> 32).astype(
                        np.int64
                    )
                offsets = run_offsets(run_start_mask(buckets))
                arrays = (
                    binary_array(column, offsets)
                    for column in (keys[selected], values.take(order[selected]))
                )
                yield buckets[offsets[:-1]], np.full(
                    len(offsets) - 1, is_resolved
                ), *arrays

    return map_partitions(
        df, assign_buckets, "bucket long, settled boolean, keys binary, details binary"
    )


def _buffer_entries(entries: Iterable[Entries]) -> Iterator[Entries]:
    buffer, count = [], 0
    for keys, values in entries:
        buffer.append((keys, values))
        count += len(keys)
        if count >= _ENTRIES_PER_FLUSH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))
