"""Hash-based key uniqueness check for large tables that avoids grouping by key.

Distinct hashes imply distinct keys. Tasks sort their hashes and emit one binary chunk per hash range, so the shuffle
has few rows and eight bytes per key. Equal hashes may be collisions, so the caller must then compare the actual keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortcast.session import UNLIMITED_ARROW_BYTES_CONF, default_settings
from cohortcast.sources.sizing import bucket_count

# Number of Arrow batches that a task sorts at a time.
_BATCHES_PER_SORT = 200


def counts_if_distinct(
    df: DataFrame, key_hash: Column, group_id: Column, n_groups: int
) -> list[int] | None:
    """Return the row count per zero-based ``group_id`` if the 64-bit ``key_hash`` is unique across all rows.

    Returns None if a hash is duplicated, or if ``df`` is small enough that grouping by key is cheaper.
    """
    n_buckets = bucket_count(df)
    if not n_buckets:
        return None
    bucket_bounds = np.arange(1, n_buckets, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_buckets
    )

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, _BATCHES_PER_SORT)):
            hashes, group_ids = (
                column.to_numpy()
                for column in pa.Table.from_batches(buffered_batches).columns
            )
            hashes = np.sort(hashes.view(np.uint64))
            chunks = np.split(hashes, np.searchsorted(hashes, bucket_bounds))
            # Deduplicate so that a frequent hash doesn't skew its bucket. Row counts still include the duplicates.
            payloads = [
                np.append(chunk[:1], chunk[1:][chunk[1:] != chunk[:-1]]).tobytes()
                for chunk in chunks
            ]
            counts = [np.bincount(group_ids, minlength=n_groups).tolist()] + [[]] * (
                n_buckets - 1
            )
            yield pa.record_batch(
                {"bucket": np.arange(n_buckets), "hashes": payloads, "counts": counts}
            )

    def aggregate_bucket(chunks: pa.Table) -> pa.Table:
        hashes = np.sort(
            np.frombuffer(b"".join(chunks["hashes"].to_pylist()), np.uint64)
        )
        n_distinct = len(hashes) - int(np.count_nonzero(hashes[1:] == hashes[:-1]))
        counts = (
            chunks["counts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_groups)
            .sum(axis=0)
        )
        return pa.table({"n_distinct": [n_distinct], "counts": [counts.tolist()]})

    chunks_df = df.select(key_hash.alias("hash"), group_id.alias("kind")).mapInArrow(
        partition_hashes, "bucket bigint, hashes binary, counts array<bigint>"
    )
    buckets_df = chunks_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, "n_distinct bigint, counts array<bigint>"
    )
    totals_df = buckets_df.agg(
        F.sum("n_distinct"), *[F.sum(col("counts")[i]) for i in range(n_groups)]
    )
    with default_settings(df.sparkSession, UNLIMITED_ARROW_BYTES_CONF):
        n_distinct, *counts = (total or 0 for total in totals_df.first())
    return counts if n_distinct == sum(counts) else None
