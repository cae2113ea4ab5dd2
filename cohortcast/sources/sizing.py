"""Join and shuffle tuning based on input file size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortcast.session import HASH_JOIN_CONF, shuffle_partitions
from cohortcast.sources import files

# Input size at which whole-stage codegen becomes worth its compilation overhead.
LARGE_INPUT_BYTES = 32 << 20
# The JVM does not JIT-compile methods larger than this.
_WHOLE_STAGE_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Compressed files expand considerably in memory; this much input per partition still fits in a hash table.
_BYTES_PER_PARTITION = 8 << 20
# Below this size, skip the hash join hint so that Spark can broadcast.
_HASHED_FROM_BYTES = 2 << 20
# Input bytes per bucket. A single task processes all packed values in a bucket.
_BYTES_PER_BUCKET = 16 << 20


def bucket_count(*dfs: DataFrame) -> int:
    """Return the number of buckets needed to keep each one small, or 0 if the combined input is not large."""
    n_bytes = sum(map(files.input_bytes, dfs))
    return n_bytes // _BYTES_PER_BUCKET + 1 if n_bytes >= LARGE_INPUT_BYTES else 0


def get_scan_conf(*dfs: DataFrame) -> dict[str, str]:
    """Return whole-stage codegen settings for large inputs, to avoid copying rows between operators."""
    return _WHOLE_STAGE_CODEGEN_CONF if bucket_count(*dfs) else {}


def hint_hash_join_if_fits(agg_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to an aggregate whose input size is in the range suited to hashing.

    Spark can't estimate the size of an aggregate, so it would otherwise sort the other side, however wide.
    """
    max_bytes = shuffle_partitions(agg_df.sparkSession) * _BYTES_PER_PARTITION
    return (
        agg_df.hint("shuffle_hash")
        if _HASHED_FROM_BYTES <= files.input_bytes(agg_df) <= max_bytes
        else agg_df
    )


def get_wide_join_conf(
    df: DataFrame, n_partitions: int | None = None
) -> dict[str, str]:
    """Return hash join and whole-stage codegen settings for a large input, with enough partitions to keep each small.

    Spark still uses a sort-merge join if a partition turns out too large to hash at runtime. If the result will be
    repartitioned by the join key into ``n_partitions``, joining with the same count avoids reshuffling the wide rows.
    """
    n_bytes = files.input_bytes(df)
    if n_bytes < LARGE_INPUT_BYTES:
        return {}
    n_partitions = n_partitions or max(
        shuffle_partitions(df.sparkSession), n_bytes // _BYTES_PER_PARTITION
    )
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions)
    }
    return HASH_JOIN_CONF | _WHOLE_STAGE_CODEGEN_CONF | partition_conf
