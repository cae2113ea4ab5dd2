"""Left joins that keep every left row exactly once.

Keys are matched exactly and null keys never match. With ``validate``, a join checks its cardinality first;
pass ``validate=False`` when the keys are already known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from cohortcast.functions.missing import as_category
from cohortcast.functions.names import named, quoted
from cohortcast.operators.checks import KeyedTable, require_unique_keys
from cohortcast.operators.columns import prune_columns
from cohortcast.session import shuffle_partitions
from cohortcast.sources import files

BROADCAST_BYTES = 64 << 20
# Assumed maximum ratio of in-memory size to compressed file size. Lookups that might not fit are measured.
FILE_EXPANSION = 32
# In a shuffle join, a key with more than this fraction of the rows is salted across all partitions.
HOT_KEY_FRACTION = 0.001
# A stream's hot keys aren't known in advance, so every key is salted across this many partitions.
STREAM_SALT_BUCKETS = 32

_CODE = "_lookup_code"
_SALT = "_salt"
_LOOKUP_SALT = "_lookup_salt"


def suffix_collisions(
    df: DataFrame, existing_cols: Iterable[str], key: str, suffix: str | None
) -> DataFrame:
    """Append ``suffix`` to non-key columns whose names collide with ``existing_cols``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_cols}
    colliding = [
        name for name in df.columns if name != key and name.lower() in lowercase_names
    ]
    if not colliding:
        return df
    lowercase_names |= {name.lower() for name in df.columns}
    unresolved = [
        name for name in colliding if (name + (suffix or "")).lower() in lowercase_names
    ]
    if unresolved:
        raise ValueError(
            f"Both sides of the join have {unresolved}; give a suffix that tells them apart."
        )
    return df.withColumnsRenamed({name: name + suffix for name in colliding})


def join_one_to_one(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffix: str | None = None,
    validate: bool = True,
) -> DataFrame:
    """Left join a table with at most one row per key. Duplicate keys on either side fail validation."""
    if validate:
        require_unique_keys(
            {
                "the left table": KeyedTable(left, on),
                "the right table": KeyedTable(right, on),
            }
        )
    return left.join(suffix_collisions(right, left.columns, on, suffix), on, "left")


def update_matched(df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Update matched rows with the values, including nulls, from ``updates_df``, which must be unique on ``key``."""
    columns = [name for name in updates_df.columns if name != key]
    packed_df = updates_df.select(key, struct(*map(quoted, columns)).alias("_new"))
    joined_df = join_one_to_one(df, packed_df, key, validate=False)
    new_values = col("_new")
    replacements = {
        name: when(new_values.isNotNull(), new_values[name]).otherwise(named(name))
        for name in columns
    }
    return joined_df.withColumns(replacements).select(*map(quoted, df.columns))


def fits_broadcast(lookup: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether ``lookup`` is small enough to broadcast, using file sizes and falling back to a scan."""
    if files.is_small_file_scan(lookup, max_bytes // FILE_EXPANSION):
        return True
    row_text = concat_ws("", *[as_category(name) for name in lookup.columns])
    row_bytes = octet_length(row_text) + 16 * (len(lookup.columns) + 1)
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def join_many_to_one(
    left: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str | None = None,
    suffix: str | None = None,
    validate: bool = True,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join a lookup table. Duplicate keys in the lookup fail validation.

    A small lookup is broadcast to avoid shuffling ``left``. A larger one is joined with hot keys
    salted, so that no single task receives all rows of a skewed key.
    """
    right_on = right_on or left_on
    if validate:
        require_unique_keys({"the lookup table": KeyedTable(lookup, right_on)})
    lookup = suffix_collisions(
        lookup.withColumnRenamed(right_on, _CODE), left.columns, _CODE, suffix
    )
    if fits_broadcast(lookup, broadcast_bytes):
        return left.join(broadcast(lookup), named(left_on) == col(_CODE), "left").drop(
            _CODE
        )
    return _join_salted(left, lookup, left_on)


def _join_salted(left: DataFrame, lookup: DataFrame, left_on: str) -> DataFrame:
    """Left join with hot and null keys salted, replicating only the lookup rows for hot keys."""
    join_key = named(left_on)
    n_salts = shuffle_partitions(left.sparkSession)
    if left.isStreaming:
        n_salts = min(n_salts, STREAM_SALT_BUCKETS)
        is_hot = lit(True)
        is_replicated = lit(True)
    else:
        hot_keys = (
            left.select(join_key.alias("code"))
            .dropna()
            .freqItems(["code"], HOT_KEY_FRACTION)
            .first()[0]
        )
        is_hot = join_key.isNull() | join_key.isin(hot_keys)
        is_replicated = col(_CODE).isin(hot_keys)
    # Salting by input partition distributes even identical rows and is deterministic across task retries.
    salted_df = left.withColumn(
        _SALT, when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    max_salt = when(is_replicated, n_salts - 1).otherwise(0)
    replicated_df = lookup.withColumn(_LOOKUP_SALT, explode(sequence(lit(0), max_salt)))
    join_condition = (join_key == col(_CODE)) & (col(_SALT) == col(_LOOKUP_SALT))
    return salted_df.join(replicated_df, join_condition, "left").drop(
        _CODE, _SALT, _LOOKUP_SALT
    )


def rollup_code(
    df: DataFrame,
    code_col: str,
    mapping_df: DataFrame,
    fine_col: str,
    coarse_col: str,
    output_col: str,
    validate: bool = True,
) -> DataFrame:
    """Add ``output_col`` with the coarse code for each fine code in ``code_col``. Unknown or null codes map to null."""
    lookup_df = prune_columns(
        mapping_df, keep=[fine_col, coarse_col], rename={coarse_col: output_col}
    )
    return join_many_to_one(df, lookup_df, code_col, fine_col, validate=validate)


def flatten_dimension(
    base: KeyedTable,
    extensions: Sequence[DataFrame] = (),
    parents: Sequence[tuple[str, KeyedTable]] = (),
    validate: bool = True,
) -> DataFrame:
    """Flatten a snowflake dimension to one row per ``base`` row.

    ``extensions`` share the base table's key. ``parents`` holds (foreign key, referenced table) pairs
    that are joined in order, so a foreign key may come from an earlier parent.
    """
    flat_df = base.frame
    if validate:
        extension_tables = {
            f"extension {i}": KeyedTable(df, base.key)
            for i, df in enumerate(extensions, 1)
        }
        parent_tables = {
            f"the parent behind {foreign_key}": parent
            for foreign_key, parent in parents
        }
        require_unique_keys(
            {"the base table": base, **extension_tables, **parent_tables}
        )
    for extension_df in extensions:
        flat_df = join_one_to_one(flat_df, extension_df, base.key, validate=False)
    for foreign_key, parent in parents:
        flat_df = join_many_to_one(
            flat_df, parent.frame, foreign_key, parent.key, validate=False
        )
    return flat_df
