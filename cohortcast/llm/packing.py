"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cohortcast.errors import DataCheckError
from cohortcast.llm.arrays import (
    binary_array,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from cohortcast.llm.documents import texts_by_id
from cohortcast.llm.joins import shuffle_hash_join
from cohortcast.llm.tasks import Columns, map_groups, map_batch_slices
from cohortcast.llm.tokenization import broadcast_encoder
from cohortcast.llm.workspace import stage_result

CAPACITY = 4096
SHARD_CHUNKS = 32_768


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into ``capacity``-token chunks; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document), ``length`` and ``ids``
    (little-endian uint32 token ids). Null or empty text yields one chunk containing ``end_id``. Rows with a null
    ``doc_id`` are dropped, and duplicate ids use the lexicographically greatest text. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encoder.value.encode(batch["text"])
        chunk_counts = -(-np.diff(offsets) // capacity)
        chunk_indices = concat_ranges(0, chunk_counts)
        bounds = np.append(
            np.repeat(offsets[:-1], chunk_counts) + chunk_indices * capacity,
            len(token_ids),
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), chunk_counts)
        return (
            doc_ids,
            chunk_indices,
            chunk_indices * capacity,
            np.diff(bounds),
            binary_array(token_ids, bounds),
        )

    return map_batch_slices(
        texts_by_id(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_CHUNKS
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` using best-fit decreasing bin packing.

    Chunks are keyed by ``doc_id`` and ``piece``, which also break ties on ``length``. They are hash-partitioned into
    shards of about ``shard_pieces`` chunks, which have the same length distribution and are packed independently, at
    a cost of about one partially filled sequence per shard. Packing uses only those three columns; the rest are
    joined back. Existing ``sequence_id`` and ``offset`` columns are overwritten. Raises ``DataCheckError`` if a
    chunk's length is out of range or any of the three columns is null.
    """
    chunks = stage_result(chunks.drop("sequence_id", "offset"), "pieces")
    is_valid = coalesce(col("length").between(1, capacity), lit(False))
    is_valid &= col("doc_id").isNotNull() & col("piece").isNotNull()
    n_chunks, n_invalid = chunks.agg(count("*"), count_if(~is_valid)).first()
    if n_invalid:
        raise DataCheckError(
            f"{n_invalid} pieces lack an id, a number or a length from 1 to {capacity}."
        )
    n_shards = max(1, -(-n_chunks // shard_pieces))

    def pack_shards(batch: pa.RecordBatch) -> Columns:
        shards, doc_ids, chunk_indices, lengths = (
            column.to_numpy() for column in batch.columns
        )
        order = np.lexsort((chunk_indices, doc_ids, -lengths, shards))
        shard_bounds = pairwise(run_offsets(run_start_mask(shards)))
        bins, offsets = np.hstack(
            [
                best_fit(lengths[order[start:end]], capacity)
                for start, end in shard_bounds
            ]
        )
        return doc_ids[order], chunk_indices[order], bins * n_shards + shards, offsets

    sizes = chunks.select(
        pmod(xxhash64("doc_id", "piece"), n_shards).alias("shard"),
        "doc_id",
        "piece",
        "length",
    )
    assignments = map_groups(
        sizes,
        "shard",
        pack_shards,
        "doc_id long, piece int, sequence_id long, offset long",
    )
    return shuffle_hash_join(chunks, assignments, ["doc_id", "piece"])


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    assembled = sequences.select(
        "sequence_id", "pieces.doc_id", "pieces.offset", token_ids
    )
    return assembled.toDF("sequence_id", "doc_ids", "offsets", "ids")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items in order using best-fit bin packing. Return a two-row array of bin ids and offsets."""
    open_bins = OpenBins(capacity)
    assignments, n_bins = [], 0
    for length in lengths.tolist():
        free_space = open_bins.tightest(length)
        if free_space:
            bin_id = open_bins.take(free_space)
        else:
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        assignments.append((bin_id, capacity - free_space))
        if free_space > length:
            open_bins.put(free_space - length, bin_id)
    return np.array(assignments, np.int64).reshape(-1, 2).T


class OpenBins:
    """Open bins indexed by free space, backed by a segment tree with one leaf per free-space value.

    A leaf stores its value if some bin has exactly that much free space, and 0 otherwise; an internal node stores
    the maximum of its children. Every operation is O(log capacity), regardless of the number of open bins.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def tightest(self, length: int) -> int:
        """Return the smallest free space among bins that can fit ``length``, or 0 if none can."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return 0
        while node < self._leaves:
            node = 2 * node if tree[2 * node] >= length else 2 * node + 1
        return tree[node]

    def take(self, free_space: int) -> int:
        """Remove a bin with exactly ``free_space`` remaining and return its id."""
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id

    def put(self, free_space: int, bin_id: int) -> None:
        self._bins[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2
