"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

The merge follows Holt and McMillan (2014), with the longest common prefix (LCP) computation and the skipping of
resolved blocks from Egidi and Manzini (2017). It reads only the transforms and never compares or sorts suffixes
across shards. Shards are treated as cyclic, so they need no sentinel and may contain any byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cohortcast.llm.arrays import lengths_to_offsets, run_start_mask

MAX_SHARD_BYTES = (1 << 21) - 1


class Transform(NamedTuple):
    """The BWT of one shard. Sorted rotation ``r`` starts at ``starts[r]`` and is preceded by the byte ``last[r]``."""

    last: np.ndarray
    starts: np.ndarray


class Interleave(NamedTuple):
    """The merged row order of several BWTs, with rows numbered consecutively across shards.

    ``common[i]`` is the LCP length of ``rows[i]`` and ``rows[i - 1]``, capped at the merge depth.
    """

    rows: np.ndarray
    common: np.ndarray


def transform(shard: np.ndarray) -> Transform:
    """Compute the BWT of a non-empty byte array, applying prefix doubling to rotations that are still tied."""
    size = len(shard)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    index_bits = size.bit_length()
    depth = (63 - index_bits) // 8
    wrapped = np.resize(shard, size + depth)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= 8
        keys |= wrapped[offset : offset + size]

    starts = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied_starts = np.arange(size)
    while True:
        packed = np.sort(keys << index_bits | tied_starts)
        tied_starts = packed & ((1 << index_bits) - 1)
        is_run_start = run_start_mask(packed >> index_bits)
        starts[rows] = tied_starts
        ranks[tied_starts] = np.maximum.accumulate(rows * is_run_start)
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        if not len(unresolved) or depth >= size:
            return Transform(shard[starts - 1], starts)
        rows = rows[unresolved]
        tied_starts = tied_starts[unresolved]
        keys = ranks[tied_starts] << index_bits | ranks[tied_starts + (depth - size)]
        depth *= 2


def merge(last_columns: Sequence[np.ndarray], depth: int) -> Interleave:
    """Interleave the rows of several BWTs, ordered by their first ``depth`` bytes.

    After iteration *h*, rows are grouped into blocks that share an *h*-byte prefix. Each iteration scans the
    interleave and buckets each row's predecessor by the row's last byte (LF mapping), extending the sorted prefix by
    one byte. A boundary that first appears in iteration *h* + 1 therefore has an LCP of *h*. Only newly split blocks
    can split others, so each iteration visits just those, and long repeats add no work until they diverge.
    """
    last_column = np.concatenate(last_columns)
    size = len(last_column)
    lf_mapping = np.empty(size, np.int32)
    for shard, offset in zip(
        last_columns,
        lengths_to_offsets(np.array([len(shard) for shard in last_columns])),
    ):
        lf_mapping[offset + np.argsort(shard, kind="stable")] = np.arange(
            offset, offset + len(shard)
        )

    indices = np.arange(size, dtype=np.int32)
    order = np.argsort(last_column, kind="stable")
    rows = lf_mapping[order].astype(np.int64)
    is_boundary = run_start_mask(last_column[order])
    lcp = np.where(is_boundary, 0, depth).astype(np.int32)
    block_by_row = np.empty(size, np.int32)
    block_by_row[rows] = active_blocks = np.maximum.accumulate(indices * is_boundary)

    active_rows = rows.copy()
    for prefix_length in range(1, depth):
        if not len(active_rows):
            break
        order = np.argsort(last_column[active_rows], kind="stable")
        predecessors = lf_mapping[active_rows][order].astype(np.int64)
        old_blocks = block_by_row[predecessors]
        is_old_boundary = run_start_mask(old_blocks)
        is_new_boundary = run_start_mask(active_blocks[order]) & ~is_old_boundary

        # Blocks with no new boundary keep their order and are skipped in the next iteration.
        was_split = np.zeros(size, bool)
        was_split[np.compress(is_new_boundary, old_blocks)] = True
        changed = np.flatnonzero(was_split.take(old_blocks))
        active_rows = predecessors[changed]
        is_old_boundary = is_old_boundary[changed]
        is_new_boundary = is_new_boundary[changed]
        active_indices = indices[: len(changed)]
        positions = (
            old_blocks[changed]
            + active_indices
            - np.maximum.accumulate(active_indices * is_old_boundary)
        )
        rows.put(positions, active_rows)
        lcp[np.compress(is_new_boundary, positions)] = prefix_length
        block_by_row[active_rows] = active_blocks = np.maximum.accumulate(
            positions * (is_old_boundary | is_new_boundary)
        )
    return Interleave(rows, lcp)
