"""Exact substring deduplication: remove every long byte string that occurs earlier in the corpus.

Duplicates are found by merging the Burrows-Wheeler transforms (BWTs) of shards. A single corpus-wide merge would
shuffle every byte once per byte of the window, so Spark first co-locates the candidate duplicates:

1. Each window gets a content-defined anchor. Windows with a unique anchor can't be duplicates.
2. The remaining windows are cut into chunks and bucketed by the location of their anchor's first occurrence (the
   ``home`` column). The anchors of a copied passage share a bucket, so the passage is shuffled in long chunks.
3. Each task distributes the chunks of several buckets across shards, computes each shard's BWT and merges them.
   Intervals whose common prefix spans a full window are duplicates, and only the earliest member of each is kept.
4. A bucket that is too large for one merge is split. Windows left unresolved in the splits are reprocessed with
   longer anchors, so a passage with any number of copies is resolved in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    lag,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cohortcast.llm import bwt
from cohortcast.llm.anchors import MAX_WINDOW, anchored_runs
from cohortcast.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from cohortcast.llm.documents import texts_by_id
from cohortcast.llm.joins import shuffle_hash_join, aggregate_for_skew_join
from cohortcast.llm.shared_keys import Entries, find_duplicate_key_entries
from cohortcast.llm.spans import SPANS_TYPE, Spans
from cohortcast.llm.tasks import Columns, map_groups, map_batch_slices
from cohortcast.llm.workspace import Workspace, stage_result

WINDOW_BYTES = 100
MERGE_BYTES = 1 << 18
_SHARDS_PER_MERGE = 8
_RUN_DETAILS_DTYPE = np.dtype(
    [("doc_id", "i8"), ("origin", "i4"), ("start", "i4"), ("n_windows", "i2")]
)
_MATCH_RESULTS_SCHEMA = "doc_id long, start long, stop long, undecided binary"


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, merge_bytes: int = MERGE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` UTF-8 byte spans and the ``kept`` bytes of each document.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs earlier: in a document with a
    smaller id, or at a lower offset in the same one. Occurrences may overlap but never cross documents, and all are
    matched against the original input. ``removed`` lists maximal spans. A span boundary may fall inside a
    character, so ``kept`` is binary. ``merge_bytes`` is the size of one BWT merge and doesn't affect the result.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and for a duplicate ``doc_id`` the
    greatest text is used. Other columns are ignored.
    """
    if not 1 <= window <= min(MAX_WINDOW, merge_bytes // 4):
        raise ValueError(
            f"The window must be from 1 to {MAX_WINDOW} bytes, and at most a quarter of a merge."
        )
    texts = texts_by_id(docs).select(
        "doc_id", col("text").cast("binary").alias("bytes")
    )
    passages = texts.withColumn("origin", lit(0).cast("long"))
    duplicate_dfs = []
    with Workspace(docs.sparkSession, "substrings") as workspace:
        for anchor_bytes in chain(
            (-(-window // 3), -(-window * 4 // 5)), repeat(window)
        ):
            chunks = _pieces(passages, window, anchor_bytes, merge_bytes, workspace)
            results = workspace.stage(
                _find_duplicate_spans(passages, chunks, window, merge_bytes),
                replacing=chunks,
            )
            duplicate_dfs.append(results.filter("undecided IS NULL"))
            passages = results.selectExpr(
                "doc_id", "undecided AS bytes", "start AS origin"
            ).filter("bytes IS NOT NULL")
            if passages.isEmpty():
                break
        spans = (
            reduce(DataFrame.union, duplicate_dfs)
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "stop")))
        )
        spans = stage_result(spans.toDF("doc_id", "spans"), "repeated-spans")
    schema = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"
    return map_batch_slices(
        shuffle_hash_join(texts, spans, "doc_id", "left"), _remove_spans, schema
    )


def _pieces(
    passages: DataFrame,
    window: int,
    anchor_bytes: int,
    merge_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the spans of ``passages`` whose windows have a duplicate anchor, each with its ``home`` bucket.

    A passage holds the ``bytes`` of a document starting at offset ``origin``. Each window is fully contained in at
    most one span.
    """

    def extract_anchor_runs(batch: pa.RecordBatch) -> Iterator[Entries]:
        doc_ids = batch["doc_id"].to_numpy()
        origins = batch["origin"].to_numpy()
        for keys, rows, starts, counts in anchored_runs(
            *get_bytes_and_offsets(batch["bytes"]), window, anchor_bytes
        ):
            yield keys, np.rec.fromarrays(
                [doc_ids[rows], origins[rows], starts, counts], _RUN_DETAILS_DTYPE
            )

    n_bytes = passages.agg(F.sum(F.length("bytes"))).first()[0] or 0
    expected_runs = 2 * n_bytes // (window - anchor_bytes + 2)
    candidates = workspace.stage(
        find_duplicate_key_entries(
            passages, extract_anchor_runs, _RUN_DETAILS_DTYPE, expected_runs
        )
    )

    # Limit the distinct anchors per bucket so that, once anchors span a full window, half a merge must contain
    # a duplicate.
    bucket_bytes = merge_bytes * 2 // (5 * window)
    location = struct(
        "doc_id", floor((col("origin") + col("start")) / bucket_bytes).alias("stretch")
    )
    bucketed = candidates.join(
        aggregate_for_skew_join(
            candidates, "key", xxhash64(F.min(location)).alias("home")
        ),
        "key",
    )

    by_passage = Window.partitionBy("doc_id", "origin").orderBy("start")
    start = col("start")
    end = col("start") + col("n_windows")
    block_index = floor(start / (merge_bytes // _SHARDS_PER_MERGE))
    is_continuation = (
        (lag(end).over(by_passage) == start)
        & (lag("home").over(by_passage) == col("home"))
        & (lag(block_index).over(by_passage) == block_index)
    )
    chunks = (
        bucketed.withColumn("head", when(is_continuation, None).otherwise(start))
        .withColumn(
            "head",
            F.max("head").over(by_passage.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("doc_id", "origin", "head", "home")
        .agg((F.max(end) + window - 1).alias("stop"))
        .withColumnRenamed("head", "start")
    )
    return workspace.stage(chunks, replacing=candidates)


def _find_duplicate_spans(
    passages: DataFrame, chunks: DataFrame, window: int, merge_bytes: int
) -> DataFrame:
    """Return duplicate and unresolved document spans. Unresolved spans carry their bytes in ``undecided``."""
    n_parts = ceil(F.sum(col("stop") - col("start")) / merge_bytes)
    split_counts = aggregate_for_skew_join(
        chunks, "home", least(n_parts, ceil(count("*") / 2)).alias("n_parts")
    )
    salt = pmod(xxhash64("doc_id", "origin", "start"), "n_parts")
    chunk_struct = struct(
        "start",
        "stop",
        xxhash64("home", salt).alias("group"),
        salt.isNotNull().alias("partial"),
    )
    chunks_by_passage = (
        chunks.join(split_counts.filter("n_parts > 1"), "home", "left")
        .groupBy("doc_id", "origin")
        .agg(collect_list(chunk_struct).alias("pieces"))
    )
    joined = shuffle_hash_join(passages, chunks_by_passage, ["doc_id", "origin"])
    extracted = map_batch_slices(
        joined,
        _extract_chunks,
        "group long, partial boolean, doc_id long, start long, bytes binary",
    )
    return map_groups(
        extracted,
        "group",
        lambda batch: _classify_windows(batch, window),
        _MATCH_RESULTS_SCHEMA,
        merge_bytes // 2,
    )


def _extract_chunks(batch: pa.RecordBatch) -> Columns:
    data, offsets = get_bytes_and_offsets(batch["bytes"])
    rows, starts, stops = Spans.from_arrow(batch["pieces"])
    chunks = batch["pieces"].flatten()
    contents = _slice_byte_ranges(data, offsets[rows] + starts, offsets[rows] + stops)
    starts = batch["origin"].to_numpy()[rows] + starts
    return (
        chunks.field("group"),
        chunks.field("partial"),
        batch["doc_id"].take(rows),
        starts,
        contents,
    )


def _classify_windows(batch: pa.RecordBatch, window: int) -> Columns:
    """Return the maximal runs of duplicate or unresolved windows in the chunks of a batch of complete groups."""
    batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = get_bytes_and_offsets(batch["bytes"])
    window_offsets = lengths_to_offsets(np.diff(offsets) - window + 1)
    duplicate_mask = flag_duplicate_windows(
        batch["bytes"], batch["group"].to_numpy(), window
    )

    is_run_start = run_start_mask(duplicate_mask)
    is_run_start[window_offsets[:-1]] = True
    run_bounds = run_offsets(is_run_start)
    run_starts, lengths = run_bounds[:-1], np.diff(run_bounds) + window - 1
    rows = np.searchsorted(window_offsets, run_starts, "right") - 1
    should_emit = (
        duplicate_mask[run_starts]
        | batch["partial"].to_numpy(zero_copy_only=False)[rows]
    )
    run_starts, lengths, rows = (
        run_starts[should_emit],
        lengths[should_emit],
        rows[should_emit],
    )

    starts_in_chunk = run_starts - window_offsets[rows]
    starts = batch["start"].to_numpy()[rows] + starts_in_chunk
    unresolved_bytes = [
        None if is_duplicate else data[start : start + length].tobytes()
        for is_duplicate, start, length in zip(
            duplicate_mask[run_starts], offsets[rows] + starts_in_chunk, lengths
        )
    ]
    return batch["doc_id"].take(rows), starts, starts + lengths, unresolved_bytes


def flag_duplicate_windows(
    chunks: pa.Array, groups: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask over all windows of ``chunks``, in order, that is true where an earlier window is identical.

    Every chunk must be at least one window long. A group's chunks are assigned to shards round-robin, so that
    their duplicates don't slow down the per-shard BWTs.
    """
    n_windows = np.diff(get_bytes_and_offsets(chunks)[1]) - window + 1
    group_order = np.argsort(groups, kind="stable")
    assignments = [
        group_order[i::_SHARDS_PER_MERGE]
        for i in range(min(_SHARDS_PER_MERGE, len(chunks)))
    ]
    chunk_order = np.concatenate(assignments)
    data, offsets = get_bytes_and_offsets(chunks.take(chunk_order))
    window_ids = np.full(len(data), -1)
    window_ids[concat_ranges(offsets[:-1], n_windows[chunk_order])] = concat_ranges(
        lengths_to_offsets(n_windows)[chunk_order], n_windows[chunk_order]
    )

    is_shard_start = run_start_mask(offsets[:-1] // (bwt.MAX_SHARD_BYTES // 2))
    is_shard_start[
        lengths_to_offsets(np.array([len(indices) for indices in assignments]))[:-1]
    ] = True
    shards = [
        (start, bwt.transform(data[start:stop]))
        for start, stop in pairwise(offsets[run_offsets(is_shard_start)])
    ]
    merged = bwt.merge([shard.last for _, shard in shards], window)

    # Rotations whose window extends past the end of its chunk have no window id and are ignored.
    sorted_ids = window_ids[
        np.concatenate([start + shard.starts for start, shard in shards])[merged.rows]
    ]
    valid_indices = np.flatnonzero(sorted_ids >= 0)
    sorted_ids = sorted_ids[valid_indices]
    intervals = np.cumsum(merged.common < window)[valid_indices]
    earliest_ids = np.full(intervals[-1] + 1, len(sorted_ids))
    np.minimum.at(earliest_ids, intervals, sorted_ids)
    duplicate_mask = np.ones(len(sorted_ids) + 1, bool)
    duplicate_mask[earliest_ids] = False
    return duplicate_mask[:-1]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = get_bytes_and_offsets(batch["bytes"])
    removed = Spans.from_arrow(batch["spans"]).union()
    doc_starts = offsets[removed.rows]
    kept_ranges = zip(
        np.append(0, doc_starts + removed.stops),
        np.append(doc_starts + removed.starts, len(data)),
    )
    kept_bytes = np.concatenate([data[start:stop] for start, stop in kept_ranges])
    removed_before = lengths_to_offsets(removed.stops - removed.starts)[
        np.searchsorted(removed.rows, np.arange(len(offsets)))
    ]
    return (
        batch["doc_id"],
        np.diff(offsets),
        removed.to_arrow(len(batch)),
        binary_array(kept_bytes, offsets - removed_before),
    )


def _slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[bytes]:
    return [
        data[start:stop].tobytes()
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
