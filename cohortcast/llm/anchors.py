"""Content-defined anchors (minimizers): identical windows get the same anchor regardless of position."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cohortcast.llm.arrays import mix, run_start_mask

_POSITION_BITS = 14
_CHUNK_BYTES = (1 << _POSITION_BITS) - 1
MAX_WINDOW = _CHUNK_BYTES // 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    Run ``i`` has anchor key ``keys[i]`` and covers ``counts[i]`` windows from offset ``starts[i]`` of text ``rows[i]``.
    """

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[AnchoredRuns]:
    """Group all windows of the texts delimited by ``offsets`` into runs, so that identical windows share a run key.

    A window's anchor is its substring of ``anchor_size`` bytes with the minimum hash. A window can only be a duplicate
    if another run has the same key as its own. Data is processed in fixed-size chunks, regardless of text length.
    """
    ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.column_stack([offsets[:-1], ends]).ravel()
    for chunk_start in range(
        0, len(data) - window_size + 1, _CHUNK_BYTES - window_size + 1
    ):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _CHUNK_BYTES], anchor_size
        )
        minimizers = _sliding_window_min(hashes, window_size - anchor_size + 1)
        local_boundaries = (
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, (chunk_start, chunk_start + len(minimizers))
                    )
                )
            ]
            - chunk_start
        )
        is_run_start = run_start_mask(minimizers)
        is_run_start[local_boundaries] = True
        starts = np.flatnonzero(is_run_start)
        keys = hashes[(minimizers[starts] & ((1 << _POSITION_BITS) - 1)).view(np.int64)]
        segments = np.searchsorted(boundaries, starts + chunk_start, "right") - 1

        # Periodic text repeats the same key every period. Two runs are enough to detect the duplicate.
        is_first = run_start_mask(keys) | run_start_mask(segments)
        keep_mask = is_first | np.append(True, is_first[:-1])
        starts = starts[keep_mask]
        keys = keys[keep_mask]
        segments = segments[keep_mask]
        counts = np.diff(starts, append=len(minimizers))

        # Odd segments contain windows that would cross into the next text.
        in_bounds = segments % 2 == 0
        rows = segments[in_bounds] // 2
        yield AnchoredRuns(
            mix(keys[in_bounds]),
            rows,
            starts[in_bounds] + chunk_start - offsets[rows],
            counts[in_bounds],
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly doubling the hashed length."""
    hashed_length = 8 if length >= 8 else 1
    hashes = np.ndarray(
        len(data) - hashed_length + 1, f"<u{hashed_length}", data, strides=1
    ).astype(np.uint64)
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        combined = hashes[:-step] * _HASH_MULTIPLIER
        combined ^= combined >> 32
        combined *= _HASH_MULTIPLIER + np.uint64(2 * hashed_length)
        combined += hashes[step:]
        hashes = combined
        hashed_length = hashed_length + step
    return hashes


def _sliding_window_min(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum rehashed value in each window of ``width`` hashes, with its first position in the low bits."""
    minima = hashes * _HASH_MULTIPLIER
    minima &= ~np.uint64((1 << _POSITION_BITS) - 1)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima
