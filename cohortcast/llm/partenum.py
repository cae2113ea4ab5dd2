"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets are guaranteed to share a signature.

Sets with Jaccard similarity of at least *t* have sizes within a factor of *t* and a Hamming distance of at most
``(|a| + |b|)(1 - t) / (1 + t)``. Set sizes are divided into bands, and each pair is matched in the band of its
larger set. Within a band, the feature domain is partitioned into groups and each group into ``CELLS`` cells. Each
leave-one-out subset of a group's cells yields a signature: a hash of the set's elements in those cells. The number
of groups exceeds half the distance, so some group has at most one difference, and the subset excluding it matches.

Slightly more groups are used than required, so similar sets share several signatures. Each set can then prune its
most frequent ones (prefix filtering), which stops empty subsets and boilerplate from generating candidate pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from cohortcast.llm.arrays import mix, lengths_to_offsets, concat_ranges
from cohortcast.llm.shingles import ShingleSets

CELLS = 3
_BAND_RATIO = Fraction(8, 5)
_FIRST_BAND = 16
_LARGEST_SET = 1 << 31
_GROUP_SURPLUS = 1.2
_EXTRA_GROUPS = 8


class Signatures(NamedTuple):
    """Signatures for a batch of sets, stored as one run per (set, band) pair with run lengths in ``counts``.

    Under any global ordering of signatures, similar sets still share a signature after each prunes the last
    ``spares`` entries of its run.
    """

    keys: np.ndarray
    counts: np.ndarray
    sets: np.ndarray
    bands: np.ndarray
    spares: np.ndarray


class PartEnum:
    """The signature scheme for a given threshold, defined by its size bands and the number of groups per band."""

    def __init__(self, threshold: Fraction) -> None:
        self.threshold = threshold
        upper_bounds = [_FIRST_BAND]
        while upper_bounds[-1] * threshold < _LARGEST_SET:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / threshold))
            )
        self._tops = np.array(upper_bounds)
        min_groups = (self._max_distance(2 * self._tops) + 1) / 2
        self._groups = (
            np.ceil(_GROUP_SURPLUS * min_groups).astype(np.int64) + _EXTRA_GROUPS
        )

    def expected_signatures(self, n_sets: int, n_elements: int) -> int:
        """Return a high-side estimate of the signature count for ``n_sets`` sets with ``n_elements`` in total."""
        return 2 * CELLS * (_EXTRA_GROUPS * n_sets + self._max_distance(2 * n_elements))

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Compute signatures for each non-empty set in its own band, and in the next if a match could fall there."""
        non_empty = np.flatnonzero(sets.sizes)
        max_match_sizes = (
            sets.sizes * self.threshold.denominator // self.threshold.numerator
        )
        own_bands = np.searchsorted(self._tops, sets.sizes[non_empty])
        spans_next = max_match_sizes[non_empty] > self._tops[own_bands]
        set_ids = np.concatenate([non_empty, non_empty[spans_next]])
        bands = np.concatenate([own_bands, own_bands[spans_next] + 1])
        sizes = sets.sizes[set_ids]
        n_groups = self._groups[bands]
        keys, is_empty = self._enumerate(
            sets.hashes[concat_ranges(sets.offsets[set_ids], sizes)], sizes, bands
        )

        # The first difference in a group changes all but one of its signatures; a second can change the remaining one.
        distance = self._max_distance(
            sizes + np.minimum(max_match_sizes[set_ids], self._tops[bands])
        )
        counts = CELLS * n_groups
        n_prunable = (
            counts - distance - (CELLS - 2) * np.minimum(distance, n_groups) - 1
        )

        # Empty subsets sort last. If a set can't prune all of them, it keeps every signature.
        n_empty = np.diff(lengths_to_offsets(is_empty)[lengths_to_offsets(counts)])
        can_prune = n_empty <= n_prunable
        keys = keys[~(is_empty & np.repeat(can_prune, counts))]
        return Signatures(
            keys,
            counts - n_empty * can_prune,
            set_ids,
            bands,
            (n_prunable - n_empty) * can_prune,
        )

    def _max_distance(self, total_size: np.ndarray | int) -> np.ndarray | int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def _enumerate(
        self, hashes: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each cell, return the signature of its group excluding that cell, and whether that subset is empty."""
        n_cells = CELLS * self._groups[bands]
        cell_offsets = lengths_to_offsets(n_cells)
        # Cells are hash ranges, so the elements of a sorted set are already grouped by cell.
        cells = (hashes >> 33).view(np.int64) * np.repeat(n_cells, sizes) >> 31
        counts = np.bincount(
            cells + np.repeat(cell_offsets[:-1], sizes), minlength=cell_offsets[-1]
        )
        sums = np.diff(
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])[
                lengths_to_offsets(counts)
            ]
        )

        def sum_other_cells(values: np.ndarray) -> np.ndarray:
            return (
                np.repeat(sum(values[cell::CELLS] for cell in range(CELLS)), CELLS)
                - values
            )

        subset_ids = concat_ranges(bands << 40, n_cells).view(np.uint64)
        return mix(sum_other_cells(sums) + subset_ids), sum_other_cells(counts) == 0
