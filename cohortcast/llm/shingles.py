"""Word shingle sets for documents, and exact Jaccard clustering within a small group of sets."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cohortcast.llm.arrays import (
    mix,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from cohortcast.llm.words import WHITESPACE, split_words

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 1 << 21


class ShingleSets(NamedTuple):
    """Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``: distinct 64-bit shingle hashes in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build the set of ``width``-word shingles for each text, lowercasing ASCII letters.

        A text with fewer than ``width`` words yields one shingle, or an empty set if it has no words.
        """
        words = split_words(texts, WHITESPACE, lower=True)
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that a short one still fills a shingle.
        starts = words.offsets[:-1] + np.arange(len(texts)) * width
        padded = np.zeros(len(words.ids) + (len(texts) + 1) * width, np.uint64)
        padded[concat_ranges(starts, n_words)] = words.vocabulary_hashes()[words.ids]
        combined = np.zeros(len(padded) - width, np.uint64)
        for i in range(width):
            combined ^= combined >> 29
            combined *= _WORD_HASH_MULTIPLIER
            combined += padded[i : i - width]

        counts = np.maximum(n_words - width + 1, n_words > 0)
        hashes = mix(combined[concat_ranges(starts, counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return cls(hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(self.offsets.tolist())
        ]

    def only(self, mask: np.ndarray) -> ShingleSets:
        """Return the sets where ``mask`` is true."""
        return ShingleSets(
            self.hashes[np.repeat(mask, self.sizes)],
            lengths_to_offsets(self.sizes[mask]),
        )

    def between(self, start: int, stop: int) -> ShingleSets:
        """Return the sets with indices in ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def components(self, threshold: Fraction) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Two sets share an edge if their Jaccard similarity is at least ``threshold``. All sets must be non-empty.
        """
        intersections = self._intersection_sizes()
        unions = self.sizes[:, None] + self.sizes - intersections
        adjacency = (
            intersections * threshold.denominator >= unions * threshold.numerator
        )
        labels = np.arange(len(adjacency))
        while True:
            min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
            if (min_labels == labels).all():
                return labels
            labels = min_labels[min_labels]

    def _intersection_sizes(self) -> np.ndarray:
        """Compute pairwise intersection sizes as ``M.T @ M``, where ``M`` is the membership matrix of shared shingles."""
        n_sets = len(self.offsets) - 1
        order = np.argsort(self.hashes)
        is_first = run_start_mask(self.hashes[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        shingle_ids = np.cumsum(is_first[is_shared]) - 1
        set_ids = offsets_to_parent_indices(self.offsets)[order[is_shared]]

        intersections = np.zeros((n_sets, n_sets), np.int64)
        n_shingles = np.count_nonzero(is_first[is_shared])
        block_size = max(1, _MATRIX_CELLS // n_sets)
        for block_start in range(0, n_shingles, block_size):
            start, stop = np.searchsorted(
                shingle_ids, (block_start, block_start + block_size)
            )
            membership = np.zeros(
                (min(block_size, n_shingles - block_start), n_sets), np.float32
            )
            membership[shingle_ids[start:stop] - block_start, set_ids[start:stop]] = 1
            intersections += (membership.T @ membership).astype(np.int64)
        np.fill_diagonal(intersections, self.sizes)
        return intersections
