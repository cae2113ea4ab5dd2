"""Wu-Manber multi-pattern search for equal-length word sequences in arrays of word ids."""

from __future__ import annotations

import numpy as np

from cohortcast.llm.arrays import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LANE_WORDS = 64


class WuManber:
    """A Wu-Manber matcher built from a matrix of distinct patterns, one per row.

    A cursor points to the last word of a candidate match. The *shift* table maps the block of words ending there to
    the distance the cursor can safely skip. A zero shift means the block may be a pattern suffix, so candidate
    patterns are looked up by their suffix and prefix hashes and verified word by word.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        n_patterns, self.length = patterns.shape
        self.block = min(3, -(-self.length // 3))
        max_shift = self.length - self.block + 1
        self._slot_bits = min(24, (8 * n_patterns * max_shift).bit_length())

        words = patterns.ravel()
        ends = np.arange(1, n_patterns + 1) * self.length - 1
        self.shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(words, ends - shift)] = shift
        buckets = self._buckets(words, ends)
        self._bucket_members = np.argsort(buckets)
        self._bucket_keys = buckets[self._bucket_members]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row of every match in ``words``, including overlapping matches."""
        ends = self.stops(words)
        buckets = self._buckets(words, ends)
        offsets = np.searchsorted(self._bucket_keys, buckets)
        sizes = np.searchsorted(self._bucket_keys, buckets, "right") - offsets
        starts = np.repeat(ends - self.length + 1, sizes)
        rows = self._bucket_members[concat_ranges(offsets, sizes)]
        for i in range(self.length):
            is_match = words[starts + i] == self.patterns[rows, i]
            starts, rows = starts[is_match], rows[is_match]
        return starts, rows

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return candidate end positions (zero shift). The text is split into lanes that are scanned in lockstep."""
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = (
                hashes + words[ends - offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> (64 - self._slot_bits)).astype(np.int64)

    def _buckets(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._slots(words, ends) << self._slot_bits | self._slots(
            words, ends - self.length + self.block
        )
