"""Re-Pair grammar compression of token ids, with random-access decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cohortcast.llm.arrays import (
    mix,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
    sort_with_order,
)

# A rule stores two symbols and a length, so it only saves space when used at least four times.
MIN_USES = 4
MIN_GAIN = 0.05


@dataclass(frozen=True)
class Grammar:
    """A straight-line grammar whose ``sequence`` of symbols expands to the token ids.

    A symbol ``s`` below ``len(terminals)`` encodes the id ``terminals[s]``. Higher symbols are nonterminals: rule
    ``r`` produces ``lefts[r]`` followed by ``rights[r]``, and expands to ``lengths[r]`` ids.
    """

    terminals: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.lengths.astype(np.int64)]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths[self.sequence])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the sequence symbols that overlap that range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        base_offset = self._offsets[first]
        expanded = np.empty(self._offsets[last] - base_offset, np.int64)
        symbols = self.sequence[first:last].astype(np.int64)
        positions = self._offsets[first:last] - base_offset
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= len(self.terminals))
            rules = symbols[nonterminal_indices] - len(self.terminals)
            positions = positions[nonterminal_indices]
            symbols = np.concatenate(
                [self.lefts[rules], self.rights[rules]], dtype=np.int64
            )
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths[symbols[: len(rules)]]]
            )
        return self.terminals[expanded[start - base_offset : stop - base_offset]]


def compress(
    ids: np.ndarray, min_uses: int = MIN_USES, min_gain: float = MIN_GAIN
) -> Grammar:
    """Build a grammar by iteratively replacing frequent symbol pairs with new symbols.

    Each pass creates many rules at once. It replaces every pair occurrence that is more frequent than both
    overlapping pairs, which sequential Re-Pair would also have replaced first. Iteration stops once a pass
    shortens the sequence by no more than the fraction ``min_gain``.
    """
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1)[ids]
    lengths = np.ones(len(terminals), np.int64)
    rules = [np.zeros((2, 0), np.int64)]
    while len(sequence) > min_uses:
        prev_length = len(sequence)
        sequence, pairs = _replace_pairs(sequence, len(lengths), min_uses)
        rules.append(pairs)
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=0)])
        if prev_length - len(sequence) <= min_gain * prev_length:
            break
    return Grammar(terminals, *np.hstack(rules), lengths[len(terminals) :], sequence)


def _replace_pairs(
    sequence: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the shortened sequence, and the new rules' left and right symbols as two rows."""
    sorted_pairs, positions = sort_with_order(sequence[:-1] * n_symbols + sequence[1:])
    offsets = run_offsets(run_start_mask(sorted_pairs))
    counts = np.diff(offsets)
    frequent = np.flatnonzero(counts >= min_uses)
    # Break ties by hash: with symbol order, only the last pair of an ascending run would be replaced.
    frequent = frequent[
        sort_with_order(counts[frequent] << 16 | (mix(frequent) >> 48).view(np.int64))[
            1
        ]
    ]

    # A pair's priority is twice its frequency rank. The low bit selects alternate pairs in a run like "a a a a".
    pair_priorities = np.zeros(len(counts), np.int32)
    pair_priorities[frequent] = 2 * np.arange(1, len(frequent) + 1)
    padded = np.zeros(len(sequence) + 1, np.int32)
    priorities = padded[1:-1]
    priorities[positions] = np.repeat(pair_priorities, counts)
    priorities[::2] |= 1
    local_maxima = np.flatnonzero(
        (priorities > 1) & (priorities > padded[:-2]) & (priorities > padded[2:])
    )

    ranks = (priorities[local_maxima] >> 1) - 1
    has_min_uses = np.bincount(ranks, minlength=len(frequent)) >= min_uses
    selected = np.flatnonzero(has_min_uses[ranks])
    local_maxima = local_maxima[selected]
    sequence[local_maxima] = (n_symbols - 1 + np.cumsum(has_min_uses))[ranks[selected]]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[local_maxima + 1] = False
    return np.compress(keep_mask, sequence), np.array(
        np.divmod(sorted_pairs[offsets[frequent[has_min_uses]]], n_symbols)
    )
