"""Find the best split for a tree node from its histogram of per-bin label statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from cohortcast.learning.blocks import Branch, Leaves
from cohortcast.learning.coded import BinningScheme

# Treat gains within this factor as tied and pick the first slot, so results don't depend on summation order.
_TIE_TOLERANCE_FACTOR = 1 - 1e-11
# Gains below this fraction of the mean squared label are treated as rounding error.
_GAIN_EPSILON = 1e-24


class Split(NamedTuple):
    """A split on one feature slot. ``left`` holds the threshold, or the categories (of ``n_levels``) that go left."""

    slot: int
    left: list[float]
    n_levels: int = -1


@dataclass
class Node:
    """A tree node covering the rows in ``branch``. ``sums`` holds their label count, sum and sum of squares."""

    branch: Branch | None = None
    depth: int = 0
    sums: np.ndarray | None = None
    gain: float = -1.0
    split: Split = Split(-1, [])
    children: tuple[Node, ...] = ()

    @property
    def mean(self) -> float:
        return float(self.sums[1] / self.sums[0])

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()

    def leaves(self, weight: float) -> Leaves:
        return [
            (node.branch, weight * node.mean)
            for node in self.walk()
            if not node.children
        ]


class Splitter:
    """Evaluates all numeric thresholds, and either single categories or category subsets ordered by mean label."""

    def __init__(self, binning: BinningScheme, min_leaf: int):
        self._thresholds = binning.thresholds
        self._one_hot = binning.one_hot
        self._min_leaf = min_leaf
        self._ends = list(accumulate(binning.sizes()))
        self._slots = list(
            accumulate((block.n_slots for block in binning.encoder.blocks()), initial=0)
        )

    def totals(self, histogram: np.ndarray) -> np.ndarray:
        return histogram[:, : self._ends[0]].sum(axis=1)

    def split(self, node: Node, histogram: np.ndarray) -> None:
        """Split ``node`` in place using the candidate that most reduces squared error, if there is one."""
        predictor_hists = np.split(
            np.where(histogram[0] > 0, histogram, 0.0), self._ends[:-1], axis=1
        )
        side_stats = np.concatenate(
            [self._sides(i, hist) for i, hist in enumerate(predictor_hists)], axis=1
        )
        other_stats = node.sums[:, None] - side_stats
        valid = np.flatnonzero(
            np.minimum(side_stats[0], other_stats[0]) >= self._min_leaf
        )
        side = side_stats[:, valid]
        other = other_stats[:, valid]
        gains = (
            side[0]
            * other[0]
            * np.square((side[1] / side[0] - other[1] / other[0]) / node.sums[0])
        )
        if (
            not gains.max(initial=0.0)
            > _GAIN_EPSILON * abs(node.sums[2]) / node.sums[0]
        ):
            return
        best = np.argmax(gains >= gains.max() * _TIE_TOLERANCE_FACTOR)
        predictor = int(np.searchsorted(self._ends, valid[best], "right"))
        hist = predictor_hists[predictor]
        left_mask, node.split = self._rule(
            predictor, hist, int(valid[best]) - self._ends[predictor] + hist.shape[1]
        )
        node.gain = float(gains[best])
        node.children = tuple(
            Node(
                Branch(node.branch, predictor, mask.tobytes()),
                node.depth + 1,
                hist[:, mask].sum(axis=1),
            )
            for mask in (left_mask, ~left_mask)
        )

    def _sides(self, predictor: int, hist: np.ndarray) -> np.ndarray:
        """Return the label statistics for one side of each candidate split on a predictor."""
        if predictor < len(self._thresholds):
            return hist.cumsum(axis=1)
        return hist if self._one_hot else hist[:, _argsort_by_mean(hist)].cumsum(axis=1)

    def _rule(
        self, predictor: int, hist: np.ndarray, split_idx: int
    ) -> tuple[np.ndarray, Split]:
        """Return the left child's bin mask and the equivalent split on the feature vector."""
        bin_ids = np.arange(hist.shape[1])
        slot = self._slots[predictor]
        n_known = hist.shape[1] - 1
        if predictor < len(self._thresholds):
            return bin_ids <= split_idx, Split(
                slot, [float(self._thresholds[predictor][split_idx])]
            )
        if self._one_hot:
            return bin_ids != split_idx, Split(slot + split_idx, [0.0], 2)
        left_categories = _argsort_by_mean(hist)[: split_idx + 1]
        left_mask = np.isin(bin_ids, left_categories)
        # MLlib routes unseen categories to the child with more categories.
        left_mask[-1] = len(left_categories) > n_known // 2
        return left_mask, Split(slot, sorted(map(float, left_categories)), n_known)


def _argsort_by_mean(hist: np.ndarray) -> np.ndarray:
    means = np.divide(
        hist[1], hist[0], out=np.full(hist.shape[1], np.inf), where=hist[0] > 0
    )
    return np.argsort(means, kind="stable")
