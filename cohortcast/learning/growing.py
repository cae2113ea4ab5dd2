"""Train decision trees, random forests and boosted trees on large tables using histograms of encoded rows.

MLlib stores four bytes per row and feature slot and scans every slot at every level, even though only one of a
categorical predictor's one-hot slots is set per row. Here, one Spark job per level aggregates labels by node,
predictor and bin. This evaluates the same candidate splits at a per-row cost that is independent of cardinality.
Only the aggregates are collected to the driver.

Split thresholds and per-round boosting samples are the same as MLlib's, so decision trees and boosted models match
MLlib up to rounding and ties. Random forests use different bootstrap samples from the same distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from cohortcast.learning.blocks import (
    Branch,
    Leaves,
    bootstrap_counts,
    squared_errors,
    compute_residuals,
    compute_label_histograms,
)
from cohortcast.learning.coded import EncodedRows, BinningScheme, kept, sum_partials
from cohortcast.learning.regressors import Boosting, Forest, TreeSettings
from cohortcast.learning.splits import Node, Splitter

# Maximum (node, bin) pairs aggregated per job, at 24 bytes each. Remaining nodes are deferred to a later job.
_CELLS_PER_JOB = 2**18
# Number of trees per batch. Their row samples are cached together, along with the boosting residuals.
_ROUNDS_PER_STRETCH = 10
# Maps a task's rows and a sample ID to that sample's feature bundles, labels and row weights.
_Sampler = Callable[[tuple, int], tuple]


@dataclass(frozen=True)
class GrownTrees:
    """A model that predicts the weighted sum of its trees."""

    roots: list[Node]
    weights: list[float]
    max_bins: int

    def leaves(self) -> list[Leaves]:
        return [root.leaves(weight) for root, weight in zip(self.roots, self.weights)]

    def rmse_by_tree(self, rows: EncodedRows, held_out: bool = True) -> list[float]:
        """Return the held-out or training RMSE after each tree is added. The last value is the full model's RMSE."""
        return rmse_curves(rows, [self], held_out)[0]


def rmse_curves(
    rows: EncodedRows, models: Sequence[GrownTrees], held_out: bool = True
) -> list[list[float]]:
    """Compute :meth:`GrownTrees.rmse_by_tree` for jointly trained models in a single scan."""
    leaves_by_model = [model.leaves() for model in models]

    def compute_block_errors(block: tuple) -> np.ndarray:
        _, labels, bundles, _ = block
        return np.concatenate(
            [squared_errors(labels, bundles, trees) for trees in leaves_by_model]
        )

    error_sums = sum_partials(
        rows.bundles(models[0].max_bins, held_out).map(compute_block_errors)
    )
    sums_by_model = np.split(
        error_sums, np.cumsum([len(trees) + 1 for trees in leaves_by_model])[:-1]
    )
    return [np.sqrt(sums[1:] / sums[0]).tolist() for sums in sums_by_model]


def scan_key(rows: EncodedRows, settings: TreeSettings) -> Hashable:
    """Return a grouping key shared by settings that :func:`fit_trees_jointly` can train together."""
    return settings.family, settings.effective(rows.encoder.n_levels).max_bins


def fit_trees(rows: EncodedRows, settings: TreeSettings) -> GrownTrees:
    return fit_trees_jointly(rows, [settings])[0]


def fit_trees_jointly(
    rows: EncodedRows, candidates: Sequence[TreeSettings]
) -> list[GrownTrees]:
    """Fit candidates with the same :func:`scan_key` in shared Spark jobs. Results match fitting each separately."""
    effective_settings = [
        settings.effective(rows.encoder.n_levels) for settings in candidates
    ]
    for settings in effective_settings:
        # Copying the estimator triggers MLlib's parameter validation.
        settings.estimator(rows.label, rows.seed).copy()
    models = [
        GrownTrees([], _tree_weights(settings), settings.max_bins)
        for settings in effective_settings
    ]
    fit_batch = (
        _fit_boosted_trees
        if isinstance(effective_settings[0], Boosting)
        else _fit_bagged_trees
    )
    max_trees = max(settings.n_trees for settings in effective_settings)
    for start in range(0, max_trees, _ROUNDS_PER_STRETCH):
        active = [
            (settings, model)
            for settings, model in zip(effective_settings, models)
            if start < settings.n_trees
        ]
        fit_batch(
            rows, active, range(start, min(start + _ROUNDS_PER_STRETCH, max_trees))
        )
    for settings, model in zip(candidates, models):
        settings.warn_if_stopped(
            node.depth for root in model.roots for node in root.walk()
        )
    return models


def _tree_weights(settings: TreeSettings) -> list[float]:
    if isinstance(settings, Boosting):
        return [1.0] + [settings.learning_rate / 2] * (settings.n_trees - 1)
    return [1 / settings.n_trees] * settings.n_trees


class _PendingTree(NamedTuple):
    """The next tree to train for ``model``, with its effective settings and training sample ID."""

    model: GrownTrees
    used: TreeSettings
    sample: int


def _fit_bagged_trees(
    rows: EncodedRows, fits: Sequence[tuple[TreeSettings, GrownTrees]], trees: range
) -> None:
    """Add a batch of ``trees`` to each model. Trees with the same index share a bootstrap sample across forests."""
    seed = rows.seed
    max_bins = fits[0][0].max_bins
    bootstrap = isinstance(fits[0][0], Forest)

    def add_sample_counts(block: tuple) -> tuple:
        lengths, labels, bundles, _ = block
        ones = np.ones(len(labels), bool)
        return (
            bundles,
            labels,
            {
                i: bootstrap_counts(seed, i, lengths) if bootstrap else ones
                for i in trees
            },
        )

    def sampler(block: tuple, tree_idx: int) -> tuple:
        bundles, labels, counts = block
        return bundles, labels, counts[tree_idx]

    pending_trees = [
        _PendingTree(model, settings, i)
        for i in trees
        for settings, model in fits
        if i < settings.n_trees
    ]
    with kept(rows.bundles(max_bins).map(add_sample_counts)) as cached_rdd:
        _grow_trees(cached_rdd, sampler, pending_trees, rows.coding(max_bins))


def _fit_boosted_trees(
    rows: EncodedRows, fits: Sequence[tuple[Boosting, GrownTrees]], rounds: range
) -> None:
    """Boost as MLlib does: fit the first tree to the label unshrunk, the rest to twice the residual at half rate."""
    max_bins = fits[0][0].max_bins
    prior_trees = [model.leaves() for _, model in fits]
    sample_keys = sorted(
        {
            (settings.subsample, round_idx)
            for settings, _ in fits
            for round_idx in rounds
        }
    )

    def add_residuals(block: tuple) -> tuple:
        _, labels, bundles, sample_masks = block
        residuals = [
            compute_residuals(labels, bundles, trees) if trees else labels
            for trees in prior_trees
        ]
        return (
            bundles,
            residuals,
            dict(zip(sample_keys, map(np.packbits, sample_masks), strict=True)),
        )

    subsample_rates = [settings.subsample for settings, _ in fits]
    with kept(
        rows.bundles(max_bins, draws=sample_keys).map(add_residuals)
    ) as cached_rdd:
        for round_idx in rounds:
            sampler = _round_sampler(
                [model.leaves()[rounds.start :] for _, model in fits],
                subsample_rates,
                round_idx,
            )
            # In the first round, models with the same subsampling rate share a sample.
            pending_trees = [
                _PendingTree(
                    model,
                    settings,
                    (
                        model_idx
                        if round_idx
                        else subsample_rates.index(settings.subsample)
                    ),
                )
                for model_idx, (settings, model) in enumerate(fits)
                if round_idx < settings.n_trees
            ]
            _grow_trees(cached_rdd, sampler, pending_trees, rows.coding(max_bins))


def _round_sampler(
    batch_trees: Sequence[Sequence[Leaves]], rates: Sequence[float], round_idx: int
) -> _Sampler:
    """Build the sampler for a round, updating cached residuals with the ``batch_trees`` fitted so far."""

    def sampler(block: tuple, model_idx: int) -> tuple:
        bundles, cached_residuals, masks = block
        residuals = compute_residuals(
            cached_residuals[model_idx], bundles, batch_trees[model_idx]
        )
        return (
            bundles,
            2.0 * residuals if round_idx else residuals,
            np.unpackbits(masks[rates[model_idx], round_idx], count=len(residuals)),
        )

    return sampler


class _NodeStatsRequest(NamedTuple):
    """A request for a node's histogram. Subtracting it from the parent's gives that of the larger ``sibling``."""

    tree: _PendingTree
    node: Node
    sibling: Node | None = None
    parent_by_code: np.ndarray | None = None


def _grow_trees(
    blocks: RDD,
    sampler: _Sampler,
    pending_trees: Sequence[_PendingTree],
    binning: BinningScheme,
) -> None:
    """Grow trees jointly, aggregating only once for nodes that cover the same rows of the same sample."""
    splitters = {
        min_leaf: Splitter(binning, min_leaf)
        for min_leaf in {tree.used.min_leaf for tree in pending_trees}
    }
    sizes = binning.sizes()
    nodes_per_job = max(_CELLS_PER_JOB // sum(sizes), 1)
    pending: dict[tuple[int, Branch | None], list[_NodeStatsRequest]] = {}

    def enqueue(request: _NodeStatsRequest) -> None:
        pending.setdefault((request.tree.sample, request.node.branch), []).append(
            request
        )

    def split_node(tree: _PendingTree, node: Node, histogram: np.ndarray) -> None:
        if node.depth < tree.used.max_depth:
            splitters[tree.used.min_leaf].split(node, histogram)
        if node.children and node.depth + 1 < tree.used.max_depth:
            smaller, larger = sorted(node.children, key=lambda child: child.sums[0])
            if larger.sums[0] >= tree.used.min_split:
                enqueue(_NodeStatsRequest(tree, smaller, larger, histogram))

    for tree in pending_trees:
        tree.model.roots.append(Node())
        enqueue(_NodeStatsRequest(tree, tree.model.roots[-1]))
    while pending:
        # Process nodes in LIFO order to bound the number of pending requests.
        batch = {
            key: pending.pop(key)
            for key in sorted(list(pending)[-nodes_per_job:], key=itemgetter(0))
        }
        for requests, histogram in zip(
            batch.values(),
            _aggregate_node_stats(blocks, sampler, sizes, list(batch)),
            strict=True,
        ):
            for tree, node, sibling, parent_histogram in requests:
                if sibling is None:
                    node.sums = splitters[tree.used.min_leaf].totals(histogram)
                else:
                    split_node(tree, sibling, parent_histogram - histogram)
                split_node(tree, node, histogram)


def _aggregate_node_stats(
    blocks: RDD,
    sampler: _Sampler,
    sizes: Sequence[int],
    batch: Sequence[tuple[int, Branch | None]],
) -> np.ndarray:
    branches_by_sample = {
        sample: [branch for _, branch in group]
        for sample, group in groupby(batch, itemgetter(0))
    }

    def aggregate_block(block: tuple) -> np.ndarray:
        histograms = []
        for sample, branches in branches_by_sample.items():
            bundles, labels, weights = sampler(block, sample)
            histograms.extend(
                compute_label_histograms(bundles, sizes, labels, weights, branches)
            )
        return np.array(histograms)

    return sum_partials(blocks.map(aggregate_block))
