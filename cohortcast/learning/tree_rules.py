"""Compile small tree models to a column expression over raw predictors, so scoring needs no feature vectors."""

from __future__ import annotations

from bisect import bisect_right
from functools import cache
from itertools import accumulate
from typing import Any

from pyspark.ml import Model
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, coalesce, lit, when

from cohortcast.functions.missing import as_category, as_number
from cohortcast.learning.encoding import FeatureEncoderModel

# Larger trees would generate methods too large for the JVM to compile.
_MAX_NODES = 63
# An ensemble is never compiled into a single method, so it is limited only by query plan size.
_MAX_ENSEMBLE_NODES = 1_000
# A longer chain of additions would nest too deeply.
_MAX_COMPILED_TREES = 32


def tree_expression(regressor: Model, encoder: FeatureEncoderModel) -> Column | None:
    """Return the model's prediction as a column expression, or None if the model is unsupported.

    Supports small tree models over numeric features and one-hot categories with in-memory vocabularies.
    """
    if not _is_small(regressor):
        return None
    medians, modes, categories, one_hot = map(
        encoder.getOrDefault, ("medians", "modes", "categories", "one_hot")
    )
    if not one_hot or any(isinstance(levels, int) for levels in categories.values()):
        return None
    blocks = encoder.blocks()
    offsets = list(accumulate((block.n_slots for block in blocks), initial=0))

    @cache
    def impute(name: str) -> Column:
        if name in medians:
            return coalesce(as_number(name), lit(medians[name]))
        return coalesce(as_category(name), lit(modes[name]))

    def compile_node(node: Any) -> Column | float:
        if not node.numDescendants():
            return node.prediction()
        split = node.split()
        left = compile_node(node.leftChild())
        right = compile_node(node.rightChild())
        slot = split.featureIndex()
        block_index = bisect_right(offsets, slot) - 1
        name = blocks[block_index].predictor
        if name in medians:
            return when(impute(name) <= split.threshold(), left).otherwise(right)
        on_match, on_mismatch = (
            (left, right) if split.leftCategories()[0] else (right, left)
        )
        return when(
            impute(name) == categories[name][slot - offsets[block_index]], on_match
        ).otherwise(on_mismatch)

    tree_exprs = [
        lit(compile_node(tree._java_obj.rootNode()))
        for tree in getattr(regressor, "trees", [regressor])
    ]
    if isinstance(regressor, GBTRegressionModel):
        return _sum(
            [
                expr * weight
                for expr, weight in zip(tree_exprs, regressor.treeWeights, strict=True)
            ]
        )
    return (
        _sum(tree_exprs) / len(tree_exprs)
        if isinstance(regressor, RandomForestRegressionModel)
        else tree_exprs[0]
    )


def _is_small(regressor: Model) -> bool:
    if isinstance(regressor, GBTRegressionModel | RandomForestRegressionModel):
        return regressor.totalNumNodes <= _MAX_ENSEMBLE_NODES
    return (
        isinstance(regressor, DecisionTreeRegressionModel)
        and regressor.numNodes <= _MAX_NODES
    )


def _sum(terms: list[Column]) -> Column:
    """Sum ``terms`` in order. Spark interprets ``aggregate`` and compiles the remaining terms into small methods."""
    n_interpreted = max(len(terms) - _MAX_COMPILED_TREES, 1)
    return sum(
        terms[n_interpreted:],
        aggregate(array(*terms[:n_interpreted]), lit(0.0), lambda acc, x: acc + x),
    )
