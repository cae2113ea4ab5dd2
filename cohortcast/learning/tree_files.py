"""Grown trees as an ordinary MLlib model, by way of its saved format."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.ml import Estimator, Model, regression
from pyspark.sql import SparkSession

from cohortcast.learning.growing import GrownTrees
from cohortcast.learning.splits import Node
from cohortcast.session import create_local_df
from cohortcast.sources import files
from cohortcast.sources.scratch import new_scratch_path

_MODELS = {
    regression.DecisionTreeRegressor: regression.DecisionTreeRegressionModel,
    regression.RandomForestRegressor: regression.RandomForestRegressionModel,
    regression.GBTRegressor: regression.GBTRegressionModel,
}
_NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, "
    "leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)


def as_mllib_model(
    spark: SparkSession, grown: GrownTrees, estimator: Estimator, n_slots: int
) -> Model:
    """The model of ``estimator``'s kind and parameters that has these trees."""
    kind = _MODELS[type(estimator)]
    path = new_scratch_path(spark, "trees")
    given = {param.name: value for param, value in estimator.extractParamMap().items()}

    def card(model: type) -> str:
        parameters = {
            name: value for name, value in given.items() if hasattr(model, name)
        }
        origin = {
            "class": f"org.apache.spark.ml.regression.{model.__name__}",
            "sparkVersion": spark.version,
        }
        shape = {"numFeatures": n_slots, "numTrees": len(grown.roots)}
        return json.dumps(
            {
                **origin,
                **shape,
                "uid": estimator.uid,
                "timestamp": 0,
                "paramMap": parameters,
                "defaultParamMap": {},
            }
        )

    def write(
        name: str, rows: list[tuple], schema: str, file_format: str = "parquet"
    ) -> None:
        create_local_df(spark, rows, schema).coalesce(1).write.save(
            files.join(path, name), file_format
        )

    write("metadata", [(card(kind),)], "value string", "text")
    if kind is regression.DecisionTreeRegressionModel:
        write("data", list(_node_rows(grown.roots[0])), _NODE_SCHEMA)
    else:
        # A forest takes the mean of its trees by itself.
        weights = (
            grown.weights
            if kind is regression.GBTRegressionModel
            else [1.0] * len(grown.roots)
        )
        trees = [
            (tree, card(regression.DecisionTreeRegressionModel), weight)
            for tree, weight in enumerate(weights)
        ]
        write("treesMetadata", trees, "treeID int, metadata string, weights double")
        nodes = [
            (tree, row)
            for tree, root in enumerate(grown.roots)
            for row in _node_rows(root)
        ]
        write("data", nodes, f"treeID int, nodeData struct<{_NODE_SCHEMA}>")
    return kind.load(path)


def _node_rows(root: Node) -> Iterator[tuple]:
    numbers = {id(node): number for number, node in enumerate(root.walk())}
    for node in root.walk():
        count, _, squares = sums = node.sums.tolist()
        variance = max(squares / count - node.mean * node.mean, 0.0)
        children = [numbers[id(child)] for child in node.children] or [-1, -1]
        yield numbers[id(node)], node.mean, variance, sums, round(
            count
        ), node.gain, *children, tuple(node.split)
