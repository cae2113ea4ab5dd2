"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from cohortcast.llm.joins import aggregate_for_skew_join
from cohortcast.llm.workspace import Workspace


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has two integer columns. The edge count never grows and the iteration count is polylogarithmic.
    Each iteration is checkpointed to ``workspace``, so executor loss only requires recomputing part of one iteration.
    """
    pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = workspace.stage(
        pairs.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = workspace.stage(_small_star(_large_star(edges)), replacing=edges)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("node"), col("root").alias("neighbour"))
    backward = struct(col("root").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("least < node AND degree > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = edges.join(_min_neighbours(edges), "node")
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
