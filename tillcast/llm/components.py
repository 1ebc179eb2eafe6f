"""In-memory and distributed connected components for graphs with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillcast.operators.frames import join_lookup
from tillcast.sources.scratch import materialize


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along edges ``(left[i], right[i])``, labeling each node with its component's smallest id."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def with_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the smallest id reachable from ``id`` via the two-column ``input_edges``.

    Large-star and small-star steps alternate until every node points directly to that id (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The iteration count is roughly logarithmic even for a chain, the edge
    count never grows, and the neighbors of a high-degree node are never collected in one place. Each iteration is
    materialized.
    """
    oriented_edges = input_edges.select(
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    )
    edges = materialize(oriented_edges.filter("high != low").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    labeled_nodes = join_lookup(nodes, edges.toDF("id", "component_id"), ["id"])
    return labeled_nodes.withColumn("component_id", coalesce("component_id", "id"))


def _min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest id among the node and its neighbors."""
    joined = join_lookup(edges, _min_neighbors(edges, "low"), ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest id among them."""
    joined = join_lookup(edges, _min_neighbors(edges, "high"), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
