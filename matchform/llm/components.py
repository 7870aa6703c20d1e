"""Connected components over an edge list with integer ``node`` and ``parent`` columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from matchform.operators.salting import salted_join
from matchform.sources.scratch import IterationCheckpoint

EDGE_SCHEMA = "node long, parent long"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (smallest node) as ``parent``.

    Each iteration applies pointer jumping: a node's edge to its minimum parent is redirected to
    that parent's own minimum parent, and its other edges are rewired to merge the two trees. The
    edge count never grows, and the iteration count is logarithmic in the longest path.
    """
    edges = IterationCheckpoint(
        _canonicalise_edges(input_edges.withColumn("moved", lit(True)))
    )
    while not edges.rows.filter("moved").isEmpty():
        min_parents = edges.rows.groupBy("node").agg(F.min("parent").alias("lowest"))
        jumps = min_parents.select(
            col("node").alias("parent"), col("lowest").alias("above")
        )
        # A parent key can cover a whole component. A node key only has edges pending rewiring.
        joined = salted_join(edges.rows, jumps, ["parent"], ["node"], "left")
        joined = salted_join(
            joined, min_parents, ["node"], ["parent"], counted_in=edges.rows
        )
        is_min_parent = col("parent") == col("lowest")
        updated_edges = joined.select(
            when(is_min_parent, col("node")).otherwise(col("lowest")).alias("node"),
            coalesce("above", "parent").alias("parent"),
            (~is_min_parent | col("above").isNotNull()).alias("moved"),
        )
        # Self-loops are dropped, so they need no further iteration.
        edges.advance(_canonicalise_edges(updated_edges))
    return edges.rows.drop("moved")


def spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce node pairs to a spanning forest within a task, with at most one edge per node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((next_root := root[root]) != root).any():
            root = next_root
    has_parent = nodes != nodes[root]
    return pa.table({"node": nodes[has_parent], "parent": nodes[root[has_parent]]})


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    keys = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    return (
        edges.filter("node != parent")
        .groupBy(*keys)
        .agg(bool_or("moved").alias("moved"))
    )
