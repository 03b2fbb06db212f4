"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Path lengths shrink geometrically, so even very long paths converge in a few iterations. A node's neighbours are
only aggregated to their minimum and never collected, so components can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import join
from cupel.storage.scratch import materialize, new_scratch_folder


def build_group_edges(
    df: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build an edge from each node to the minimum node of its group, avoiding all-pairs edges."""
    hubs = df.groupBy(*group_cols).agg(
        F.min(node_col).alias("_hub"), F.max(node_col).alias("_last")
    )
    joined = join(
        df,
        hubs.where("_hub < _last").drop("_last"),
        list(group_cols),
        "inner",
        reduced=True,
    )
    return joined.select(node_col, "_hub").toDF("a", "b").where("a != b")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``root``, the minimum node of its component.

    Root nodes have no row of their own.
    """
    edges = (
        input_edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    previous_folder = None
    while True:
        folder = new_scratch_folder(input_edges.sparkSession, "components")
        edges = materialize(edges, folder)
        if previous_folder:
            previous_folder.remove()
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))
        previous_folder = folder


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node from its smaller neighbour to that neighbour's own minimum neighbour."""
    joined = join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = join(edges, _min_neighbours(edges), ["node"], "inner")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node has exactly one root and no root points to another node."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (vertex, as_node, as_root)"
    )
    return (
        roles.groupBy("vertex")
        .agg((F.sum("as_node") + F.max("as_root")).alias("n"))
        .where("n > 1")
        .isEmpty()
    )
