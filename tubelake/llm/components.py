"""Connected components of a link table: distributed union-find by alternating stars.

Each round hangs every node under its smallest neighbour, so trees flatten to
stars in few rounds. All steps are aggregations and joins; no component is ever
gathered in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.runtime import shared_dir


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (node, smallest node reachable) that connect what the links a-b connect; at most one per node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    parent = np.arange(len(nodes))
    while True:
        px, py = parent[x], parent[y]
        apart = px != py
        if not apart.any():
            break
        x, y, px, py = x[apart], y[apart], px[apart], py[apart]
        np.minimum.at(parent, np.maximum(px, py), np.minimum(px, py))
        while True:
            above = parent[parent]
            if np.array_equal(above, parent):
                break
            parent = above
    moved = parent != np.arange(len(nodes))
    return nodes[moved], nodes[parent[moved]]


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b) but the roots; a root is the smallest node reachable.

    Links may repeat, run either way or join a node to itself. Nodes are of any
    ordered type; links with a null end are left out. No links give no rows.
    """
    shared_dir(links.sparkSession)
    edges = links.where(F.col("a") != F.col("b")) \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        # Larger neighbours move under the smallest one, the node itself included.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), F.least("a", "low").alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(low, F.col("a") == F.col("at")) \
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Then the smaller neighbours of each node, and the node, do.
        least = large.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), "low")
        moved = large.join(least, F.col("a") == F.col("at"))
        edges = moved.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")) \
            .select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct().checkpoint()
