"""Connected components, for small in-memory graphs within a task and for DataFrames of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tablegate.operators.relational import aggregate
from tablegate.operators.skew import join_salted
from tablegate.sources.scratch import materialize


def component_labels(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` is a materialized DataFrame of ``node`` and a smaller ``parent``. Each iteration keeps
    only a node's smallest parent and shortcuts to its grandparent, transferring the node's other
    edges to the parents (Liu and Tarjan 2019). Path lengths halve and the edge count never grows.
    """
    while True:
        min_parents = materialize(
            aggregate(edges, ["node"], root="min(parent)", size="count(*)")
        )
        grandparents = min_parents.selectExpr("node AS parent", "root AS grandparent")
        with_root = join_salted(
            edges, min_parents, ["node"], sizes=min_parents, salt="parent"
        )
        with_grandparent = join_salted(
            with_root, grandparents, ["parent"], how="left", salt="node"
        )
        endpoints = "if(parent = root, node, root), coalesce(grandparent, parent)"
        has_changed = "parent <> root OR grandparent IS NOT NULL"
        if with_grandparent.where(has_changed).isEmpty():
            return min_parents.select("node", "root")
        updated_edges = with_grandparent.selectExpr(
            f"greatest({endpoints}) AS node", f"least({endpoints}) AS parent"
        )
        edges = materialize(updated_edges.where("node <> parent").distinct())
