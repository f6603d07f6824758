"""Distributed connected components. The graph is never collected to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.groups import HOT_GROUP_ROWS, join_skewed_groups
from matinee.sources.scratch import write_and_observe, stored


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``(node, component)`` for ``edges(a, b)``, labelling components by smallest node id.

    In each iteration, every node takes the minimum of itself and its neighbours as its parent.
    Edges to parents are redirected to grandparents (pointer jumping), and all other edges to the
    parents of their endpoints. Path lengths halve, so the graph converges to stars in a logarithmic
    number of iterations. Each iteration is materialized in ``scratch_dir``. Self-loops are ignored.
    """
    skew_threshold = HOT_GROUP_ROWS.of(edges.sparkSession)
    while True:
        oriented = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = stored(oriented.distinct(), scratch_dir)
        nodes, metrics = write_and_observe(
            edges.select(F.explode(F.array("a", "b")).alias("node"), "b")
            .groupBy("node")
            .agg(F.min("b").alias("parent"), F.count("*").alias("degree")),
            scratch_dir,
            inner=F.count_if(F.expr("parent < node AND degree > 1")),
            degree=F.max("degree"),
        )
        if not metrics["inner"]:
            return nodes.selectExpr("node", "parent AS component")
        for join_key, other_key in (("a", "b"), ("b", "a")):
            parents = nodes.selectExpr(
                f"node AS {join_key}", f"parent AS parent_{join_key}", "degree"
            )
            if metrics["degree"] > skew_threshold:
                edges = join_skewed_groups(
                    edges, parents, [join_key], size="degree", spread_by=[other_key]
                )
            else:
                edges = edges.join(parents, join_key)
            edges = edges.drop("degree")
        edges = edges.selectExpr("if(b = parent_a, a, parent_a) AS a", "parent_b AS b")


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given the edges ``(left, right)``.

    Tasks use this to reduce their local edges to one per node before the shuffle.
    """
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
